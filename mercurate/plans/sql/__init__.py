"""Reference SQL stating what some queries return, used to test them.

Each ``<query>.sql`` file holds standard SQL over the source tables,
registered as views under their table names. :func:`reference_sql` returns
them by query name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
