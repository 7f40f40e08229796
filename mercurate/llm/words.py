"""Texts as plain lower-case words."""

from __future__ import annotations

#: Maps every byte of UTF-8 to itself, A-Z to small letters, and other ASCII characters but digits and letters to a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and all non-ASCII characters in a text, as UTF-8 with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
