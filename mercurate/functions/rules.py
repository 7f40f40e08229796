"""Business rules as column expressions (JVM-side, code-generated, no UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fee-code classification: fee ids and the three category levels they map to.
FEE_CODE_RULES: list[tuple[list[int], tuple[str, str, str]]] = [
    ([8], ("Repeatable", "Chargebacks", "Fees_Chargebacks")),
    ([369], ("Non-Repeatable", "Chargebacks", "Fees_ChargebacksSuspense")),
    ([23379, 27917, 28046, 28279, 28525, 29542], ("Repeatable", "Chargebacks", "Fees_MerchChargeback")),
]

# Two-digit sort-code prefixes of accounts settled by the in-house bank.
IN_HOUSE_SORT_CODE_PREFIXES = ["12", "30", "77", "80"]

#: A month as ``YYYYMM``; ``\z`` also rejects a line break at the end.
MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def classify_codes(
    code: Column | str,
    rules: Sequence[tuple[Sequence[int], Sequence[str]]] = FEE_CODE_RULES,
    out_cols: Sequence[str] = ("fee_category_l1", "fee_category_l2", "fee_category_l3"),
) -> list[Column]:
    """Category columns for ``code``: the first rule whose list holds it, else NULLs."""
    code = F.col(code) if isinstance(code, str) else code
    n = len(out_cols)
    chosen: Column | None = None
    for ids, labels in rules:
        value = F.struct(*[F.lit(label).alias(f"c{i}") for i, label in enumerate(labels)])
        cond = code.isin(list(ids))
        chosen = F.when(cond, value) if chosen is None else chosen.when(cond, value)
    return [chosen.getField(f"c{i}").alias(out_cols[i]) for i in range(n)]


def leading_digits_valid(code: Column | str, width: int = 2) -> Column:
    """True when ``code`` is NULL or starts with ``width`` ASCII digits."""
    code = F.col(code) if isinstance(code, str) else code
    return code.isNull() | code.rlike(f"^[0-9]{{{width}}}")


def prefix_flag(code: Column | str, prefixes: Sequence[str] = IN_HOUSE_SORT_CODE_PREFIXES, width: int = 2) -> Column:
    """True when a well-formed ``code`` starts with one of ``prefixes``; never NULL."""
    code = F.col(code) if isinstance(code, str) else code
    head = F.substring(code, 1, width)
    return F.coalesce(code.rlike(f"^[0-9]{{{width}}}") & head.isin(list(prefixes)), F.lit(False))


def role_label(
    account_type: Column | str,
    account_id: Column | str,
    merchant_id: Column | str,
    is_outlet_parent: Column | str,
) -> Column:
    """Base role of an account: the first rule that holds, else NULL.

    Types compare exactly, so ``'out'`` or ``'OUT '`` match no rule.
    """
    typ = F.col(account_type) if isinstance(account_type, str) else account_type
    aid = F.col(account_id) if isinstance(account_id, str) else account_id
    mid = F.col(merchant_id) if isinstance(merchant_id, str) else merchant_id
    parent = F.col(is_outlet_parent) if isinstance(is_outlet_parent, str) else is_outlet_parent
    return (
        F.when(typ == "INTL", F.lit("Internal"))
        .when(typ == "AGNY", F.lit("Agency"))
        .when(typ.isin("SING", "OUT"), F.lit("Outlet"))
        .when(aid == mid, F.lit("Merchant"))
        .when(parent, F.lit("Chain_L1"))
    )


def chain_label(level: Column | int) -> Column:
    """``Chain_L<level>``."""
    level = F.lit(level) if isinstance(level, int) else level
    return F.concat(F.lit("Chain_L"), level.cast("string"))
