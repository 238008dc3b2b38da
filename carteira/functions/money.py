"""Money and ratio formulas on transaction columns.

Money stays in decimals end to end so sums are exact and independent of
order; ratios are produced as doubles at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SUM = DecimalType(28, 2)
MONEY_DIFF = DecimalType(29, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(fee="transaction_fee", cashback="cashback") -> Column:
    """Fee minus cashback, exact to the cent; NULL if either side is NULL."""
    return _col(fee) - _col(cashback)


def rounded_ratio(num, den, places: int = 4) -> Column:
    """num / den rounded half away from zero, only when den > 0, as a double.

    The quotient is computed in decimal arithmetic and rounded once.
    """
    d = _col(den)
    return F.when(d > 0, F.round(_col(num) / d, places)).cast("double")


def cashback_fee_ratio(cashback="cashback", fee="transaction_fee") -> Column:
    """Cashback / fee, 4 decimals, only when the fee is positive."""
    return rounded_ratio(cashback, fee)


def cashback_tpv_ratio(cashback="cashback", amount="product_amount") -> Column:
    """Cashback / amount, 4 decimals, only when the amount is positive."""
    return rounded_ratio(cashback, amount)


def safe_ratio(num, den) -> Column:
    """Unrounded num / den as a double; NULL when den is NULL or 0."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def money_sum(c) -> Column:
    """Sum skipping NULLs, 0 when nothing is summed, as decimal(28,2)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY_SUM)


def month_start(c) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")
