"""Exact money arithmetic: decimal sums, half-up rounding, run rates and savings shares."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendgrid.schema import DAYS_PER_MONTH, RUN_RATE_DAYS

MONEY = "decimal(28,2)"
AMOUNT = "decimal(28,4)"


def total(col: Column) -> Column:
    """Sum of a decimal cost column with null as 0 (0 for an empty group)."""
    return F.coalesce(F.sum(col), F.lit(Decimal("0")).cast("decimal(18,4)")).cast(AMOUNT)


def round_money(col: Column, scale: int = 2) -> Column:
    """Round a decimal half up to ``scale`` places."""
    return F.round(col, scale).cast(f"decimal(28,{scale})")


def round_ratio(col: Column, scale: int = 1) -> Column:
    """Round a decimal ratio half up and return it as a double (percentages)."""
    return F.round(col, scale).cast("double")


def monthly_run_rate(window_cost: Column, window_days: int = RUN_RATE_DAYS) -> Column:
    """Monthly cost projected from a window: cost x 30 / days, exact, rounded half up to cents.

    The product is formed before the division, so the only rounding is the
    final one; the division keeps enough places that a half cent is never
    reached by rounding the quotient.
    """
    scaled = window_cost.cast("decimal(24,4)") * F.lit(Decimal(DAYS_PER_MONTH))
    return round_money(scaled / F.lit(Decimal(window_days)))


def share(money: Column, fraction: str) -> Column:
    """A decimal share of a money amount (e.g. '0.5'), rounded half up to cents."""
    return round_money(money * F.lit(Decimal(fraction)))


def exact_mean(sum_col: Column, count_col: Column) -> Column:
    """Mean of values from their exact decimal sum, as the double nearest the quotient."""
    return (sum_col.cast("decimal(38,18)") / count_col.cast("decimal(10,0)")).cast("double")


def percent(part: Column, base: Column) -> Column:
    """``part`` / ``base`` x 100 as a double, rounded half up once to 1 place; null when ``base`` is 0.

    Whole tenths of a percent are worked out from remainders, so no quotient is cut before the rounding.
    """
    part, base = part.cast("decimal(30,4)"), base.cast("decimal(30,4)")
    top, bottom = F.abs(part) * F.lit(2000) + F.abs(base), F.nullif(F.abs(base) * F.lit(2), F.lit(0))
    tenths = F.try_divide(top - top % bottom, bottom).cast("decimal(38,0)")
    return (tenths * F.signum(part.cast("double")) * F.signum(base.cast("double")) / F.lit(10)).cast("double")
