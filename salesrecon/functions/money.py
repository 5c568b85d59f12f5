"""Money arithmetic in exact decimals, rounded half-up (away from zero) to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    """Cast an exact decimal of cents to the published money type."""
    return c.cast(MONEY)


def round_money(c: Column) -> Column:
    """Round half-up to the cent and publish as money."""
    return F.round(c, 2).cast(MONEY)


def half_up_ratio(total: str, count: str) -> Column:
    """``total / count`` rounded half-up to the cent, computed in integer cents.

    ``total`` names a decimal column with at most two decimals and ``count`` a count
    column. Integer cents keep the rounding exact however large the count, where a decimal
    division would round once at its own scale and again to the cent. NULL when the count
    is 0 or the total is NULL.
    """
    cents = f"CAST({total} * 100 AS DECIMAL(38,0))"
    quotient = f"((2 * abs({cents}) + {count}) div (2 * {count}))"
    return F.expr(
        f"CASE WHEN {count} > 0 AND {total} IS NOT NULL THEN CAST("
        f"CAST(CASE WHEN {total} < 0 THEN -{quotient} ELSE {quotient} END AS DECIMAL(20,0))"
        f" / 100 AS {MONEY}) END"
    )
