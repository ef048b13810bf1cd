"""Exact decimal amounts for a sale item, computed from quantity, discount and product prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

TOTAL_CENTS_TYPE = "decimal(38,2)"
TOTAL_EXACT_TYPE = "decimal(38,6)"
# Maximum difference allowed when reconciling a sale's total with the sum of its items.
TOLERANCE = "0.01"
GROSS_AMOUNT_SQL = "CAST(quantity * original_price AS decimal(21,2))"
NET_AMOUNT_SQL = (
    "CAST((1 - discount_percent) * original_price * quantity AS decimal(28,6))"
)


def gross_amount() -> Column:
    return expr(GROSS_AMOUNT_SQL)


def net_amount() -> Column:
    return expr(NET_AMOUNT_SQL)


def cost_amount() -> Column:
    return expr("CAST(quantity * cost_price AS decimal(21,2))")


def sum_paid_units() -> Column:
    """Sum discount-adjusted quantities. Multiplying by the unit price gives the net amount."""
    return expr("sum(quantity * (1 - discount_percent))")


def sum_cents(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_CENTS_TYPE)


def sum_exact(amount: Column | str) -> Column:
    """Sum unrounded amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_EXACT_TYPE)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")
