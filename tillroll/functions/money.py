"""Column expressions for line item costs. The spending table shows 0 when a required amount is missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import finite

# Adding the largest double below 0.5 and truncating rounds exactly and avoids the decimal conversion in ``round``.
_NEARLY_HALF = 0.49999999999999994


def to_cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero. Return null on overflow or non-finite input."""
    return (amount * 100 + F.signum(amount) * _NEARLY_HALF).try_cast("bigint")


def shown_cents_a(total: Column, discounted: Column, discount_value: Column) -> Column:
    """Return a store A line item's total in cents, minus its discount if it has one."""
    return F.coalesce(
        F.when(discounted, total - discount_value).otherwise(total), F.lit(0)
    )


def shown_cost_b(price: Column, discount_value: Column) -> Column:
    """Return a store B line item's price minus its discount, which may be printed with either sign."""
    return F.coalesce(finite(price) - F.abs(finite(discount_value)), F.lit(0.0))


def shown_cents_b(price: Column, discount_value: Column) -> Column:
    """Return ``shown_cost_b`` in cents, rounding each amount before subtracting."""
    return F.coalesce(
        F.try_subtract(to_cents(price), to_cents(F.abs(discount_value))), F.lit(0)
    )


def discount_flag(discounted: Column) -> Column:
    return F.when(discounted, "yes").otherwise("no")


def paid_and_saved_cents(
    gross_cents: Column, discount_cents: Column
) -> dict[str, Column]:
    """Build the ``cents`` and ``saved_cents`` columns. A null discount counts as 0; a null amount makes both 0."""
    saved_cents = F.when(
        gross_cents.isNotNull() & discount_cents.isNotNull(), discount_cents
    ).otherwise(0)
    return {
        "cents": F.coalesce(gross_cents, F.lit(0)) - saved_cents,
        "saved_cents": saved_cents,
    }
