"""Validation and repair for the sales rule amount = quantity x price. Uses 64-bit arithmetic for exact results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.text import ASCII_WHITE_SPACE, parse_integer
from starmill.schemas import BIGINT, INT


def parse_cost(text: Column) -> Column:
    """Parse a cost as a 32-bit integer, returning null for invalid input."""
    return parse_integer(text, INT, ASCII_WHITE_SPACE)


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``abs(price * quantity)``. If either is null, fall back to the amount when it is positive."""
    return F.coalesce(F.abs(price.cast(BIGINT) * quantity), F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise the raw amount divided by quantity, truncated toward zero."""
    return F.when(price > 0, price).when(
        quantity != 0, F.call_function("div", amount, quantity)
    )


def is_valid_sale(amount: Column, quantity: Column, price: Column) -> Column:
    """Check that all three values are positive and amount equals quantity times price. Never returns null."""
    is_valid = (quantity > 0) & (price > 0) & (amount == quantity.cast(BIGINT) * price)
    return F.coalesce(is_valid, F.lit(False))
