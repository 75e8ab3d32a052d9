"""Column expressions for money. Decimals keep sums independent of row order and rounding ties exact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schemas import MONEY

AMOUNT_PATTERN = r"^\$?([+-]?[0-9]{1,16}(?:\.[0-9]{1,2})?)\z"


def parse_amount(text: Column) -> Column:
    """Parse amounts like ``12.5``, ``$7`` or ``$-5``. Other formats, such as ``-$5`` or ``$1,200``, become null."""
    return F.regexp_extract(text, AMOUNT_PATTERN, 1).try_cast(MONEY)


def or_zero(value: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: str) -> Column:
    """Sum a column over the rows that match ``condition``, returning 0 if none match."""
    return or_zero(F.sum(F.when(condition, F.col(value))))


def round_whole(amount: Column) -> Column:
    """Round to an integer with ties toward positive infinity: 2.5 gives 3 and -2.5 gives -2."""
    return F.floor(amount + F.lit(Decimal("0.5"))).cast("bigint")


def truncated_quotient(amount: Column, divisor: Column) -> Column:
    """Return the integer part of the quotient, or null if the divisor is not positive."""
    return F.when(divisor > 0, F.call_function("div", amount, divisor))


def rounded_quotient(amount: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded like :func:`round_whole`, or null if the divisor is not positive.

    Decimal division keeps only six decimal places and could round a near-tie the wrong way, so this takes
    the floor of ``(2 * amount + divisor) / (2 * divisor)`` using integer division instead.
    """
    numerator = amount * 2 + divisor
    denominator = divisor.cast("bigint") * 2
    return truncated_quotient(numerator - F.pmod(numerator, denominator), denominator)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def magnitude(amount: Column) -> Column:
    """Compute ``floor(log10(amount))`` from the digit count, returning null if the amount is not positive."""
    cents = (amount * 100).cast("bigint")
    return F.when(amount > 0, F.length(cents.cast("string")) - 3)


def amount_bucket(amount: Column) -> Column:
    """Return the amount's signed bucket index on a log2 scale, or 0 for a zero amount."""
    log2_bucket = F.ceil(F.log2(F.abs(amount).cast("double") * 100 + 1))
    return (F.signum(amount) * log2_bucket).cast("int")


def format_money(whole: Column) -> Column:
    """Format an integer amount as ``$1,234,567`` or ``$-123``."""
    return F.concat(F.lit("$"), F.format_number(whole, 0))
