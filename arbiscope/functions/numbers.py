"""Price parsing, fee and currency arithmetic, and rounding.

Rounding follows Python's ``round``: the exact binary value is rounded, and
only exact ties go to even (2.675 is stored as 2.67499... and gives 2.67).
Java's DecimalFormat behind ``format_number`` does the same, while Spark's
``round`` and ``bround`` first go through the shortest decimal string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbiscope.functions.text import strip

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same with only a minus allowed as sign.
PLAIN_DECIMAL_MINUS = r"^-?[0-9]+(\.[0-9]+)?$"
# Only digits, as in integer minor-unit prices.
DIGITS = r"^[0-9]+$"


def _round_to(col: Column, pattern: str) -> Column:
    return F.call_function("format_number", col.cast("double"), F.lit(pattern)).cast("double")


def round2(col: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value, ties to even."""
    return _round_to(col, "0.00")


def round4(col: Column) -> Column:
    """Round a double to 4 decimals from its exact binary value, ties to even."""
    return _round_to(col, "0.0000")


def round_half_even_whole(col: Column) -> Column:
    """Round a double to a whole number, halves to even, as a long."""
    return F.call_function("format_number", col.cast("double"), F.lit("0")).cast("long")


def parse_plain_decimal(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Stripped text as a double when it is a plain decimal number, else null.

    Junk such as 'High Grade Key', '9.999.00', '1,05', 'NaN', 'inf' or '1e3'
    gives null; a plain ``try_cast`` would accept the last three.
    """
    s = strip(text)
    return F.when(s.rlike(pattern), s.cast("double"))


def parse_digits(text: Column) -> Column:
    """Stripped text as a long when it is only digits, else null."""
    s = strip(text)
    return F.when(s.rlike(DIGITS), s.try_cast("long"))


def parse_money(text: Column) -> Column:
    """Dollar text such as '$1,234.50' as 1234.5; null when not a plain number."""
    return parse_plain_decimal(F.translate(text, "$,", ""))


def fee_fraction(fee_pct: Column) -> Column:
    """Fee percent as the exact fraction applied to prices (10 gives 0.1)."""
    return fee_pct.cast("double") / F.lit(100.0)


def legacy_fee_fraction(fee_pct: Column, feed: Column) -> Column:
    """The historical fraction: exact for the HTML feed, floored for the others."""
    return F.when(feed == "html", fee_fraction(fee_pct)).otherwise(
        F.floor(fee_pct.cast("double") / F.lit(100.0)).cast("double"))


def price_from_minor_units(minor: Column, fee: Column) -> Column:
    """Integer kopecks to rubles with the fee added: round2(x / 100 * (1 + fee))."""
    return round2(minor.cast("double") / F.lit(100.0) * (F.lit(1.0) + fee))


def price_with_fee_and_fx(price: Column, fee: Column, rate: Column) -> Column:
    """Dollar price to rubles: round2((p * (1 + fee)) * rate), in that order."""
    return round2((price * (F.lit(1.0) + fee)) * rate)


def price_markup(price: Column, overall_rate) -> Column:
    """Overall markup: round4(p + p * rate), computed in that form."""
    rate = overall_rate if isinstance(overall_rate, Column) else F.lit(float(overall_rate))
    return round4(price + price * rate)


def profit_percent(price1: Column, price2: Column, absolute: bool = True) -> Column:
    """Whole-percent profit, truncated in doubles: floor(|p2 / p1 - 1| * 100).

    100 against 115, 130, 140 and 251 gives 14, 30, 39 and 150; a zero buy
    price gives null.
    """
    change = F.try_divide(price2, price1) - F.lit(1.0)
    if absolute:
        change = F.abs(change)
    return F.floor(change * F.lit(100.0)).cast("long")


def discount_label(price: Column, suggested: Column) -> Column:
    """'N% OFF' with N = round((sp - p) / sp * 100), halves to even; '' if N <= 0.

    A missing or zero suggested price, or a missing price, also gives ''.
    """
    n = round_half_even_whole(F.try_divide(suggested - price, suggested) * F.lit(100.0))
    return F.when(n > 0, F.concat(n.cast("string"), F.lit("% OFF"))).otherwise(F.lit(""))
