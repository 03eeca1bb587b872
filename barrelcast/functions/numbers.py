"""Numeric parsing for volume text, Indonesian-formatted rates and tick prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelcast.functions.text import strip_ws

# Plain decimal text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
FIVE_DECIMALS = r"^[+-]?[0-9]+(\.[0-9]{1,5}0*)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Dot thousands and comma decimals (16.402,50), or plain digits with a comma fraction.
INDONESIAN_NUMBER = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?$|^[+-]?[0-9]+(,[0-9]+)?$"


def _plain(c: Column) -> tuple[Column, Column]:
    text = strip_ws(c)
    return text, text.rlike(PLAIN_DECIMAL)


def volume_truncated(c: Column) -> Column:
    """Integer part toward zero as ``int``; junk, or a value outside 32 bits, is null."""
    text, ok = _plain(c)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(ok, whole.try_cast("int"))


def volume_whole_only(c: Column) -> Column:
    """The value as ``int`` only when the text has no fraction; otherwise null."""
    text = strip_ws(c)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def volume_exact(c: Column) -> Column:
    """The exact value as ``decimal(20,5)``; null for junk or when it does not fit, never rounded."""
    text = strip_ws(c)
    return F.when(text.rlike(FIVE_DECIMALS), text.try_cast("decimal(20,5)"))


def volume_for_totals(c: Column) -> Column:
    """The value as ``decimal(38,10)``, wide enough to add up before a total is rounded; null for junk."""
    text, ok = _plain(c)
    return F.when(ok, text.try_cast("decimal(38,10)"))


def plain_double(c: Column) -> Column:
    """Plain numeric text as double; words such as ``NaN`` and suffixes such as ``12d`` are null."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def is_plain_decimal(c: Column) -> Column:
    return F.coalesce(strip_ws(c).rlike(PLAIN_DECIMAL), F.lit(False))


def indonesian_number(c: Column, dtype: str = "decimal(18,4)") -> Column:
    """``16.402,50`` -> 16402.50. Text that is not a number (``-``, empty) gives null."""
    text = strip_ws(c)
    normal = F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")
    return F.when(text.rlike(INDONESIAN_NUMBER), normal.try_cast(dtype))


def mid_rate(sell: Column, buy: Column) -> Column:
    """``(sell + buy) / 2`` unrounded; exact in ``decimal(19,5)`` for ``decimal(18,4)`` inputs."""
    return ((sell + buy) / F.lit(2)).cast("decimal(19,5)")


def price_text(c: Column) -> Column:
    """Decimal rendered in plain notation, trailing zeros dropped, one fraction digit kept."""
    s = c.cast("string")
    s = F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))
    s = F.regexp_replace(s, r"(\.[0-9]*?[1-9])0+$", "$1")
    return F.regexp_replace(s, r"\.0+$", ".0")
