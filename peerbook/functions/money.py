"""Money expressions.

Landing data carries money as text.  Silver types it as decimals: a text
that does not parse, or does not fit, becomes NULL; the order table instead
reads a missing or empty value as 0.  Sums stay exact decimals throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_COLUMNS = ("amount", "total_price", "unit_price", "commission")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_money(text: Column | str, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half up; bad or too large gives NULL."""
    return _c(text).cast("string").try_cast(DecimalType(precision, scale))


def money_or_zero(text: Column | str, precision: int = 38, scale: int = 8) -> Column:
    """Order-table money: NULL or empty text is 0, anything else is parsed."""
    t = _c(text).cast("string")
    return F.coalesce(F.nullif(t, F.lit("")), F.lit("0")).try_cast(DecimalType(precision, scale))


def money_is_number(text: Column | str, precision: int = 38, scale: int = 8) -> Column:
    """True when the text is NULL, empty, or parses as ``decimal(precision, scale)``."""
    t = _c(text).cast("string")
    return t.isNull() | (t == "") | t.try_cast(DecimalType(precision, scale)).isNotNull()


def net_volume(trade_type: Column | str, amount: Column | str, commission: Column | str) -> Column:
    """Signed asset volume net of commission: BUY adds, SELL subtracts, others 0."""
    side, amt, fee = _c(trade_type), _c(amount), _c(commission)
    return (F.when(side == "BUY", amt - fee)
            .when(side == "SELL", -(amt + fee))
            .otherwise(F.lit(0))).cast(DecimalType(19, 8))


def fixed_text(dec: Column | str, scale: int) -> Column:
    """A decimal as plain text with exactly ``scale`` fraction digits.

    Built from the integer count of ``10**-scale`` units, whose text never
    uses an exponent, so the result is the same whether or not ANSI mode is
    on (a plain cast renders zero as ``0E-8`` without it).
    """
    d = _c(dec)
    units = (d * F.lit(10 ** scale)).cast(DecimalType(38, 0))
    digits = F.abs(units).cast("string")
    padded = F.when(F.length(digits) <= scale, F.lpad(digits, scale + 1, "0")).otherwise(digits)
    text = F.regexp_replace(padded, f"([0-9]{{{scale}}})$", ".$1")
    return F.when(units < 0, F.concat(F.lit("-"), text)).otherwise(text)


def row_hash(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined by ``||``, NULL values skipped."""
    return F.md5(F.concat_ws("||", *[_c(c).cast("string") for c in cols]))
