"""Number parsing for delivered text fields.

Population arrives as text (``"500.9"``, ``" 0012 "``, ``"12e3"``, ``"NA"``, ``"1,204"`` ...).
The load reads it as a decimal number, truncates toward zero and keeps it only if it fits in a
32-bit integer. Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and behaves the same with ANSI mode on or off (only ``try_cast`` is used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Leading and trailing white space.
OUTER_SPACE_PATTERN = r"^\s+|\s+$"
# A whole number of at most nine digits, with optional outer white space: always a 32-bit value.
SHORT_INTEGER_PATTERN = r"^\s*[+-]?[0-9]{1,9}\s*$"

# The same as DECIMAL_PATTERN, in groups: sign, digits before and after the point, exponent.
_PARTS_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# Stands for an exponent beyond 64 bits.
_FAR = 10**9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number (exponent allowed); null stays null."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column | str, bits: int = 64) -> Column:
    """True when the text is a whole number that fits in a signed integer of ``bits`` bits."""
    target = {32: "int", 64: "bigint"}[bits]
    text = _col(c)
    return text.rlike(INTEGER_PATTERN) & text.try_cast(target).isNotNull()


def _whole_part(text: Column) -> Column:
    """The digits before the decimal point of decimal text, as a number; null beyond ten digits.

    The point is moved by the exponent in the text itself, so no digit is lost to rounding however
    long the number is.
    """
    part = [F.regexp_extract(text, _PARTS_PATTERN, k) for k in range(5)]
    power = F.when(part[4] == "", F.lit(0)).otherwise(
        F.coalesce(part[4].try_cast("int"), F.when(part[4].startswith("-"), -_FAR).otherwise(_FAR))
    ).cast("bigint")
    digits = F.regexp_replace(F.concat(part[2], part[3]), "^0+", "")
    size = F.length(part[2]) + power - (F.length(part[2]) + F.length(part[3]) - F.length(digits))
    whole = F.rpad(F.substring(digits, F.lit(1), F.greatest(size, F.lit(0)).cast("int")), F.least(size, F.lit(10)).cast("int"), "0")
    return F.when((digits == "") | (size <= 0), F.lit(0).cast("bigint")).when(
        size <= 10, F.concat(part[1], whole).try_cast("bigint")
    )


def parse_int32(c: Column | str) -> Column:
    """Read population text as a 32-bit integer.

    Outer white space is ignored; the rest must be a decimal number (exponent allowed). The value
    is truncated toward zero. Null, any other text, and values outside the 32-bit range give
    null. The digits are cut in the text, so truncation never suffers from rounding.

    Most delivered values are short whole numbers; those take a direct cast to ``int`` and skip
    the white-space rewrite and the reading by parts.
    """
    raw = _col(c)
    text = strip_outer_space(raw)
    short = F.trim(raw, F.lit(" \t\n\r\f\u000b")).try_cast("int")
    return F.when(raw.rlike(SHORT_INTEGER_PATTERN), short).when(
        is_decimal_text(text), _whole_part(text).try_cast("int")
    )


def total_pop_fails(c: Column | str) -> Column:
    """True when the text is present but cannot be read by :func:`parse_int32`."""
    return _col(c).isNotNull() & parse_int32(c).isNull()
