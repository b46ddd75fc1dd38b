"""CSV line handling as Spark expressions.

Delivered files arrive as one row per physical line. These helpers turn a line into its fields
without leaving the JVM: a regular-expression split that ignores commas inside double quotes,
then a higher-order ``transform`` that removes the quotes and undoubles inner quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a delivered file uses for a missing value: empty, a lone space, NA, N/A,
# NULL and null. They are matched exactly (case and spacing matter).
NULL_TOKENS = ("", " ", "NA", "N/A", "NULL", "null")

# A byte-order mark at the start of a line, or a carriage return at its end.
_LINE_MARKS = "^﻿|\r\\z"
# A comma followed by an even number of double quotes up to the end of the line, i.e. a comma
# that is not inside a quoted field. The quantifiers never give back what they took, so a line with
# very many quotes needs no deep recursion.
_FIELD_SEPARATOR = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_marks(c: Column | str) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(_col(c), _LINE_MARKS, "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_csv_line(c: Column | str) -> Column:
    """Split a CSV line into an array of field texts.

    Commas inside double-quoted fields do not split; the quotes around a field are removed and
    doubled quotes inside it stand for one. The split keeps trailing empty fields, so the array
    size is the line's field count.
    """
    return F.transform(F.split(_col(c), _FIELD_SEPARATOR, -1), _unquote)


def null_if_token(c: Column | str) -> Column:
    """Null when the text is one of :data:`NULL_TOKENS`, the text otherwise."""
    text = _col(c)
    return F.when(~text.isin(*NULL_TOKENS), text)
