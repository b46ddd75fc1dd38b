"""Delivered CSV files held as raw lines.

``landing_lines`` has one row per physical line of each delivered file: ``FileName``,
``LineNo`` (1-based), ``LineId`` and the text ``Line``. Line 1 of a file is its header. This
module classifies every line and types the good ones by the header's column names.

The header of each file is attached to its lines with an equi-join on ``FileName``. The header
side has one row per file and is copied to every task while its measured size allows, so the lines
stay where they are. Beyond that the lines are shuffled, and adaptive execution splits a hot file's
lines across tasks (skew join), so one very large file never lands in a single task.

Line status:

- ``header``: line 1 of a file;
- ``blank``: nothing but white space;
- ``repeat_header``: equal to its file's header;
- ``field_count``: a different number of fields than the header;
- ``bad_value``: the id is not an integer, or a numeric field is neither a null token nor a
  number (a whole number for the count columns);
- ``good``: everything else.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import (
    is_decimal_text,
    is_integer_text,
    null_if_token,
    split_csv_line,
    strip_line_marks,
)
from area_analytics.functions.numbers import strip_outer_space
from area_analytics.layout import ID_COLUMNS, INTEGER_COLUMNS, TEXT_COLUMNS, column_type, file_layout
from area_analytics.operators.cleaning import cast_int
from area_analytics.operators.joins import rows_and_bytes

DATA_STATUSES = ("good", "field_count", "bad_value")
BAD_STATUSES = ("field_count", "bad_value")
# Most bytes of header lines copied to every task; their split names take a few times as much.
MAX_BROADCAST_HEADER_BYTES = 16 * 1024 * 1024


def _kind_of(header_names: Column) -> Column:
    first = F.get(header_names, 0)
    expr = None
    for kind, id_name in ID_COLUMNS.items():
        expr = (F.when(first == id_name, F.lit(kind)) if expr is None
                else expr.when(first == id_name, F.lit(kind)))
    return expr


def _value_ok(name: Column, value: Column) -> Column:
    """A non-id field is acceptable: free text, a null, or a number of the column's type."""
    integer = name.isin(*INTEGER_COLUMNS)
    text = name.isin(*TEXT_COLUMNS)
    return (
        text
        | value.isNull()
        | (integer & is_integer_text(value))
        | (~integer & is_decimal_text(value))
    )


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its file's header, its fields and its status.

    Columns: ``FileName, LineNo, LineId, Text, Kind, Names, Fields, Values, Status`` where
    ``Text`` is the line without byte-order mark and trailing carriage return, ``Names`` the
    header's column names, ``Fields`` the line's field texts and ``Values`` the same fields with
    null tokens turned into nulls.

    ``headers`` (from :func:`file_headers`) may come from elsewhere, for instance from earlier
    micro-batches of a stream; by default they are taken from ``lines`` itself.
    """
    base = lines.select(
        "FileName", "LineNo", "LineId", strip_line_marks("Line").alias("Text")
    ).withColumn("Fields", split_csv_line("Text"))
    if headers is None:
        headers = copied_headers(file_headers(lines))
    joined = base.join(headers, "FileName", "left")
    values = F.transform(F.col("Fields"), null_if_token)
    ids_ok = is_integer_text(F.get(values, 0))
    rest_ok = F.forall(
        F.filter(F.arrays_zip(F.col("Names").alias("n"), values.alias("v")), lambda _, k: k > 0),
        lambda x: _value_ok(x["n"], x["v"]),
    )
    status = (
        F.when(F.col("LineNo") == 1, F.lit("header"))
        .when(F.col("Text").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("Text") == F.col("HeaderText"), F.lit("repeat_header"))
        .when(F.size("Fields") != F.coalesce(F.size("Names"), F.lit(0)), F.lit("field_count"))
        .when(F.col("Kind").isNull() | ~ids_ok | ~rest_ok, F.lit("bad_value"))
        .otherwise(F.lit("good"))
    )
    return joined.select(
        "FileName",
        "LineNo",
        "LineId",
        "Text",
        "Kind",
        "Names",
        "Fields",
        values.alias("Values"),
        status.alias("Status"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file whose line 1 is present: ``FileName, HeaderText, Names, Kind``."""
    return (
        lines.where(F.col("LineNo") == 1)
        .select("FileName", strip_line_marks("Line").alias("HeaderText"))
        .withColumn("Names", split_csv_line("HeaderText"))
        .withColumn("Kind", _kind_of(F.col("Names")))
    )


def copied_headers(headers: DataFrame) -> DataFrame:
    """``headers``, marked to be copied to every task unless their lines measure too much."""
    _, size = rows_and_bytes(headers.select("FileName", "HeaderText"))
    return F.broadcast(headers) if size <= MAX_BROADCAST_HEADER_BYTES else headers


def field(name: str) -> Column:
    """The value of header column ``name`` in a classified line (null when absent)."""
    return F.get(F.col("Values"), F.array_position(F.col("Names"), name).cast("int") - 1)


def good_rows(classified: DataFrame) -> DataFrame:
    """Lines that load, typed: ``FileName, LineNo, Kind, AreaId, State, County, TotalPop, Income``."""
    return classified.where(F.col("Status") == "good").select(
        "FileName",
        "LineNo",
        "Kind",
        F.get(F.col("Values"), 0).cast("bigint").alias("AreaId"),
        field("State").alias("State"),
        field("County").alias("County"),
        field("TotalPop").alias("TotalPop"),
        field("Income").cast("double").alias("Income"),
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded: ``FileName, LineNo, Line, Reason``."""
    return classified.where(F.col("Status").isin(*BAD_STATUSES)).select(
        "FileName", "LineNo", F.col("Text").alias("Line"), F.col("Status").alias("Reason")
    )


def complete(classified: DataFrame) -> Column:
    """True for a good line whose every field is present (it survives cleaning)."""
    return F.forall(F.col("Values"), lambda v: v.isNotNull())


def other_columns(classified: DataFrame, kind: str) -> list[str]:
    """Names in the headers of one kind of file that the file layout doesn't know, sorted.

    Stored tables can't have names that differ only in case; of such names the first one counts.
    """
    known = {name.lower() for name, _ in file_layout(kind)}
    headers = classified.where((F.col("LineNo") == 1) & (F.col("Kind") == kind))
    found = headers.select(F.explode("Names").alias("name")).groupBy(F.lower("name").alias("low")).agg(
        F.min("name").alias("name")
    )
    return sorted(r["name"] for r in found.where(~F.col("low").isin(*known) & (F.col("low") != "")).collect())


def typed_rows(classified: DataFrame, kind: str, others: Iterable[str] = ()) -> DataFrame:
    """Good lines of one kind with every column of the file layout, typed by header name.

    The id column is named after the kind (``CensusId`` or ``CensusTract``); ``TotalPop`` stays
    text. The columns named by ``others`` are numbers, as every unknown column must be. A column that a file's header lacks is null there.
    ``FileName`` and ``LineNo`` are kept to trace each row to its line.
    """
    id_name = ID_COLUMNS[kind]
    cols = [F.get(F.col("Values"), 0).cast("bigint").alias(id_name)]
    for name, _ in file_layout(kind)[1:]:
        cols.append(field(name).cast(column_type(name)).alias(name))
    return classified.where(
        (F.col("Status") == "good") & (F.col("Kind") == kind)
    ).select("FileName", "LineNo", *cols, *(field(name).cast(column_type(name)).alias(name) for name in others))


def clean_typed_rows(classified: DataFrame, kind: str, others: Iterable[str] = ()) -> DataFrame:
    """Typed rows of one kind after the load's cleaning: complete rows, ``TotalPop`` as int.

    A row is complete if every column of its own file's header has a value. Columns that the header
    lacks don't count, and those that only the header knows do. See :func:`typed_rows`.
    """
    return cast_int(typed_rows(classified.where(complete(classified)), kind, others))


def infer_types(classified: DataFrame) -> DataFrame:
    """``Kind, Position, Name, Type``: the type each header column implies over its data lines.

    Uses every data line whose field count equals its header's. Only an empty field is missing
    here, so a token such as ``NA`` makes its column text. Over the present values the type is
    ``int`` if all are whole numbers within 32 bits, ``bigint`` within 64 bits, ``double`` if all
    are decimal numbers, else ``string``; a column with no present value is ``string``, also where
    a header has no lines below it.

    Fields are exploded next to their position and reduced with a map-side partial aggregate, so
    only one row per kind and column leaves each task.
    """
    data = classified.where(
        F.col("Status").isin("good", "bad_value", "header") & F.col("Kind").isNotNull()
    ).select(
        "Kind",
        "Status",
        F.posexplode(F.arrays_zip(F.col("Names").alias("n"), F.col("Fields").alias("v"))).alias(
            "i", "f"
        ),
    )
    value = F.when(F.col("Status") == "header", "").otherwise(F.col("f.v"))
    present = value != ""

    def share(check: Column) -> Column:
        return F.count(F.when(present & check, True))

    per_column = data.groupBy("Kind", (F.col("i") + 1).cast("int").alias("Position")).agg(
        F.min("f.n").alias("Name"),
        F.count(F.when(present, True)).alias("present"),
        share(is_integer_text(value, 32)).alias("int32"),
        share(is_integer_text(value, 64)).alias("int64"),
        share(is_decimal_text(value)).alias("decimal"),
    )
    kind_of_type = (
        F.when(F.col("present") == 0, F.lit("string"))
        .when(F.col("int32") == F.col("present"), F.lit("int"))
        .when(F.col("int64") == F.col("present"), F.lit("bigint"))
        .when(F.col("decimal") == F.col("present"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return per_column.select("Kind", "Position", "Name", kind_of_type.alias("Type"))


def types_by_file(classified: DataFrame) -> DataFrame:
    """``Kind, Name, Type, Files, FirstFile``: which types the delivered files imply for each column.

    A file's type is the narrowest that all its non-empty values fit, outer white space aside: ``int``,
    ``bigint``, ``double`` or ``string``; ``empty`` if there is none, and ``absent`` if the header lacks a name that
    others of its kind have. Columns go by name, so their order doesn't matter. Each task reduces its
    lines to one row per file and column.
    """
    data = classified.where(F.col("Status").isin("good", "bad_value", "header") & F.col("Kind").isNotNull())
    pairs = F.arrays_zip(F.col("Names").alias("n"), F.col("Fields").alias("v"))
    values = data.select("Kind", "FileName", "Status", F.explode(pairs).alias("f"))
    text = F.when(F.col("Status") == "header", "").otherwise(F.col("f.v"))
    number = strip_outer_space(text)
    fits = {"int": is_integer_text(number, 32), "bigint": is_integer_text(number), "double": is_decimal_text(number)}
    counts = values.groupBy("Kind", "FileName", F.col("f.n").alias("Name")).agg(
        F.count(F.when(text != "", True)).alias("present"),
        *(F.count(F.when((text != "") & fit, True)).alias(name) for name, fit in fits.items()),
    )
    kind = F.when(F.col("present") == 0, "empty")
    for name in fits:
        kind = kind.when(F.col(name) == F.col("present"), name)
    found = counts.select("Kind", "FileName", "Name", kind.otherwise("string").alias("Type"))
    files = found.groupBy("Kind", "FileName").agg(F.collect_set("Name").alias("own"))
    names = found.groupBy("Kind").agg(F.collect_set("Name").alias("all"))
    lacking = files.join(F.broadcast(names), "Kind").select(
        "Kind", "FileName", F.explode(F.array_except("all", "own")).alias("Name"), F.lit("absent").alias("Type")
    )
    return found.unionByName(lacking).groupBy("Kind", "Name", "Type").agg(
        F.count(F.lit(1)).alias("Files"), F.min("FileName").alias("FirstFile")
    )


def audit_by_file(classified: DataFrame) -> DataFrame:
    """``FileName, Kind, DataLines, GoodRows, BadLines, CleanRows`` per delivered file.

    Data lines are neither blank nor a header; good rows load; bad lines are quarantined; clean
    rows are good rows with every field present. One pass with a map-side partial aggregate.
    """
    status = F.col("Status")
    return classified.groupBy("FileName").agg(
        F.max("Kind").alias("Kind"),
        F.count(F.when(status.isin(*DATA_STATUSES), True)).alias("DataLines"),
        F.count(F.when(status == "good", True)).alias("GoodRows"),
        F.count(F.when(status.isin(*BAD_STATUSES), True)).alias("BadLines"),
        F.count(F.when((status == "good") & complete(classified), True)).alias("CleanRows"),
    )
