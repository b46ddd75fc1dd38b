"""Intermediate tables in the shared folder, and joins whose small side is measured first."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from area_analytics.llm.words import slices
from area_analytics.workspace import fresh_folder

# A side of a join is broadcast up to this many bytes, by the caller's measure of a row.
BROADCAST_BYTES = 24 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from lost executors."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a number for each row, so that equal rows can be told apart, and that column's name.

    The name is one that ``docs`` doesn't have.
    """
    name = "_row"
    while name in (column.lower() for column in docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def broadcast_if_small(df: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, a stored table, marked for broadcast if its rows have up to ``limit`` bytes together.

    Beyond that Spark shuffles both sides, and adaptive execution splits partitions of hot keys.
    """
    if isinstance(row_bytes, int):
        size = df.count() * row_bytes
    else:
        size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], dict[str, object] | None], schema: str
) -> DataFrame:
    """``work`` on slices of ``docs``, which has a column ``text``; it returns columns of ``schema``.

    Texts are never null there, and a slice has about a megabyte of text or one longer text.
    """
    fields = StructType.fromDDL(schema)
    types = [(f.name, _arrow_type(f.dataType.simpleString())) for f in fields]
    arrow = pa.schema(types)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = work(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[name], type=kind) if not isinstance(columns[name], pa.Array)
                     else columns[name].cast(kind) for name, kind in types],
                    schema=arrow,
                )

    return docs.mapInArrow(run, fields)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], Iterable[bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts ``keep`` answers with true.

    ``keep`` gets the texts of a slice, null ones as empty; the rows themselves stay as they are.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [flag for part in slices(batch) for flag in keep(part.column("text"))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
        "binary": pa.binary(), "boolean": pa.bool_(),
    }[name]
