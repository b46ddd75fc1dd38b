"""Building blocks of the SQL statements kept beside the jobs.

Each job that can be stated in plain SQL carries that statement as a constant; the tests run it
in DuckDB over the same tables and compare. These helpers spell out the load's cleaning once.
"""

from __future__ import annotations

from area_analytics.layout import MEASURE_LAYOUT

_TRIMMED = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def int32_sql(column: str = "TotalPop") -> str:
    """SQL for reading population text as a 32-bit integer (null when unreadable)."""
    t = _TRIMMED.format(c=column)
    return (
        f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END"
    )


def complete_sql(id_column: str) -> str:
    """SQL predicate: no null in any column and no NaN in any floating column."""
    names = [id_column, *(n for n, _ in MEASURE_LAYOUT), "UpdatedAt"]
    parts = [f"{n} IS NOT NULL" for n in names]
    parts += [f"NOT isnan({n})" for n, t in MEASURE_LAYOUT if t == "double"]
    return " AND ".join(parts)


def cleaned_sql(table: str, id_column: str) -> str:
    """SQL for the cleaned table: complete rows, population as int."""
    return (
        f"SELECT * REPLACE ({int32_sql()} AS TotalPop) FROM {table} "
        f"WHERE {complete_sql(id_column)}"
    )


CLEAN_COUNTIES = cleaned_sql("counties", "CensusId")
CLEAN_TRACTS = cleaned_sql("tracts", "CensusTract")
