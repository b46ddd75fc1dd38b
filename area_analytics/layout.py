"""Column layout of the delivered county and tract files.

Both kinds share the measure columns; they differ in the name of the id column. The layout is
used to type parsed CSV fields by their header names.
"""

from __future__ import annotations

# Id column of each kind of file, as named in its header.
ID_COLUMNS = {"county": "CensusId", "tract": "CensusTract"}
# Header name of the first column -> kind of file.
KIND_BY_ID = {v: k for k, v in ID_COLUMNS.items()}

# Columns kept as text: the names and the raw population.
TEXT_COLUMNS = ("State", "County", "TotalPop")
# Counts, typed as 64-bit integers.
INTEGER_COLUMNS = ("Men", "Women", "Citizen", "Employed")

# Columns after the id, in file order, with their types.
MEASURE_LAYOUT = (
    ("State", "string"),
    ("County", "string"),
    ("TotalPop", "string"),
    ("Men", "bigint"),
    ("Women", "bigint"),
    ("Hispanic", "double"),
    ("White", "double"),
    ("Black", "double"),
    ("Native", "double"),
    ("Asian", "double"),
    ("Pacific", "double"),
    ("Citizen", "bigint"),
    ("Income", "double"),
    ("IncomeErr", "double"),
    ("IncomePerCap", "double"),
    ("Poverty", "double"),
    ("ChildPoverty", "double"),
    ("Drive", "double"),
    ("Carpool", "double"),
    ("Transit", "double"),
    ("Walk", "double"),
    ("WorkAtHome", "double"),
    ("MeanCommute", "double"),
    ("Employed", "bigint"),
    ("Unemployment", "double"),
)


def file_layout(kind: str) -> list[tuple[str, str]]:
    """Every column of a delivered file of ``kind`` with its type, id first."""
    return [(ID_COLUMNS[kind], "bigint"), *MEASURE_LAYOUT]


def column_type(name: str) -> str:
    """Type of a non-id header column: text, 64-bit integer or double."""
    if name in TEXT_COLUMNS:
        return "string"
    if name in INTEGER_COLUMNS:
        return "bigint"
    return "double"
