"""Loading delivered lines: compared with a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from area_analytics.plans import incremental, landing
from area_analytics.sources import commits
from area_analytics.sources import landing as lines_mod
from area_analytics.sources.records import header_names, read_records
from area_analytics.streaming import landing as stream_landing
from tests.helpers import as_bag

NULL_TOKENS = {"", " ", "NA", "N/A", "NULL", "null"}
COUNTS = {"Men", "Women", "Citizen", "Employed"}
TEXT = {"State", "County", "TotalPop"}
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+")


def split(line: str) -> list[str]:
    """Fields of a CSV line: commas outside double quotes split; quotes are removed, doubled
    quotes inside stand for one."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def whole(text, bits=64):
    return bool(WHOLE.fullmatch(text)) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def read_lines(rows):
    """(good rows, bad lines, audit, types) of landing lines, read line by line in Python."""
    files = defaultdict(list)
    for r in rows:
        files[r["FileName"]].append((r["LineNo"], r["Line"]))
    good, bad, audit, columns = [], [], {}, defaultdict(list)
    for name, lines in files.items():
        lines.sort()
        texts = {no: re.sub("\r$", "", re.sub("^﻿", "", t)) for no, t in lines}
        header = texts.get(1)
        names = split(header) if header is not None else []
        kind = {"CensusId": "county", "CensusTract": "tract"}.get(names[0] if names else None)
        counts = {"DataLines": 0, "GoodRows": 0, "BadLines": 0, "CleanRows": 0}
        for no, text in sorted(texts.items()):
            if no == 1 or text.strip() == "" or text == header:
                continue
            counts["DataLines"] += 1
            fields = split(text)
            if len(fields) != len(names):
                bad.append((name, no, text, "field_count"))
                counts["BadLines"] += 1
                continue
            if kind:
                for pos, (n, f) in enumerate(zip(names, fields)):
                    columns[(kind, pos + 1, n)].append(f)
            values = [None if f in NULL_TOKENS else f for f in fields]
            ok = kind is not None and values[0] is not None and whole(values[0])
            for n, v in list(zip(names, values))[1:]:
                if n in TEXT or v is None:
                    continue
                ok = ok and (whole(v) if n in COUNTS else bool(DECIMAL.fullmatch(v)))
            if not ok:
                bad.append((name, no, text, "bad_value"))
                counts["BadLines"] += 1
                continue
            row = dict(zip(names, values))
            income = row.get("Income")
            good.append((name, no, kind, int(values[0]), row.get("State"), row.get("County"),
                         row.get("TotalPop"), None if income is None else float(income)))
            counts["GoodRows"] += 1
            counts["CleanRows"] += all(v is not None for v in values)
        audit[name] = (name, kind, counts["DataLines"], counts["GoodRows"], counts["BadLines"],
                       counts["CleanRows"])
    types = []
    for (kind, pos, n), values in columns.items():
        present = [v for v in values if v != ""]
        if not present:
            t = "string"
        elif all(whole(v, 32) for v in present):
            t = "int"
        elif all(whole(v) for v in present):
            t = "bigint"
        elif all(DECIMAL.fullmatch(v) for v in present):
            t = "double"
        else:
            t = "string"
        types.append((kind, pos, n, t))
    return good, bad, list(audit.values()), types


@pytest.fixture(scope="module", params=["tiny", "odd", "made_up"])
def case(request, spark, tmp_path_factory):
    if request.param == "made_up":
        folder = str(tmp_path_factory.mktemp("lines"))
        spark.createDataFrame(MADE_UP_LINES, "LineId bigint, FileName string, LineNo int, Line string") \
            .write.parquet(f"{folder}/landing_lines.parquet")
    else:
        folder = request.getfixturevalue(request.param)
    rows = spark.read.parquet(f"{folder}/landing_lines.parquet").collect()
    return folder, read_lines(rows)


# Made-up delivered lines: a byte-order mark, carriage returns, a blank line, a repeated header,
# quoted commas and quotes, null tokens, bad numbers, too few and too many fields, an unknown
# header, and a file whose header line is missing.
_H = "CensusId,State,County,TotalPop,Men,Women,Hispanic,White,Black,Native,Asian,Pacific,Citizen,Income,IncomeErr,IncomePerCap,Poverty,ChildPoverty,Drive,Carpool,Transit,Walk,WorkAtHome,MeanCommute,Employed,Unemployment"
_TAIL = "10,11,1.5,2.5,3.5,4.5,5.5,6.5,12,100.0,5.0,50.0,1.0,2.0,3.0,4.0,5.0,6.0,7.0,8.0,13,9.0"
MADE_UP_LINES = [
    (1, "county_a.csv", 1, "﻿" + _H + "\r"),
    (2, "county_a.csv", 2, f'1000000001,Alder,"Ash, East",500.9,{_TAIL}\r'),
    (3, "county_a.csv", 3, ""),
    (4, "county_a.csv", 4, _H),
    (5, "county_a.csv", 5, f'1000000002,"Al ""Big"" der", Birch ,NA,{_TAIL}'),
    (6, "county_a.csv", 6, f"1000000003,Alder,Cedar,12e3,{_TAIL.replace('1.5', 'N/A')}"),
    (7, "county_a.csv", 7, f"1000000004,Alder,Dale,7,{_TAIL.replace('1.5', 'abc')}"),
    (8, "county_a.csv", 8, f"1000000005,Alder,Elm,7,{_TAIL.replace('10,', '10.5,', 1)}"),
    (9, "county_a.csv", 9, f"x1,Alder,Fir,7,{_TAIL}"),
    (10, "county_a.csv", 10, "1000000006,Alder,Gum"),
    (11, "county_a.csv", 11, f"1000000007,Alder,Hazel,7,{_TAIL},extra"),
    (12, "county_a.csv", 12, f"1000000008,Alder,Ivy,7,{_TAIL.replace('1.5', 'nan')}"),
    (13, "county_a.csv", 13, f"1000000009,,Juniper,null,{_TAIL}"),
    (14, "tract_b.csv", 1, _H.replace("CensusId", "CensusTract")),
    (15, "tract_b.csv", 2, f"100000000101,Alder,Ash,1.5e2,{_TAIL}"),
    (16, "tract_b.csv", 3, "   "),
    (17, "other_c.csv", 1, "Id,Name"),
    (18, "other_c.csv", 2, "1,x"),
    (19, "county_d.csv", 2, f"1000000010,Brook,Kale,9,{_TAIL}"),
]


def test_parse_landing_files(spark, case):
    folder, (good, _, _, _) = case
    assert as_bag(landing.parse_landing_files(spark, folder).collect()) == as_bag(good)


def test_quarantine_bad_lines(spark, case):
    folder, (_, bad, _, _) = case
    assert as_bag(landing.quarantine_bad_lines(spark, folder).collect()) == as_bag(bad)


def test_load_audit_by_file(spark, case):
    folder, (_, _, audit, _) = case
    got = as_bag(landing.load_audit_by_file(spark, folder).where("DataLines > 0 OR Kind IS NOT NULL").collect())
    assert got == as_bag([a for a in audit if a[2] > 0 or a[1] is not None])


def test_infer_csv_schema(spark, case):
    folder, (_, _, _, types) = case
    assert as_bag(landing.infer_csv_schema(spark, folder).collect()) == as_bag(types)


def test_every_data_line_is_good_or_quarantined_once(spark, case):
    folder, _ = case
    classified = lines_mod.classify_lines(spark.read.parquet(f"{folder}/landing_lines.parquet"))
    data = classified.where(classified.Status.isin(*lines_mod.DATA_STATUSES)).count()
    good = landing.parse_landing_files(spark, folder).count()
    bad = landing.quarantine_bad_lines(spark, folder).count()
    assert data == good + bad


def test_read_csv_null_tokens_types_population(spark, case):
    folder, (good, _, _, _) = case
    got = {(r["FileName"], r["LineNo"]): r["TotalPop"] for r in landing.read_csv_null_tokens(spark, folder).collect()}
    assert len(got) == len(good)
    made_up = {("county_a.csv", 2): 500, ("county_a.csv", 5): None, ("county_a.csv", 6): 12000,
               ("tract_b.csv", 2): 150}
    for key, value in made_up.items():
        if key in got:
            assert got[key] == value


def test_refresh_keeps_clean_rows_and_publishes(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    result = landing.refresh(spark, lines, scratch)
    rows = result.rows()
    clean = landing.load_audit_by_file(spark, odd).agg({"CleanRows": "sum"}).first()[0]
    assert rows.count() == clean
    assert spark.table("county").count() + spark.table("tract").count() == rows.count()
    assert set(result.reports) == {
        "population_by_state", "county_summary", "top_counties", "top_join_rows", "top_density",
    }
    for name, report in result.reports.items():
        assert report.count() == landing.stored_reports(spark, scratch)[name].count() > 0


def test_refresh_with_missing_input_keeps_earlier_tables(spark, tiny, scratch):
    landing.refresh(spark, spark.read.parquet(f"{tiny}/landing_lines.parquet"), scratch)
    before = sorted(spark.table("county").collect())
    with pytest.raises(Exception):
        landing.refresh(spark, spark.read.parquet(f"{scratch}/no-such-input.parquet"), scratch)
    assert sorted(spark.table("county").collect()) == before


def test_refresh_that_fails_at_the_second_table_keeps_both(spark, tiny, scratch, monkeypatch):
    lines = spark.read.parquet(f"{tiny}/landing_lines.parquet")
    landing.refresh(spark, lines, scratch)
    before = [sorted(spark.table(name).collect()) for name in ("county", "tract")]
    typed = lines_mod.clean_typed_rows

    def failing(classified, kind, others=()):
        rows = typed(classified, kind, others).limit(1)
        return rows.withColumn("State", lines_mod.F.raise_error(lines_mod.F.lit("stop"))) if kind == "tract" else rows

    monkeypatch.setattr(lines_mod, "clean_typed_rows", failing)
    with pytest.raises(Exception, match="stop"):
        landing.refresh(spark, lines, scratch)
    assert [sorted(spark.table(name).collect()) for name in ("county", "tract")] == before


def made_up_lines(spark, texts):
    rows = [(k, "county_x.csv", k, text) for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "LineId bigint, FileName string, LineNo int, Line string")


def test_a_line_with_very_many_quotes_is_quarantined(spark):
    lines = made_up_lines(spark, [_H, '"' * 100_000 + ",x", f"1,Alder,Ash,5,{_TAIL}"])
    found = {r["LineNo"]: r["Status"] for r in lines_mod.classify_lines(lines).collect()}
    assert found == {1: "header", 2: "field_count", 3: "good"}


def test_a_header_without_lines_still_has_types(spark):
    types = lines_mod.infer_types(lines_mod.classify_lines(made_up_lines(spark, [_H]))).collect()
    assert len(types) == 26 and {r["Type"] for r in types} == {"string"}


def test_a_row_with_an_unknown_empty_column_is_incomplete(spark):
    lines = made_up_lines(spark, [_H + ",Extra", f"1,Alder,Ash,5,{_TAIL},", f"2,Alder,Ash,5,{_TAIL},6"])
    classified = lines_mod.classify_lines(lines)
    assert [r["CensusId"] for r in lines_mod.clean_typed_rows(classified, "county").collect()] == [2]
    assert lines_mod.audit_by_file(classified).first()["CleanRows"] == 1


def test_csv_files_become_published_tables(spark, scratch):
    for kind, name in (("county", "CensusId"), ("tract", "CensusTract")):
        header = _H.replace("CensusId", name)
        lines = [header, f'7,Alder,"Ash, East",500.9,{_TAIL}', f"8,Alder,NA,5,{_TAIL}", f"9,Birch,Elm,abc,{_TAIL}"]
        with open(f"{scratch}/{kind}.csv", "w") as file:
            file.write("\n".join(lines))
    result = landing.load_csv(spark, f"{scratch}/county.csv", f"{scratch}/tract.csv", f"{scratch}/out")
    # NA is a name like any other here
    expected = [(7, "Alder", "Ash, East", 500), (8, "Alder", "NA", 5), (9, "Birch", "Elm", None)]
    columns = ["CensusId", "State", "County", "TotalPop"]
    assert as_bag(spark.table("county").select(columns).collect()) == as_bag(expected)
    assert result.tables["tract"].count() == 3 and result.reports["top_density"].count() == 2
    assert landing.loaded_rows(result).groupBy("Kind").count().count() == 2
    with pytest.raises(Exception):
        landing.load_csv(spark, f"{scratch}/county.csv", f"{scratch}/missing.csv", f"{scratch}/out")
    assert spark.table("county").count() == 3


def test_resume_with_no_lines_stores_nothing(spark, odd, scratch):
    empty = spark.read.parquet(f"{odd}/landing_lines.parquet").limit(0)
    target = f"{scratch}/resumable-empty"
    assert landing.resume_load(spark, empty, target, parts=3) is True
    assert all(landing.stored_load(spark, target, kind).count() == 0 for kind in landing.KINDS)


def test_resume_after_stops_equals_one_load(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    target = f"{scratch}/resumable"
    # A stopped run: part 0 written but never committed; its leftovers must not show.
    assert landing.resume_load(spark, lines, target, parts=4, max_parts=0) is False
    (lines.limit(3).write.mode("overwrite").parquet(f"{target}/data/part=0"))
    runs = 0
    while not landing.resume_load(spark, lines, target, parts=4, max_parts=1):
        runs += 1
    assert runs >= 3
    once = landing.refresh(spark, lines, f"{scratch}/once")
    for kind, table in once.tables.items():
        stored = landing.stored_load(spark, target, kind)
        assert as_bag(stored.drop("FileName", "LineNo").collect()) == as_bag(table.collect())
        assert stored.groupBy("FileName", "LineNo").count().where("count > 1").count() == 0
    log = commits.read_log(spark, target)
    assert log.where(f"Step = {landing.STAGED_STEP}").count() == 1
    assert sorted(r["Step"] for r in log.where("Step >= 0").collect()) == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        landing.resume_load(spark, lines, target, parts=5)


def test_files_that_lack_or_add_columns_load_whole(spark, scratch):
    names = _H.split(",")
    short = ",".join(n for n in names if n != "Income")
    values = dict(zip(names, f"1,Alder,Ash,5,{_TAIL}".split(",")))
    line = ",".join(v for n, v in values.items() if n != "Income")
    files = {"county_a.csv": [short, line, line + ",9"], "county_b.csv": [_H + ",Note,note", f"2,Alder,Ash,5,{_TAIL},7.5,1", f"3,Alder,Ash,5,{_TAIL},,1"]}
    lines = spark.createDataFrame(
        [(100 * k + n, name, n, text) for k, (name, own) in enumerate(files.items()) for n, text in enumerate(own, 1)],
        "LineId long, FileName string, LineNo int, Line string",
    )
    audit = lines_mod.audit_by_file(lines_mod.classify_lines(lines))
    assert {r["FileName"]: r["CleanRows"] for r in audit.collect()} == {"county_a.csv": 1, "county_b.csv": 1}
    expected = [(1, None, None), (2, 1.0, 7.5)]
    loaded = landing.refresh(spark, lines, f"{scratch}/once").tables["county"]
    assert landing.resume_load(spark, lines, f"{scratch}/parts", parts=2)
    lines.coalesce(1).write.parquet(f"{scratch}/in")
    stream_landing.stream_landing_lines(spark, f"{scratch}/in", f"{scratch}/stream")
    streamed = stream_landing.stored_rows(spark, f"{scratch}/stream", "county", loaded.schema)
    for rows in (loaded, landing.stored_load(spark, f"{scratch}/parts", "county"), streamed):
        found = rows.select("CensusId", F.col("Income").isNotNull().cast("double").alias("Income"), "Note").collect()
        assert sorted((r[0], r[1] or None, r[2]) for r in found) == expected


def test_earlier_reports_stay_readable_after_a_new_load(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    first = landing.refresh(spark, lines, scratch).reports["population_by_state"]
    before = first.collect()
    landing.refresh(spark, lines.limit(0), scratch)
    assert first.collect() == before


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_with_line_breaks_are_read_by_many_tasks(spark, scratch, end):
    rng = random.Random(5)
    rows = []
    for name in "ab":
        own = [(k, "".join(rng.choice('aé ",\n\r') for _ in range(rng.choice([0, 3, 300]))), rng.choice(["NA", " y ", ""])) for k in range(150)]
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerows([("k", "a", "b"), *own])
        rows += [tuple(None if value == "" else value for value in row) for row in own]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert header_names(spark, scratch) == ["k", "a", "b"]
        assert as_bag(read_records(spark, scratch, "k int, a string, b string").collect()) == as_bag(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_files_that_imply_other_types_stand_out(spark):
    files = {
        "a.csv": ["CensusId,State,Men,Income", "1,Alder,5,", "2,Alder, 7 ,"], "b.csv": ["CensusId,Men,State", "3,1.5,Elm", "4,1,5,6"],
        "c.csv": ["CensusId,Men,State,Income", "x,3000000000,NA,2e3"], "t.csv": ["CensusTract,Men"],
    }
    lines = spark.createDataFrame(
        [(n, name, n, text) for name, own in files.items() for n, text in enumerate(own, 1)], "LineId long, FileName string, LineNo int, Line string"
    )
    found = as_bag(lines_mod.types_by_file(lines_mod.classify_lines(lines)).collect())
    assert found == as_bag([
        ("county", "CensusId", "int", 2, "a.csv"), ("county", "CensusId", "string", 1, "c.csv"), ("county", "State", "string", 3, "a.csv"),
        ("county", "Men", "int", 1, "a.csv"), ("county", "Men", "double", 1, "b.csv"), ("county", "Men", "bigint", 1, "c.csv"),
        ("county", "Income", "empty", 1, "a.csv"), ("county", "Income", "absent", 1, "b.csv"), ("county", "Income", "double", 1, "c.csv"),
        ("tract", "CensusTract", "empty", 1, "t.csv"), ("tract", "Men", "empty", 1, "t.csv"),
    ])


def test_reports_kept_file_by_file_equal_a_full_run(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    names = sorted(r["FileName"] for r in lines.select("FileName").distinct().collect())
    for group in (names[::2], names[1::2]):
        added = lines.where(F.col("FileName").isin(group))
        assert incremental.add_files(spark, added, scratch)
        so_far = lines.where(F.col("FileName").isin(names if group == names[1::2] else group))
        classified = lines_mod.classify_lines(so_far)
        full = landing.standard_reports(*(lines_mod.clean_typed_rows(classified, kind) for kind in ("county", "tract")))
        assert as_bag(incremental.report_rows(incremental.current_reports(spark, scratch)).collect()) == as_bag(incremental.report_rows(full).collect())
        # adding files again changes nothing
        assert not incremental.add_files(spark, added, scratch)
