"""Exports of unknown columns: types and damaged lines against a plain reader, and whole tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from bags import assert_same_bag
from tablekit.plans.tables import SCHEMAS, read_table
from tablekit.plans.untyped_exports import export_column_types, export_damaged_lines, load_exports
from tablekit.sources.untyped import column_names


def _split(line):
    """Fields of a line, read character by character; None if a quote is out of place."""
    fields, i = [], 0
    while True:
        if line[i:i + 1] == '"':
            text, i = "", i + 1
            while True:
                end = line.find('"', i)
                if end < 0:
                    return None
                text, i = text + line[i:end], end + 1
                if line[i:i + 1] != '"':
                    break
                text, i = text + '"', i + 1
        else:
            end = line.find(",", i)
            text = line[i:] if end < 0 else line[i:end]
            if '"' in text:
                return None
            i += len(text)
        fields.append(text)
        if i == len(line):
            return fields
        if line[i] != ",":
            return None
        i += 1


def _is_date(v):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", v, re.A) and dt.date.fromisoformat(v))
    except ValueError:
        return False


KINDS = {"bigint": lambda v: re.fullmatch(r"-?[0-9]{1,18}", v), "double": lambda v: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v),
         "date": _is_date, "boolean": lambda v: v.lower() in ("true", "false"), "string": lambda v: True}


def _plain(rows):
    files, types, damaged = defaultdict(list), [], []
    for line_id, file_id, value in sorted(rows):
        bare = value[:-1] if value.endswith("\r") else value
        if bare.strip():
            files[file_id].append((line_id, value, _split(bare)))
    for file_id, lines in files.items():
        header = lines[0][2]
        if header is None:
            damaged += [(i, file_id, v, "quotes", None) for i, v, _ in lines]
            continue
        whole = [f for _, _, f in lines[1:] if f is not None and len(f) == len(header)]
        kinds = []
        for c, name in enumerate(header):
            present = [f[c] for f in whole if f[c]]
            kind = next(k for k, ok in KINDS.items()
                        if k == "string" or present and 100 * sum(bool(ok(v)) for v in present) >= 95 * len(present))
            kinds.append(KINDS[kind])
            types.append((file_id, c + 1, name, kind, len(present), sum(not KINDS[kind](v) for v in present)))
        for i, v, f in lines[1:]:
            bad = None if f is None else next((c + 1 for c, ok in enumerate(kinds) if c < len(f) and f[c] and not ok(f[c])), None)
            reason = "quotes" if f is None else "fields" if len(f) != len(header) else "value" if bad else None
            if reason:
                damaged.append((i, file_id, v, reason, bad if reason == "value" else None))
    return types, damaged


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_plain_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    types, damaged = _plain([tuple(r) for r in read_table(spark, data_dir, "export_text").collect()])
    assert_same_bag(export_column_types(spark, data_dir).collect(), types)
    assert_same_bag(export_damaged_lines(spark, data_dir).collect(), damaged)


# Made-up exports, damaged on purpose.
LINES = {
    1: ['id,"the ""name""",when,,Id', '1,"a, b",2020-02-29,true,9', '2,"",2020-02-28,FALSE,', ' ', '', '3,x,2020-01-01,true,1\r',
        '4,"x"y,2020-01-01,true,1', '5,x', '6,x,2020-02-30,true,1'] + [f'{i},é,2021-01-01,false,0.5' for i in range(7, 60)],
    2: ['a"b,c', '1,2', ' '],
    3: ['only'],
    4: ['n', '1234567890123456789', '-5', '"7"', '007'],
    None: ['k', '"' + 'long ""text"" ' * 3000 + '"', 'k'],
}


def test_odd_lines(spark, tmp_path):
    rows = [(100 * k + i, file, line) for k, (file, lines) in enumerate(LINES.items()) for i, line in enumerate(lines)]
    folder = str(tmp_path / "loaded")
    types, damaged = load_exports(spark.createDataFrame(rows[::-1], SCHEMAS["export_text"]), folder)
    want_types, want_damaged = _plain([(i, -1 if f is None else f, v) for i, f, v in rows])
    assert_same_bag(types.fillna(-1, "file_id").collect(), want_types)
    assert_same_bag(damaged.fillna(-1, "file_id").collect(), want_damaged)
    table = spark.read.parquet(f"{folder}/tables/file_id=1")
    assert table.dtypes == [("line_id", "bigint"), ("id", "bigint"), ('the "name"', "string"), ("when", "date"),
                            ("column_5", "boolean"), ("Id_6", "double")]
    first = table.orderBy("line_id").take(2)
    assert tuple(first[0])[1:] == (1, "a, b", dt.date(2020, 2, 29), True, 9.0)
    assert tuple(first[1])[1:] == (2, None, dt.date(2020, 2, 28), False, None)
    loaded = sum(spark.read.parquet(f"{folder}/tables/file_id={f}").count() for f in (1, 3, 4, "__HIVE_DEFAULT_PARTITION__"))
    blank, headers = 3, 4
    assert loaded + damaged.count() + blank + headers == len(rows)


def test_each_export_takes_one_job_more(spark, tmp_path):
    # More folders than Spark lists without a job of its own.
    files = 40
    text = spark.createDataFrame([(2 * f + i, f, v) for f in range(files) for i, v in enumerate((f"a{f}", "1"))], SCHEMAS["export_text"])
    spark.sparkContext.setJobGroup("many exports", "many exports")
    load_exports(text, str(tmp_path / "loaded"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert files < len(spark.sparkContext.statusTracker().getJobIdsForGroup("many exports")) < 2 * files


def test_names_are_unique():
    names = column_names(["a", "A", "", "a_2", "column_3"])
    assert Counter(n.lower() for n in names).most_common(1)[0][1] == 1 and names[0] == "a"
