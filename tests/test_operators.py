"""Generic operators on small hand-built tables, checked against plain Python.

Every table here is built by the test and includes odd rows: missing values,
repeated rows and one key holding a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tablekit.functions import dates, rows, text, udfs
from tablekit.operators import groups, ordering, positions, reshape, setops
from tablekit.plans import exports
from tablekit.plans.tables import SCHEMAS
from tablekit.sources import generate

ROWS = [(1, "a", 5.0, 2), (2, "b", None, 7), (3, "a", 1.5, None), (4, None, 9.0, 3),
        (5, "a", 5.0, 2), (6, "c", -2.0, 0), (7, "a", 4.0, 8)]
SCHEMA = "id long, cat string, x double, k int"


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


# ---------------------------------------------------------------- positions

def test_take_slice_every_nth(table):
    ids = [r[0] for r in sorted(ROWS)]
    got = [r["id"] for r in positions.take_positions(table, ["id"], [0, 2, -1]).orderBy("pos").collect()]
    assert got == [ids[0], ids[2], ids[-1]]
    got = [r["id"] for r in positions.slice_rows(table, ["id"], 2, -2).orderBy("pos").collect()]
    assert got == ids[2:-2]
    got = [r["id"] for r in positions.slice_rows(table, ["id"], None, 3).orderBy("pos").collect()]
    assert got == ids[:3]
    got = [r["id"] for r in positions.every_nth_row(table, ["id"], 3).orderBy("pos").collect()]
    assert got == ids[2::3]


def test_reverse_rows_descending_order(table):
    got = positions.reverse_rows(table, [F.col("x").desc_nulls_last(), "id"]).orderBy("pos").collect()
    forward = sorted(ROWS, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert [r["id"] for r in got] == [r[0] for r in reversed(forward)]
    assert [r["pos"] for r in got] == list(range(len(ROWS)))


def test_mask_positions_and_zero_diagonals(table):
    masked = positions.mask_positions(table, ["id"], ["x", "k"], start=1, stop=3).orderBy("pos").collect()
    for r in masked:
        if 1 <= r["pos"] < 3:
            assert r["x"] is None and r["k"] is None
        else:
            src = ROWS[r["pos"]]
            assert (r["x"], r["k"]) == (src[2], src[3])
        assert r["cat"] == ROWS[r["pos"]][1]
    data = [(i, i * 10, i * 100, i * 1000) for i in range(5)]
    df = table.sparkSession.createDataFrame(data, "id long, a long, b long, c long")
    got = positions.zero_diagonals(df, ["id"], ["a", "b", "c"]).orderBy("pos").collect()
    n = len(data)
    for r in got:
        for i, c in enumerate(["a", "b", "c"]):
            want = 0 if r["pos"] == i or n - 1 - r["pos"] == i else data[r["pos"]][i + 1]
            assert r[c] == want


def test_zip_and_stack(spark, table):
    other = spark.createDataFrame([(10, "p"), (20, "q")], "oid long, label string")
    got = positions.zip_by_position(table, ["id"], other, ["oid"]).orderBy("pos").collect()
    assert len(got) == len(ROWS)
    assert [(r["id"], r["label"]) for r in got[:3]] == [(1, "p"), (2, "q"), (3, None)]
    stacked = positions.stack_columns(table, ["id"], ["x", "k"]).orderBy("pos").collect()
    want = [r[2] for r in ROWS] + [None if r[3] is None else float(r[3]) for r in ROWS]
    assert [r["value"] for r in stacked] == want
    assert [r["pos"] for r in stacked] == list(range(2 * len(ROWS)))


# ---------------------------------------------------------------- set operations

def test_difference_keeps_duplicates_and_matches_null(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z"), (4, "w")], "n int, s string")
    b = spark.createDataFrame([(2, None), (3, "z"), (3, "z")], "n int, s string")
    got = sorted(tuple(r) for r in setops.difference(a, b).collect())
    assert got == [(1, "x"), (1, "x"), (4, "w")]
    sym = sorted(tuple(r) for r in setops.symmetric_difference(a, b, ["n"]).collect())
    assert sym == [(1, "x"), (1, "x"), (4, "w")]
    c = spark.createDataFrame([(9, "q")], "n int, s string")
    sym = sorted((tuple(r) for r in setops.symmetric_difference(a, c).collect()),
                 key=lambda t: (t[0], str(t[1])))
    assert sym == [(1, "x"), (1, "x"), (2, None), (3, "z"), (4, "w"), (9, "q")]


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in setops.union_by_name(a, b).collect()) == [(1, "x"), (2, "y")]
    c = spark.createDataFrame([(3, "z")], "m int, t string")
    got = setops.union_by_position(a, c)
    assert got.columns == ["n", "s"] and got.count() == 2


# ---------------------------------------------------------------- column operators

def test_column_selection_and_renames(table):
    assert reshape.select_positions(table, 1, -1).columns == ["cat", "x"]
    assert reshape.select_labels(table, "cat", "k").columns == ["cat", "x", "k"]
    assert reshape.rename_columns(table, {"x": "k", "k": "x"}).columns == ["id", "cat", "k", "x"]
    assert reshape.drop_positions(table, [0, -1]).columns == ["cat", "x"]
    doubled = reshape.map_columns_by_type(table, lambda c: c * 10).orderBy("id").collect()
    assert [r["k"] for r in doubled] == [None if r[3] is None else r[3] * 10 for r in ROWS]
    assert [r["x"] for r in doubled] == [r[2] for r in ROWS]


def test_null_counts(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "v double, s string")
    got = {r["column"]: r for r in reshape.null_counts(df).collect()}
    assert (got["v"]["missing"], got["v"]["present"]) == (2, 1)
    assert (got["s"]["missing"], got["s"]["present"]) == (1, 2)
    assert math.isclose(got["s"]["missing_percent"], 100 / 3)
    assert got["v"]["any_missing"] and got["v"]["position"] == 0


def test_lump_rare_values(table):
    got = {r["id"]: r["cat"] for r in reshape.lump_rare_values(table, "cat", 1).collect()}
    assert got == {r[0]: ("a" if r[1] == "a" else "Other") for r in ROWS}


def test_label_of_max_skips_missing_and_takes_first(table):
    got = {r["column"]: r["label"] for r in reshape.label_of_max(table, "id", ["x", "k"], ["id"]).collect()}
    assert got == {"x": 4, "k": 7}


def test_value_counts_and_grand_mean(table):
    got = {r["value"]: r["count"] for r in reshape.value_counts_all_columns(table, ["cat", "k"]).collect()}
    want = Counter([r[1] for r in ROWS] + [None if r[3] is None else str(r[3]) for r in ROWS])
    assert got == dict(want)
    cells = [v for r in ROWS for v in (r[2], r[3]) if v is not None]
    row = reshape.grand_mean(table, ["x", "k"]).first()
    assert row["cells"] == len(cells) and math.isclose(row["grand_mean"], sum(cells) / len(cells))


def test_group_all_numeric_and_joins(spark, table):
    got = {r["cat"]: r for r in reshape.group_all_numeric(table, ["cat"], "sum").collect()}
    pdf = pd.DataFrame(ROWS, columns=["id", "cat", "x", "k"])
    want = pdf.groupby("cat", dropna=False)[["id", "x", "k"]].sum(min_count=1)
    assert got["a"]["id"] == want.loc["a", "id"] and got["a"]["x"] == want.loc["a", "x"]
    assert None in got
    right = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("c", 3.0)], "cat string, x double")
    joined = reshape.join_with_suffixes(table, right, ["cat"])
    assert set(joined.columns) == {"cat", "id", "x_x", "k", "x_y"}
    assert joined.count() == 4 * 2 + 1
    scalar = table.agg(F.avg("x").alias("m"))
    above = {r["id"] for r in reshape.filter_above_scalar(table, "x", scalar).collect()}
    mean = pdf["x"].mean()
    assert above == {r[0] for r in ROWS if r[2] is not None and r[2] > mean}


# ---------------------------------------------------------------- row functions and text

def test_row_functions(spark):
    data = [(1.0, 5.0, None), (None, None, None), (2.0, 2.0, 0.0), (-1.0, 4.0, 3.0)]
    df = spark.createDataFrame(data, "a double, b double, c double")
    st = rows.row_stats(["a", "b", "c"])
    got = df.select(rows.row_sum(["a", "b", "c"]).alias("sum"), *[e.alias(k) for k, e in st.items()],
                    rows.row_min_max_ratio(["a", "b", "c"]).alias("ratio"),
                    rows.row_nth_largest(["a", "b", "c"], 2).alias("second")).collect()
    for r, d in zip(got, data):
        present = [v for v in d if v is not None]
        assert r["sum"] == (None if None in d else sum(d))
        assert r["n"] == len(present)
        if present:
            s = pd.Series(present)
            assert math.isclose(r["mean"], s.mean())
            assert (r["std"] is None) == (len(present) < 2)
            if len(present) > 1:
                assert math.isclose(r["std"], s.std())
            assert r["second"] == (sorted(present, reverse=True)[1] if len(present) > 1 else None)
            mx = max(present)
            assert r["ratio"] == (None if mx == 0 else min(present) / mx)
        else:
            assert r["mean"] is None and r["second"] is None


def _rarest_fill(s: str) -> str:
    chars = [c for c in s if c != " "]
    if not chars:
        return s
    counts = Counter(chars)
    best = min(dict.fromkeys(chars), key=lambda c: counts[c])
    return s.replace(" ", best)


def test_text_functions(spark):
    words = ["hello world", "aa bb c", "   ", "", None, "abc abc d e"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = df.select(text.fill_spaces_rarest_char("w").alias("f"), text.char_count("w", "aeiou").alias("v"),
                    text.recode("w", {"hello world": 1}).alias("r")).collect()
    for r, w in zip(got, words):
        assert r["f"] == (None if w is None else _rarest_fill(w))
        assert r["v"] == (None if w is None else sum(ch in "aeiou" for ch in w))
        assert r["r"] == (1 if w == "hello world" else None)
    nums = spark.createDataFrame([(0.125,), (1234.5,), (None,)], "v double")
    got = nums.select(text.format_fixed("v", 2).alias("f"), text.format_percent("v").alias("p")).collect()
    assert [r["f"] for r in got] == ["0.13", "1234.50", None]
    assert [r["p"] for r in got] == ["12.50%", "123450.00%", None]


def test_udf_helpers(spark):
    df = spark.createDataFrame([("MiXed",), (None,)], "s string")
    lower = udfs.scalar_udf(str.lower, "string")
    assert [r[0] for r in df.select(lower("s")).collect()] == ["mixed", None]
    nums = spark.createDataFrame([(1, 5, None), (3, 2, 4)], "a int, b int, c int")
    top2 = udfs.row_udf(lambda cells: sorted((c for c in cells if c is not None), reverse=True)[:2],
                        "array<int>")
    assert [r[0] for r in nums.select(top2(["a", "b", "c"])).collect()] == [[5, 1], [4, 3]]


# ---------------------------------------------------------------- dates and generated tables

def test_date_functions(spark):
    df = spark.createDataFrame([("2020-03-04",), ("05 Jan 1999",), ("1987",), ("bad",), (None,)], "s string")
    got = [r[0] for r in df.select(dates.parse_date("s")).collect()]
    assert got == [dt.date(2020, 3, 4), dt.date(1999, 1, 5), dt.date(1987, 1, 1), None, None]
    df = spark.createDataFrame([("Jan 1990",), ("Feb 2001",)], "s string")
    assert [r[0] for r in df.select(dates.month_to_day("s", 15)).collect()] == [dt.date(1990, 1, 15),
                                                                               dt.date(2001, 2, 15)]
    df = spark.createDataFrame([(dt.date(2061, 5, 1),), (dt.date(1961, 5, 1),)], "d date")
    assert [r[0] for r in df.select(dates.fix_century("d", 2000)).collect()] == [dt.date(1961, 5, 1)] * 2


def test_generated_tables(spark):
    spine = generate.date_spine(spark, dt.date(2024, 2, 25), dt.date(2024, 3, 10))
    assert spine.count() == 15
    sundays = [r[0] for r in generate.date_spine(spark, dt.date(2024, 2, 25), dt.date(2024, 3, 10),
                                                 weekday=1).orderBy("date").collect()]
    assert sundays == [dt.date(2024, 2, 25), dt.date(2024, 3, 3), dt.date(2024, 3, 10)]
    gen = generate.random_columns(spark, 500, uniform={"u": (2.0, 3.0)}, integers={"i": (-3, 4)}, seed=5)
    st = gen.agg(F.min("u"), F.max("u"), F.min("i"), F.max("i"), F.count("*")).first()
    assert 2.0 <= st[0] and st[1] < 3.0 and st[2] >= -3 and st[3] <= 3 and st[4] == 500
    again = generate.random_columns(spark, 500, uniform={"u": (2.0, 3.0)}, integers={"i": (-3, 4)}, seed=5)
    assert sorted(gen.collect()) == sorted(again.collect())
    lookup = generate.literal_table(spark, [("a", 1)], "code string, n int")
    assert lookup.collect()[0]["n"] == 1


# ---------------------------------------------------------------- chart data


# ---------------------------------------------------------------- grouped user code

def test_every_group_comes_whole_in_one_call(spark):
    data = [(None if i % 50 == 0 else (7 if i % 3 else i % 11), float(i)) for i in range(3000)]
    df = spark.createDataFrame(data, "g long, v double")

    def median(batches):
        whole = pd.concat(list(batches))
        return pd.DataFrame({"g": [whole["g"].iat[0]], "n": [len(whole)], "m": [whole["v"].median()]})

    rows_ = groups.for_each_group_in_batches(df, ["g"], median, "g long, n long, m double").collect()
    got = {r["g"]: (r["n"], r["m"]) for r in rows_}
    pdf = pd.DataFrame(data, columns=["g", "v"])
    want = {(None if pd.isna(k) else int(k)): (len(s), float(s.median()))
            for k, s in pdf.groupby("g", dropna=False)["v"]}
    assert got == want and len(rows_) == len(want)


def test_group_code_may_return_rows_and_read_part_of_a_group(spark):
    big = 2**60 + 1  # not a float
    df = spark.createDataFrame([(g, None if g == 3 else big + i) for g in range(2000) for i in range(3)], "g long, v long")

    def head(batches):
        first = next(batches)
        return [(int(first["g"].iat[0]), None if first["v"].isna().any() else int(first["v"].max()))]

    got = groups.for_each_group_in_batches(df, ["g"], head, "g long, v long").collect()
    assert sorted(tuple(r) for r in got) == [(g, None if g == 3 else big + 2) for g in range(2000)]


# ---------------------------------------------------------------- flags, weekly totals, inferred CSV

def test_flag_and_mask(spark):
    from tablekit.functions import numeric
    df = spark.createDataFrame([(1,), (None,), (6,)], "v int")
    got = df.select(numeric.flag(F.col("v") > 3).alias("f"), numeric.flag(F.col("v") > 3, True).alias("i"),
                    numeric.mask_where("v", F.col("v") > 3).alias("m")).collect()
    assert [tuple(r) for r in got] == [(False, 0, 1), (False, 0, None), (True, 1, None)]


def test_weekly_totals_split_iso_years(spark):
    from tablekit.operators import aggregate
    rows_ = [("A", dt.date(2020, 12, 31), 1), ("A", dt.date(2021, 1, 3), 2), ("A", dt.date(2021, 1, 4), 4),
             ("B", dt.date(2021, 1, 3), 8), ("A", dt.date(2021, 1, 3), None)]
    df = spark.createDataFrame(rows_, "k string, d date, q int")
    got = {(r["k"], r["week_year"], r["week"]): r["total"]
           for r in aggregate.weekly_totals(df, ["k"], "d", "q").collect()}
    # 2020-12-31 and 2021-01-03 both belong to ISO week 53 of 2020; 2021-01-04 starts 2021.
    assert all(d.isocalendar()[:2] == (2020, 53) for _, d, _ in rows_ if d != dt.date(2021, 1, 4))
    want = {("A", 2020, 53): 3, ("A", 2021, 1): 4, ("B", 2020, 53): 8}
    assert got == want
    one = aggregate.weekly_totals(df, ["k"], "d", "q", week_year=2021).collect()
    assert {r["week_year"] for r in one} == {2021} and len(one) == 1


def test_text_exports_return_unchanged(spark, tmp_path):
    texts = [None, "", " ", "a\nb", "a\r\nb", 'say "x"', '"', "end\\", "\\n", "\\e", "\\", "tab\there", "é, ü"]
    lines = spark.createDataFrame([(i, 1, t, t, "$8.75 ") for i, t in enumerate(texts)], SCHEMAS["menu_orders"])
    exports.write_menu_export(lines, str(tmp_path / "menu"))
    assert sorted(exports.read_menu_export(spark, str(tmp_path / "menu")).collect()) == sorted(lines.collect())
    rows = [("1", "s", t, 1, None, 2.5, None, t) for t in texts]
    invoices = spark.createDataFrame(rows, SCHEMAS["invoice_lines"])
    exports.write_invoice_latin1(invoices, str(tmp_path / "invoices"))
    got = exports.read_invoice_latin1(spark, str(tmp_path / "invoices")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, invoices.collect()))


def test_group_index_over_many_partitions(spark):
    """Positions within groups stay right when one group spans partitions; a missing key is a group."""
    data = [(("hot" if i % 3 else None) if i % 10 else "rare", i * 37 % 500) for i in range(500)] + [("hot", 1)] * 3
    got = ordering.group_index(spark.createDataFrame(data, "g string, n int"), ["g"], ["n"], num_partitions=7).collect()
    assert Counter((r.g, r.n) for r in got) == Counter(data)
    for g in ("hot", "rare", None):
        own = sorted((r.pos, r.n) for r in got if r.g == g)
        assert [p for p, _ in own] == list(range(len(own))) and [n for _, n in own] == sorted(n for _, n in own)
        assert {r.group_size for r in got if r.g == g} == {len(own)}


# ---------------------------------------------------------------- long groups and frequent keys

def _neighbour_rows(spark, rows, **options):
    table = spark.createDataFrame(rows, "g string, t int, v int")
    got = ordering.neighbours(table, ["g"], ["t", "v"], ["v"], F.floor(F.col("t") / 10), lags=2, leads=2, **options)
    assert got.columns == ["g", "t", "v", "v_lag1", "v_lag2", "v_lead1", "v_lead2"]
    return Counter(tuple(r) for r in got.collect())


def test_neighbours_of_long_groups(spark):
    """Groups cut by period give the neighbours of one plain window, also across short and empty periods."""
    rows = [("long", t, v) for t, v in [(1, 1), (2, None), (11, 3), (35, 4), (36, 5), (37, 6), (38, 7), (39, 8), (70, 9)]]
    rows += [("short", 5, 1), ("short", 15, 2), (None, 1, 1), (None, 12, 2), (None, 13, 3), ("one", 1, 1)]
    want = Counter()
    for g in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2] or 0))
        for i, r in enumerate(own):
            near = [own[j][2] if 0 <= j < len(own) else None for j in (i - 1, i - 2, i + 1, i + 2)]
            want[(*r, *near)] += 1
    assert _neighbour_rows(spark, rows) == want
    assert _neighbour_rows(spark, rows, long_group=3) == want
    assert _neighbour_rows(spark, rows, long_group=1) == want


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("frequent_rows", [None, 50])
def test_null_safe_join_with_a_frequent_key(spark, how, frequent_rows):
    left = [("hot", i % 7) for i in range(400)] + [(None, i) for i in range(60)] + [("a", 1), ("a", 1), ("b", 2)]
    right = [("hot", 10), ("hot", 11), (None, 12), ("a", None), ("c", 14), ("c", 14)]
    want = Counter((k, x, y) for k, x in left for j, y in right if k == j)
    if how != "inner":
        want += Counter((k, x, None) for k, x in left if k not in {j for j, _ in right})
    if how == "full":
        want += Counter((j, None, y) for j, y in right if j not in {k for k, _ in left})
    got = reshape.join_with_suffixes(spark.createDataFrame(left, "k string, v int"), spark.createDataFrame(right, "k string, v int"),
                                     ["k"], how, null_safe=True, frequent_rows=frequent_rows, parts=4)
    assert got.columns == ["k", "v_x", "v_y"]
    assert Counter(tuple(r) for r in got.collect()) == want


def test_rows_between_positions(spark):
    """Any stretch of positions equals that of a full sort; missing times come first."""
    rows = [(None if i % 40 == 0 else i * 7919 % 300 - 50, i) for i in range(400)]
    table = spark.createDataFrame(rows, "t int, id int")
    ranges = positions.range_counts(table, "t", 25)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for start, stop in [(0, 5), (5, 30), (190, 210), (399, 500), (500, 510), (0, 400)]:
        got = positions.rows_between(table, ranges, ["t", "id"], 25, start, stop).orderBy("pos").collect()
        assert [tuple(r) for r in got] == [(*r, start + i) for i, r in enumerate(ordered[start:stop])]


def test_totals_follow_the_schema(spark):
    rows = [("a", None, 1, 2.0, 3), ("a", 1, 2, float("nan"), 4), (None, 1, 5, None, 5)]
    table = spark.createDataFrame(rows, "k string, m int, x int, y double, later long")
    got = reshape.totals_by_level(table, {"fine": ["k", "m"], "k": ["k"], "all": []}, ["x", "y", "later"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(found) == 6
    assert found["all", None, None] == (3, 8, 8 / 3, 2.0, 2.0, 12, 4.0)
    assert found["k", None, None] == (1, 5, 5.0, None, None, 5, 5.0)
    assert found["fine", "a", 1] == (1, 2, 2.0, None, None, 4, 4.0)


def test_hide_every_nth_present_value(spark):
    rows = [("g", i, None if i == 2 else float(i)) for i in range(1, 8)] + [(None, 1, 5.0)]
    got = positions.hide_every_nth(spark.createDataFrame(rows, "g string, t int, v double"), ["v"], 3, ["g"], ["t"])
    hidden = {(r.g, r.t): (r.v, r.v_hidden) for r in got.collect()}
    assert [t for (g, t), (v, h) in hidden.items() if h is not None] == [4, 7]
    assert hidden["g", 4] == (None, 4.0) and hidden["g", 2] == (None, None) and hidden[None, 1] == (5.0, None)


def test_column_udf_gets_whole_columns(spark):
    joined = udfs.column_udf(lambda a, b: pc.binary_join_element_wise(a, pc.fill_null(b, "?"), "-"), "string")
    table = spark.createDataFrame([("x", "y"), ("x", None), (None, "y")], "a string, b string")
    assert [r[0] for r in table.select(joined("a", "b")).collect()] == ["x-y", "x-?", None]


# ---------------------------------------------------------------- replacing folders
