"""Reports that SQL cannot state, checked against brute-force pandas and numpy.

Each test reads the same Parquet tables with pandas, recomputes the report the
slow, obvious way on one machine, and compares.  Every test runs on the small
tables and on the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bags import assert_same_bag
from tablekit.plans import invoices, movies, people, ratings, staff, wind
from tablekit.plans.ratings import STARS, keyed_sample
from tablekit.plans.tables import SCHEMAS, STATIONS

TITLE_YEAR = re.compile(r"(?s)^(.*?)\s*\((\d{4})\)\s*$", re.ASCII)
ANY_YEAR = re.compile(r"\((\d{4})\)", re.ASCII)


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir):
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def valid_pd(data_dir: str) -> pd.DataFrame:
    r = table(data_dir, "ratings")[["user_id", "movie_id", "rating", "ts"]]
    r = r.dropna(subset=["user_id", "movie_id", "ts"])
    r = r[r["rating"].isin(STARS)].drop_duplicates()
    return r.astype({"user_id": "int64", "movie_id": "int64", "ts": "int64"}).reset_index(drop=True)


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
            (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


# ---------------------------------------------------------------- per-group user code

def test_user_group_apply(spark, data_dir):
    got = ratings.user_group_apply(spark, data_dir).collect()
    v = valid_pd(data_dir)
    g = v.groupby("user_id").agg(ratings=("rating", "size"), mean_rating=("rating", "mean"),
                                 first_ts=("ts", "min"), last_ts=("ts", "max")).reset_index()
    assert_same_bag(got, list(g.itertuples(index=False, name=None)))


# ---------------------------------------------------------------- samples and splits

def test_train_test_split_is_a_partition(spark, data_dir):
    df = ratings.ratings_train_test_split(spark, data_dir)
    rows = df.collect()
    v = valid_pd(data_dir)
    assert_same_bag([r[:4] for r in rows], list(v[["user_id", "movie_id", "ts", "rating"]].itertuples(index=False, name=None)))
    labels = [r["split"] for r in rows]
    assert set(labels) <= {"train", "test"}
    n = len(labels)
    share = labels.count("test") / n
    assert abs(share - 0.2) <= 5 * math.sqrt(0.2 * 0.8 / n)
    again = ratings.ratings_train_test_split(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_sample_is_a_reproducible_subset(spark, data_dir):
    rows = [tuple(r) for r in ratings.ratings_sample_10pct(spark, data_dir).collect()]
    v = valid_pd(data_dir)
    universe = set(v[["user_id", "movie_id", "ts", "rating"]].itertuples(index=False, name=None))
    assert len(rows) == len(set(rows))
    assert set(rows) <= universe
    n = len(universe)
    assert abs(len(rows) / n - 0.1) <= 5 * math.sqrt(0.1 * 0.9 / n)
    again = [tuple(r) for r in ratings.ratings_sample_10pct(spark, data_dir).collect()]
    assert sorted(rows) == sorted(again)


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    one = keyed_sample(df.coalesce(1), 11, 0.3, ["id", "k"]).collect()
    many = keyed_sample(df.repartition(13), 11, 0.3, ["id", "k"]).collect()
    assert sorted(one) == sorted(many)


def test_release_lag_sample_histogram(spark, data_dir):
    got = sorted(movies.release_lag_sample_histogram(spark, data_dir).collect())
    sample = keyed_sample(ratings.valid_ratings(ratings.load_ratings(spark, data_dir)), movies.LAG_SAMPLE_SEED,
                          0.1, ["user_id", "movie_id", "ts", "rating"]).toPandas()
    m = table(data_dir, "movies")
    m["release"] = [int(x.group(1)) if (x := ANY_YEAR.search(t)) else None for t in m["title"]]
    j = sample.merge(m.dropna(subset=["release"]), on="movie_id")
    gaps = (pd.to_datetime(j["ts"], unit="s", utc=True).dt.year - j["release"]).astype(float).to_numpy()
    assert len(got) == 50
    assert sum(r["count"] for r in got) == len(gaps)
    if len(gaps):
        lo, hi = gaps.min(), gaps.max()
        w = (hi - lo) / 50.0
        bins = np.ones(len(gaps), dtype=int) if w == 0 else np.minimum(np.floor((gaps - lo) / w).astype(int) + 1, 50)
        want = np.bincount(bins, minlength=51)[1:]
        assert [r["count"] for r in got] == want.tolist()
        assert close(got[0]["lo"], lo) and close(got[-1]["hi"], hi)


# ---------------------------------------------------------------- distributions

def test_approx_quantiles_within_rank_error(spark, data_dir):
    got = {r["p"]: r["value"] for r in ratings.rating_approx_quantiles(spark, data_dir).collect()}
    vals = np.sort(valid_pd(data_dir)["rating"].to_numpy())
    n = len(vals)
    assert sorted(got) == ratings.QUANTILE_PROBS
    for p, v in got.items():
        assert v in set(vals.tolist())
        lo = np.quantile(vals, max(p - 0.01, 0.0), method="inverted_cdf")
        hi = np.quantile(vals, min(p + 0.01, 1.0), method="inverted_cdf")
        assert lo <= v <= hi, (p, v, lo, hi, n)
    assert got[0.0] == vals[0] and got[1.0] == vals[-1]


def test_movie_avg_density_matches_numpy_kde(spark, data_dir):
    got = sorted(ratings.movie_avg_density(spark, data_dir).collect())
    means = valid_pd(data_dir).groupby("movie_id")["rating"].mean().to_numpy()
    n = len(means)
    h = means.std(ddof=1) * n ** -0.2
    grid = np.linspace(means.min(), means.max(), 101)
    z = (grid[:, None] - means[None, :]) / h
    dens = np.exp(-0.5 * z * z).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["i"] for r in got] == list(range(101))
    for r, x, d in zip(got, grid, dens):
        assert close(r["x"], float(x)) and close(r["density"], float(d))
    area = np.trapezoid([r["density"] for r in got], grid)
    assert 0.5 < area <= 1.0 + 1e-9


def test_movie_popularity_deciles(spark, data_dir):
    got = sorted(ratings.movie_popularity_deciles(spark, data_dir).collect())
    counts = valid_pd(data_dir).groupby("movie_id").size().to_numpy().astype(float)
    assert sum(r["movies"] for r in got) == len(counts)
    assert got[0]["lo"] == counts.min() and got[-1]["hi"] == counts.max()
    edges = [r["lo"] for r in got] + [got[-1]["hi"]]
    assert edges == sorted(set(edges)) or len(got) == 1
    for i, r in enumerate(got):
        last = i == len(got) - 1
        inside = (counts >= r["lo"]) & ((counts <= r["hi"]) if last else (counts < r["hi"]))
        assert r["movies"] == int(inside.sum())
    # With few distinct values the approximate cut points are exact order statistics.
    want = {float(np.quantile(counts, p, method="inverted_cdf")) for p in ratings.DECILES}
    assert want | {counts.min(), counts.max()} == set(edges)


# ---------------------------------------------------------------- models and tests

def test_high_rating_logistic_matches_newton(spark, data_dir):
    got = {r["term"]: r["coefficient"] for r in movies.high_rating_logistic(spark, data_dir).collect()}
    v = valid_pd(data_dir)
    m = table(data_dir, "movies")
    m["release_year"] = [int(x.group(2)) if (x := TITLE_YEAR.match(t)) else None for t in m["title"]]
    m["genre_count"] = [0 if g is None else len(g.split("|")) for g in m["genres"]]
    j = v.merge(m.dropna(subset=["release_year"]), on="movie_id")
    gap = pd.to_datetime(j["ts"], unit="s", utc=True).dt.year.to_numpy() - j["release_year"].to_numpy()
    x = np.column_stack([np.ones(len(j)), gap.astype(float), j["genre_count"].to_numpy(float)])
    y = (j["rating"].to_numpy() >= 4.0).astype(float)
    beta = np.zeros(3)
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    for term, b in zip(["intercept", "gap", "genre_count"], beta):
        assert math.isclose(got[term], b, rel_tol=1e-4, abs_tol=1e-6), (term, got[term], b)


def chi2_upper(x: float, k: int) -> float:
    """Upper tail from Q(1) = erfc(sqrt(x/2)), Q(2) = exp(-x/2) and Q(k+2) = Q(k) + (x/2)^(k/2) e^(-x/2) / G(k/2+1)."""
    q = math.erfc(math.sqrt(x / 2)) if k % 2 else math.exp(-x / 2)
    j = 1 if k % 2 else 2
    while j < k:
        q += math.exp((j / 2) * math.log(x / 2) - x / 2 - math.lgamma(j / 2 + 1)) if x > 0 else 0.0
        j += 2
    return q


def test_chi_square_matches_crosstab(spark, data_dir):
    got = {r["feature"]: r for r in people.people_chi_square(spark, data_dir).collect()}
    p = table(data_dir, "people")
    for feat in ["sex", "city"]:
        pairs = p[[feat, "favorite_tech"]].dropna()
        obs = pd.crosstab(pairs[feat], pairs["favorite_tech"]).to_numpy(float)
        n = obs.sum()
        exp = obs.sum(axis=1, keepdims=True) * obs.sum(axis=0, keepdims=True) / n
        stat = float(((obs - exp) ** 2 / exp).sum())
        dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
        r = got[feat]
        assert r["dof"] == dof
        assert close(r["statistic"], stat, abs_=1e-9)
        if dof > 0:
            assert close(r["p_value"], chi2_upper(stat, dof), rel=1e-8, abs_=1e-12)


def test_chi_square_tail_known_values():
    # Textbook critical values: P(X >= x) = 0.05.
    for k, x in [(1, 3.841458820694124), (2, 5.991464547107979), (5, 11.070497693516351), (10, 18.307038053275146)]:
        assert math.isclose(people.chi_square_upper_tail(x, k), 0.05, rel_tol=1e-9)
        assert math.isclose(chi2_upper(x, k), 0.05, rel_tol=1e-9)


# ---------------------------------------------------------------- profiling

def test_detect_continuous_matches_exact_distinct(spark, data_dir):
    got = {r["column"]: r["approx_distinct"] for r in invoices.invoice_detect_continuous(spark, data_dir).collect()}
    inv = table(data_dir, "invoice_lines")
    exact = {c: inv[c].nunique() for c in ["quantity", "unit_price", "customer_id"]}
    for c, e in exact.items():
        if e > 25:
            assert c in got and abs(got[c] - e) <= 0.03 * e
        if e <= 18:
            assert c not in got
    assert set(got) <= set(exact)


def test_name_capitalize(spark, data_dir):
    def title(s):
        if s is None:
            return None
        out, prev = [], " "
        for ch in s.lower():
            up = ch.upper()
            out.append(up if prev == " " and len(up) == 1 else ch)
            prev = ch
        return "".join(out)

    def first(s):
        return None if s is None else s[:1].upper() + s[1:].lower()

    got = people.people_name_capitalize(spark, data_dir).collect()
    p = table(data_dir, "people")
    want = [(int(i), title(ln), title(c), first(c)) for i, ln, c in zip(p["person_id"], p["last_name"], p["city"])]
    assert_same_bag(got, want)


# ---------------------------------------------------------------- wind station statistics

def wind_pd(data_dir: str) -> pd.DataFrame:
    w = table(data_dir, "wind_daily")
    w[STATIONS] = w[STATIONS].astype(float)
    return w


def test_correlation_matrix_pairwise(spark, data_dir):
    got = {(r["network_id"], r["a"], r["b"]): (r["n_pairs"], r["r"])
           for r in wind.wind_correlation_matrix(spark, data_dir).collect()}
    w = wind_pd(data_dir)
    assert len(got) == w["network_id"].nunique() * len(STATIONS) ** 2
    for net, sub in w.groupby("network_id"):
        corr = sub[STATIONS].corr()
        for a in STATIONS:
            for b in STATIONS:
                n, r = got[(net, a, b)]
                assert n == int((sub[a].notna() & sub[b].notna()).sum())
                want = corr.loc[a, b]
                want = None if pd.isna(want) else float(want)
                if a == b and want is not None:
                    want = 1.0
                assert close(r, want, rel=1e-6, abs_=1e-9), (net, a, b, r, want)


def test_variance_inflation_by_least_squares(spark, data_dir):
    got = {(r["network_id"], r["station"]): r["vif"] for r in wind.wind_variance_inflation(spark, data_dir).collect()}
    w = wind_pd(data_dir)
    s = wind.VIF_STATIONS
    for net, sub in w.groupby("network_id"):
        rows = sub[s].dropna()
        for i, target in enumerate(s):
            others = [c for j, c in enumerate(s) if j != i]
            y = rows[target].to_numpy()
            x = np.column_stack([np.ones(len(rows)), rows[others].to_numpy()])
            if np.ptp(y) == 0 or len(rows) < 2:
                continue
            if len(rows) < 4:
                assert got[(net, target)] is None, (net, target)
                continue
            beta = np.linalg.lstsq(x, y, rcond=None)[0]
            r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            assert close(got[(net, target)], 1 / (1 - r2), rel=1e-5), (net, target)


def test_station_pair_grid_counts(spark, data_dir):
    got = wind.wind_station_pair_grid(spark, data_dir, bins=10).collect()
    w = wind_pd(data_dir)
    lo = {s: w[s].min() for s in STATIONS}
    hi = {s: w[s].max() for s in STATIONS}

    def bins_of(s: str) -> pd.Series:
        width = (hi[s] - lo[s]) / 10
        if width == 0:
            return w[s].where(w[s].isna(), 1.0)
        return np.minimum(np.floor((w[s] - lo[s]) / width) + 1, 10)

    b = {s: bins_of(s) for s in STATIONS}
    want = {}
    for x in STATIONS:
        for y in STATIONS:
            pair = pd.DataFrame({"net": w["network_id"], "xb": b[x], "yb": b[y]}).dropna()
            for (net, xb, yb), n in pair.groupby(["net", "xb", "yb"]).size().items():
                want[(net, x, y, int(xb), int(yb))] = int(n)
    assert {(r["network_id"], r["x_col"], r["y_col"], r["x_bin"], r["y_bin"]): r["count"] for r in got} == want


def test_price_quantity_points_lowest_hashes(spark, data_dir):
    got = invoices.invoice_price_quantity_points(spark, data_dir, per_country=5).collect()
    lines = table(data_dir, "invoice_lines")
    sold = lines[(lines["quantity"] > 0) & (lines["unit_price"] > 0)]
    sizes = sold.groupby("country").size()
    per = pd.Series([r["country"] for r in got]).value_counts()
    assert {c: int(n) for c, n in per.items()} == {c: int(min(n, 5)) for c, n in sizes.items()}
    pairs = set(zip(sold["country"], sold["invoice_no"], sold["stock_code"]))
    assert all((r["country"], r["invoice_no"], r["stock_code"]) in pairs for r in got)
    again = invoices.invoice_price_quantity_points(spark, data_dir, per_country=5).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def _fill_with_rarest(title):
    if title is None:
        return None
    counts: dict[str, int] = {}
    for ch in title:
        if ch != " ":
            counts[ch] = counts.get(ch, 0) + 1
    if not counts:
        return title
    rarest = min(counts, key=counts.get)
    return title.replace(" ", rarest)


def test_title_rarest_char_fill(spark, data_dir):
    m = table(data_dir, "movies")
    want = [(None if pd.isna(i) else int(i), None if t is None else t, _fill_with_rarest(t))
            for i, t in zip(m["movie_id"], m["title"].astype(object).where(m["title"].notna(), None))]
    got = [(r["movie_id"], r["title"], r["filled_title"])
           for r in movies.title_rarest_char_fill(spark, data_dir).collect()]
    assert_same_bag(got, want)


def test_wind_diagonal_zeroing(spark, data_dir):
    wide = wind._wind(spark, data_dir).toPandas()
    keys = ["network_id", "obs_date", *STATIONS]
    wide = wide.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    n = len(wide)
    for i, s in enumerate(STATIONS):
        for p in {i, n - 1 - i}:
            if 0 <= p < n:
                wide.loc[p, s] = 0.0
    cells = lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v
    key = lambda v: None if pd.isna(v) else int(v)
    want = [(p, key(r.network_id), r.obs_date, *[cells(getattr(r, s)) for s in STATIONS])
            for p, r in enumerate(wide.itertuples(index=False))]
    got = [tuple(r) for r in wind.wind_diagonal_zeroing(spark, data_dir).collect()]
    assert_same_bag(got, want)


def test_exact_fits_have_no_variance_inflation(spark, make_tables):
    def day(net, d, a, b, c):
        return (net, 61, 1, d, a, b, c, *[1.0] * 9)

    three_days = [day(1, d, *v) for d, v in enumerate([(1.0, 5.0, 2.0), (2.0, 3.0, 7.0), (4.0, 4.0, 1.0)], 1)]
    on_a_line = [day(2, d, float(d), 2.0 * d + 1, v) for d, v in enumerate([3.0, 1.0, 4.0, 1.0, 5.0, 9.0], 1)]
    folder = make_tables({"wind_daily": three_days + on_a_line})
    got = {(r["network_id"], r["station"]): r["vif"] for r in wind.wind_variance_inflation(spark, folder).collect()}
    assert [got[(1, s)] for s in wind.VIF_STATIONS] == [None] * 3
    r = np.corrcoef(range(1, 7), [3.0, 1.0, 4.0, 1.0, 5.0, 9.0])[0, 1]
    assert got[(2, "aln")] is None and got[(2, "brk")] is None
    assert close(got[(2, "cdr")], 1 / (1 - r * r), rel=1e-9)


def test_last_windy_days(spark, data_dir):
    w = wind_pd(data_dir)
    w["total"] = w[STATIONS].sum(axis=1, skipna=False).round(2)
    w["obs_date"] = pd.to_datetime({"year": 1900 + w["yr"], "month": w["mo"], "day": w["dy"]})
    top = w[w["total"] > 100].sort_values("obs_date").groupby("network_id").tail(2)
    got = wind.wind_last_windy_days(spark, data_dir).collect()
    assert {(r["network_id"], str(r["obs_date"]), round(r["total"], 2)) for r in got} == {
        (n, str(d)[:10], t) for n, d, t in zip(top["network_id"], top["obs_date"], top["total"])}


def test_chi_square_of_counts_beyond_a_long(spark):
    # Four million contacts in each of two cells: the product of three counts exceeds a long.
    df = spark.range(8_000_000).selectExpr("cast(id % 2 as string) a", "cast(id % 2 as string) b")
    r = people.chi_square_tests(df, ["a"], "b").first()
    assert close(r["statistic"], 8_000_000.0, rel=1e-9) and r["p_value"] == 0.0


# ---------------------------------------------------------------- written reports, texts and logins

def test_project_report_replaces_both_folders(spark, tmp_path):
    """Two runs leave the second report alone, equal in both formats; empty text and NULL stay apart."""
    folder = str(tmp_path / "report")
    projects = spark.createDataFrame([(1, 5), (2, None), (3, 5)], SCHEMAS["staff_projects"])
    people = [(1, "", 30, None), (2, None, None, 'a "quoted", one'), (3, "back\\slash\nline ", 20, "x")]
    for n in (3, 2):
        report = staff.project_report(spark.createDataFrame(people[:n], SCHEMAS["employees"]), projects)
        staff.write_project_report(report, folder)
        for stored in staff.read_project_report(spark, folder):
            assert_same_bag(stored.collect(), report.collect())


def test_payment_dates_of_odd_lines(spark):
    lines = ["A1\t01 Jan 2010\tJan 2010", "a\tb\t31 Dec 1999\tFeb 2000", "\t29 Feb 2012\tMai 2012", "no date", ""]
    got = [tuple(r) for r in invoices.payment_dates(spark.createDataFrame([(x,) for x in lines], "value string")).collect()]
    assert got == [("A1", dt.date(2010, 1, 1), dt.date(2010, 1, 4)), ("a\tb", dt.date(1999, 12, 31), dt.date(2000, 2, 4)),
                   (None, dt.date(2012, 2, 29), None), (None, None, None), (None, None, None)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_login_names(spark, request, folder):
    """Logins equal those built name by name, for the stored contacts and some made-up ones."""
    stored = people.load_people(spark, request.getfixturevalue(folder)).select("person_id", "first_name", "last_name")
    made_up = [(10**6 + i, *n) for i, n in enumerate([
        ("Łucja", "Żabiński"), ("lu", "zabinski"), (None, None), ("", "--"), ("Ångström", None), ("ẞtraße", "Æø ﬁ"),
        ("李", "王"), ("L", "Zabinski"), ("user", None), ("İx", "O'Neil-Ω")])]
    rows = [tuple(r) for r in stored.collect()] + made_up

    def plain(name):
        text = unicodedata.normalize("NFKD", name or "").lower()
        for letter, spelt in (("ß", "ss"), ("ł", "l"), ("ø", "o"), ("æ", "ae")):
            text = text.replace(letter, spelt)
        return "".join(c for c in text if "a" <= c <= "z")

    used, want = Counter(), []
    for i, first, last in sorted(rows, key=lambda r: r[0]):
        base = plain(first)[:1] + plain(last) if plain(last) else plain(first) or "user"
        used[base] += 1
        want.append((i, first, last, base + (str(used[base]) if used[base] > 1 else "")))
    got = [tuple(r) for r in people.login_names(spark.createDataFrame(rows, stored.schema)).collect()]
    assert sorted(got) == want and len({r[3] for r in got}) == len(got)


@pytest.mark.parametrize("report", [ratings.user_rating_lag_lead, ratings.user_rating_intervals])
def test_long_users_change_no_result(spark, small_dir, report):
    assert_same_bag(report(spark, small_dir, long_user=60).collect(), report(spark, small_dir).collect())
