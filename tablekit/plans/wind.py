"""Daily wind-speed reports over twelve stations: load, missing values, resampling, statistics.

``wind_frame`` types the raw record (a real date from a two-digit year, NaN as
NULL).  Per-station statistics work on a long form (one row per network, day and
station) produced by one ``explode`` over a fixed twelve-station array, so each
report is a single grouped aggregate.  Correlations and regressions are built
from pairwise moments with ``try_divide``, so a constant station gives NULL
instead of an error.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.dates import two_digit_year, week_ending_sunday, week_starting_monday
from tablekit.functions.numeric import nan_to_null
from tablekit.functions.rows import row_min_max_ratio, row_nth_largest, row_stats, row_sum
from tablekit.operators.aggregate import describe_numeric
from tablekit.operators.chartdata import pair_grid
from tablekit.operators.ordering import row_index
from tablekit.operators.positions import hide_every_nth
from tablekit.operators.reshape import label_of_max
from tablekit.plans.tables import STATIONS, read_table
from tablekit.session import new_output_path


def wind_frame(raw: DataFrame) -> DataFrame:
    """Typed daily record: ``network_id``, ``obs_date`` and the twelve stations (NaN as NULL)."""
    obs_date = F.make_date(two_digit_year("yr"), F.col("mo"), F.col("dy"))
    return raw.select("network_id", obs_date.alias("obs_date"),
                      *[nan_to_null(s).alias(s) for s in STATIONS])


def _wind(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind_frame(read_table(spark, data_dir, "wind_daily"))


def long_readings(wide: DataFrame, stations: list[str] = STATIONS) -> DataFrame:
    """One row per network, day and station: ``network_id, obs_date, station, speed``."""
    pairs = F.array(*[F.struct(F.lit(s).alias("station"), F.col(s).alias("speed")) for s in stations])
    return wide.select("network_id", "obs_date", F.explode(pairs).alias("_p")).select(
        "network_id", "obs_date", "_p.station", "_p.speed")


def wind_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed wind table, written once and read back."""
    path = new_output_path(spark, "wind")
    _wind(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def wind_missing_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present readings per network and station."""
    long = long_readings(_wind(spark, data_dir))
    return (long.groupBy("network_id", "station")
            .agg(F.count_if(F.col("speed").isNull()).alias("missing"), F.count("speed").alias("present"))
            .withColumn("any_missing", F.col("missing") > 0))


def wind_grand_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every present reading per network (not a mean of station means)."""
    long = long_readings(_wind(spark, data_dir))
    return long.groupBy("network_id").agg(F.count("speed").alias("present"), F.avg("speed").alias("grand_mean"))


def wind_station_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated median and max per network and station."""
    long = long_readings(_wind(spark, data_dir))
    desc = describe_numeric(long, ["network_id", "station"], "speed", {"median": 0.5})
    return desc.select("network_id", "station", "count", "mean", "std", "min", "median", "max")


def wind_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network and day: how many stations reported, and min, max, mean and std across them."""
    stats = row_stats(STATIONS)
    return _wind(spark, data_dir).select("network_id", "obs_date", *[e.alias(k) for k, e in stats.items()])


def wind_january_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean January speed per network and station, pooling every year."""
    january = _wind(spark, data_dir).where(F.month("obs_date") == 1)
    return long_readings(january).groupBy("network_id", "station").agg(F.avg("speed").alias("mean"))


def wind_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means per calendar year, month and Monday-to-Sunday week (observed periods only)."""
    wide = _wind(spark, data_dir)
    periods = F.array(
        F.struct(F.lit("year").alias("freq"), F.trunc("obs_date", "year").alias("period_start")),
        F.struct(F.lit("month").alias("freq"), F.trunc("obs_date", "month").alias("period_start")),
        F.struct(F.lit("week").alias("freq"), week_starting_monday("obs_date").alias("period_start")))
    tagged = wide.select("*", F.explode(periods).alias("_p")).select("_p.freq", "_p.period_start", *wide.columns)
    pairs = F.array(*[F.struct(F.lit(s).alias("station"), F.col(s).alias("speed")) for s in STATIONS])
    long = tagged.select("network_id", "freq", "period_start", F.explode(pairs).alias("_s")).select(
        "network_id", "freq", "period_start", "_s.station", "_s.speed")
    return long.groupBy("network_id", "freq", "period_start", "station").agg(F.avg("speed").alias("mean"))


def _station_moments(wide: DataFrame) -> DataFrame:
    """Per network: mean and sample std of every station."""
    aggs = []
    for s in STATIONS:
        aggs += [F.avg(s).alias(f"_m_{s}"), F.stddev_samp(s).alias(f"_s_{s}")]
    return wide.groupBy("network_id").agg(*aggs)


def wind_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing readings filled with their station's mean over the network.

    Station means are one row per network, joined back on the network id.
    """
    wide = _wind(spark, data_dir)
    joined = wide.join(_station_moments(wide), "network_id")
    return joined.select("network_id", "obs_date", *[F.coalesce(s, f"_m_{s}").alias(s) for s in STATIONS])


def wind_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores per station and network with the sample standard deviation (0 where it is 0)."""
    wide = _wind(spark, data_dir)
    joined = wide.join(_station_moments(wide), "network_id")
    z = {s: F.when(F.col(f"_s_{s}") == 0, F.when(F.col(s).isNotNull(), F.lit(0.0)))
         .otherwise((F.col(s) - F.col(f"_m_{s}")) / F.col(f"_s_{s}")) for s in STATIONS}
    return joined.select("network_id", "obs_date", *[e.alias(s) for s, e in z.items()])


def wind_weekly_stats_first_year(spark: SparkSession, data_dir: str, weeks: int = 52) -> DataFrame:
    """Min, max, mean and std per station for weeks 1 to ``weeks`` (labelled by their Sunday).

    Weeks are numbered from each network's first occupied week; the spine of weeks
    comes from one row per network, so empty weeks appear with NULL statistics.
    """
    long = long_readings(_wind(spark, data_dir)).withColumn("week_end", week_ending_sunday("obs_date"))
    stats = long.groupBy("network_id", "week_end", "station").agg(
        F.min("speed").alias("min"), F.max("speed").alias("max"),
        F.avg("speed").alias("mean"), F.stddev_samp("speed").alias("std"))
    span = long.groupBy("network_id").agg(F.min("week_end").alias("_first"), F.max("week_end").alias("_last"))
    last_no = (F.datediff("_last", "_first") / 7).cast("int")
    spine = (span.where(last_no >= 1)
             .select("network_id", "_first", F.explode(F.sequence(F.lit(1), F.least(last_no, F.lit(weeks)))).alias("_k"))
             .select("network_id", F.date_add("_first", F.col("_k") * 7).alias("week_end"),
                     F.explode(F.array(*[F.lit(s) for s in STATIONS])).alias("station")))
    return (spine.join(stats, ["network_id", "week_end", "station"], "left")
            .select("network_id", "week_end", "station", "min", "max", "mean", "std"))


def _corr(a: str, b: str) -> Column:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    sa = F.stddev_samp(F.when(both, F.col(a)))
    sb = F.stddev_samp(F.when(both, F.col(b)))
    return F.try_divide(F.covar_samp(F.when(both, F.col(a)), F.when(both, F.col(b))), sa * sb)


def wind_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered station pair per network over days both report.

    Each day is exploded into its 78 unordered station pairs (a fixed fan-out that
    is pipelined into the partial aggregate) and one small grouped aggregate per
    network and pair computes the pairwise-complete count, covariance and standard
    deviations.  Mirrored pairs are copies, and the diagonal is exactly 1 wherever
    a station varies; a pair with no common day has count 0 and a NULL correlation.
    """
    wide = _wind(spark, data_dir)
    pairs = list(combinations_with_replacement(STATIONS, 2))
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("xa"), F.col(b).alias("xb"))
                      for a, b in pairs])
    long = wide.select("network_id", F.explode(cells).alias("_p")).select("network_id", "_p.*")
    both = F.col("xa").isNotNull() & F.col("xb").isNotNull()
    xa, xb = F.when(both, F.col("xa")), F.when(both, F.col("xb"))
    m = long.groupBy("network_id", "a", "b").agg(
        F.count_if(both).alias("n_pairs"), F.covar_samp(xa, xb).alias("_c"),
        F.stddev_samp(xa).alias("_sa"), F.stddev_samp(xb).alias("_sb"))
    r = (F.when(F.col("a") == F.col("b"), F.when(F.col("_sa") > 0, F.lit(1.0)))
         .otherwise(F.try_divide(F.col("_c"), F.col("_sa") * F.col("_sb"))))
    mirrored = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a"), F.col("b")))) \
        .otherwise(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return m.select("network_id", F.explode(mirrored).alias("_ab"), F.col("n_pairs").cast("long").alias("n_pairs"),
                    r.alias("r")).select("network_id", "_ab.a", "_ab.b", "n_pairs", "r")


def wind_station_regression(spark: SparkSession, data_dir: str, x: str = "aln", y: str = "lom") -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` and its R^2 per network."""
    both = _wind(spark, data_dir).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = both.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_cov"), F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when(F.col("_vx") > 0, F.col("_cov") / F.col("_vx"))
    return (m.where(F.col("n") >= 2)
            .select("network_id", "n", slope.alias("slope"),
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                    F.when(F.col("_vx") > 0, F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_vx") * F.col("_vy")))
                    .alias("r2")))


VIF_STATIONS = ["aln", "brk", "cdr"]
# Unexplained share of variance below which a fit counts as exact.
EXACT_FIT = 1e-9


def wind_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF of each of three stations regressed on the other two, per network.

    With pairwise correlations r, the R^2 of station 1 on stations 2 and 3 is
    ``(r12^2 + r13^2 - 2 r12 r13 r23) / (1 - r23^2)``; VIF = 1 / (1 - R^2), and NULL for an exact
    fit.  If stations 2 and 3 lie on one line, R^2 is that on station 2 alone.
    """
    s1, s2, s3 = VIF_STATIONS
    rows = _wind(spark, data_dir).where(F.col(s1).isNotNull() & F.col(s2).isNotNull() & F.col(s3).isNotNull())
    r = rows.groupBy("network_id").agg(_corr(s1, s2).alias("r12"), _corr(s1, s3).alias("r13"),
                                       _corr(s2, s3).alias("r23"))

    def vif(ra: str, rb: str, rc: str) -> Column:
        a, b, c = F.col(ra), F.col(rb), F.col(rc)
        r2 = F.when(1 - c * c < EXACT_FIT, a * a).otherwise((a * a + b * b - 2 * a * b * c) / (1 - c * c))
        return F.when(1 - r2 > EXACT_FIT, 1 / (1 - r2))

    entries = F.array(F.struct(F.lit(s1).alias("station"), vif("r12", "r13", "r23").alias("vif")),
                      F.struct(F.lit(s2).alias("station"), vif("r12", "r23", "r13").alias("vif")),
                      F.struct(F.lit(s3).alias("station"), vif("r13", "r23", "r12").alias("vif")))
    return r.select("network_id", F.explode(entries).alias("_e")).select("network_id", "_e.station", "_e.vif")


def wind_station_pair_distance(spark: SparkSession, data_dir: str, a: str = "aln", b: str = "brk") -> DataFrame:
    """Mean squared difference and Euclidean distance between two stations' series per network."""
    both = _wind(spark, data_dir).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    sq = F.pow(F.col(a) - F.col(b), 2)
    return both.groupBy("network_id").agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse"),
                                          F.sqrt(F.sum(sq)).alias("distance"))


# ---------------------------------------------------------------- peaks, spreads and pair grids

def wind_station_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each network and station, the first day on which the station read its highest speed.

    One grouped ``min_by`` over the wide record (no per-station shuffle); a station
    without any reading gets a NULL day.
    """
    peaks = label_of_max(_wind(spark, data_dir), "obs_date", STATIONS, ["obs_date"], ["network_id"])
    return peaks.select("network_id", F.col("column").alias("station"), F.col("label").alias("peak_date"))


def wind_day_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network and day: lowest over highest reading, the second-highest reading, and the
    total over all twelve stations (NULL when any station is missing)."""
    return _wind(spark, data_dir).select(
        "network_id", "obs_date", row_min_max_ratio(STATIONS).alias("min_max_ratio"),
        row_nth_largest(STATIONS, 2).alias("second_highest"), row_sum(STATIONS).alias("total"))


def wind_station_pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Joint counts of every station pair per network on a shared ``bins`` x ``bins`` grid;
    the diagonal pairs hold each station's histogram."""
    return pair_grid(_wind(spark, data_dir), STATIONS, bins, ["network_id"])


def wind_last_windy_days(spark: SparkSession, data_dir: str, above: float = 100.0, days: int = 2) -> DataFrame:
    """The last days of each network on which the speeds of all stations sum to more than ``above``."""
    total = F.round(sum((F.col(s) for s in STATIONS[1:]), F.col(STATIONS[0])), 2)
    latest = Window.partitionBy("network_id").orderBy(F.desc("obs_date"))
    return (_wind(spark, data_dir).select("network_id", "obs_date", total.alias("total"))
            .where(F.col("total") > above).withColumn("place", F.row_number().over(latest))
            .where(F.col("place") <= days).select("network_id", "place", "obs_date", "total"))


def wind_quantile_pairs(spark: SparkSession, data_dir: str, left: str = "aln", right: str = "lom") -> DataFrame:
    """Readings of two stations, each sorted on its own and set side by side per network.

    A network has one reading per calendar day, which bounds each sorted list.
    """
    def ranked(station: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("network_id").orderBy(station)) - 1
        return (_wind(spark, data_dir).where(F.col(station).isNotNull())
                .select("network_id", place.cast("long").alias("pos"), station))

    return ranked(left).join(ranked(right), ["network_id", "pos"], "full")


def parse_wind_lines(lines: DataFrame) -> DataFrame:
    """Raw record lines with their ``fields``, ``obs_date`` and ``kind``: data, blank, header or damaged.

    A data line has year, month and day in digits that make a real date, and a number or
    ``NaN`` for each station.
    """
    fields = F.array_remove(F.split("value", r"[ \t\r]+"), "")
    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN"
    whole = [F.get("fields", F.lit(i)).try_cast("int") for i in range(3)]
    text = F.concat_ws("-", F.lpad((whole[0] + 1900).cast("string"), 4, "0"),
                       *[F.lpad(w.cast("string"), 2, "0") for w in whole[1:]])
    digits = F.forall(F.slice("fields", 1, 3), lambda f: f.rlike("^[0-9]+$"))
    speeds = F.forall(F.slice("fields", 4, len(STATIONS)), lambda f: f.rlike(f"^({number})$"))
    sound = (F.size("fields") == 3 + len(STATIONS)) & digits & speeds & whole[0].between(0, 99) \
        & whole[1].between(1, 12) & whole[2].between(1, 31)
    return (lines.withColumn("fields", fields)
            .withColumn("obs_date", F.when(sound, text.try_cast("date")))
            .withColumn("kind", F.when(F.col("value").isNull() | (F.size("fields") == 0), "blank")
                        .when(F.get("fields", F.lit(0)) == "Yr", "header")
                        .when(F.col("obs_date").isNotNull(), "data").otherwise("damaged")))


def wind_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per present reading of the raw wind record; damaged lines go to a table of their own."""
    lines = read_table(spark, data_dir, "wind_text")
    parsed = parse_wind_lines(lines)
    parsed.where("kind = 'damaged'").select(*lines.columns).write.parquet(new_output_path(spark, "wind_damaged"))
    speeds = F.arrays_zip(F.array(*map(F.lit, STATIONS)).alias("station"), F.slice("fields", 4, len(STATIONS)).alias("speed"))
    return (parsed.where("kind = 'data'").select("line_id", "file_id", "obs_date", F.explode(speeds).alias("_p"))
            .select("line_id", "file_id", "obs_date", F.col("_p")["station"].alias("station"),
                    nan_to_null(F.col("_p")["speed"].cast("double")).alias("speed"))
            .where("speed is not null"))


def wind_imputation_error(spark: SparkSession, data_dir: str, every: int = 5) -> DataFrame:
    """How far mean-filled readings miss: every fifth known reading is hidden, filled and compared.

    A network has one row per day, so its days fit one task; hiding, the means of what is left and
    the errors all use the same partitioning by network.
    """
    masked = hide_every_nth(_wind(spark, data_dir), STATIONS, every, ["network_id"], ["obs_date", *STATIONS])
    network = Window.partitionBy("network_id")
    filled = masked.withColumns({f"_fill_{s}": F.avg(s).over(network) for s in STATIONS})
    aggs = []
    for s in STATIONS:
        miss = F.col(f"_fill_{s}") - F.col(f"{s}_hidden")
        aggs.append(F.struct(F.lit(s).alias("station"), F.count(f"{s}_hidden").alias("hidden"),
                             F.max(f"_fill_{s}").alias("fill"), F.avg(F.abs(miss)).alias("mae"),
                             F.sqrt(F.avg(miss * miss)).alias("rmse")))
    return (filled.groupBy("network_id").agg(F.array(*aggs).alias("_s"))
            .select("network_id", F.explode("_s").alias("_s")).select("network_id", "_s.*").where("hidden > 0"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATION_LIST = ", ".join(STATIONS)
_WIND = ("w AS (SELECT network_id, make_date(CASE WHEN 2000 + yr > 1989 THEN 1900 + yr ELSE 2000 + yr END, mo, dy)"
         " AS obs_date, " + ", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in STATIONS)
         + " FROM wind_daily)")
_LONG = "l AS (SELECT network_id, obs_date, station, speed FROM w UNPIVOT INCLUDE NULLS (speed FOR station IN (" \
        + _STATION_LIST + ")))"

WIND_LOAD_SQL = f"WITH {_WIND} SELECT * FROM w"

WIND_MISSING_PER_STATION_SQL = f"""
WITH {_WIND}, {_LONG}
SELECT network_id, station, COUNT(*) FILTER (WHERE speed IS NULL) AS missing, COUNT(speed) AS present,
       COUNT(*) FILTER (WHERE speed IS NULL) > 0 AS any_missing
FROM l GROUP BY 1, 2
"""

WIND_GRAND_MEAN_SQL = f"""
WITH {_WIND}, {_LONG}
SELECT network_id, COUNT(speed) AS present, AVG(speed) AS grand_mean FROM l GROUP BY 1
"""

WIND_STATION_DESCRIBE_SQL = f"""
WITH {_WIND}, {_LONG}
SELECT network_id, station, COUNT(speed) AS count, AVG(speed) AS mean, stddev_samp(speed) AS std,
       MIN(speed) AS min, quantile_cont(speed, 0.5) AS median, MAX(speed) AS max
FROM l GROUP BY 1, 2
"""

WIND_DAY_STATS_SQL = f"""
WITH {_WIND}, {_LONG}
SELECT network_id, obs_date, CAST(COUNT(speed) AS INTEGER) AS n, MIN(speed) AS min, MAX(speed) AS max,
       AVG(speed) AS mean, stddev_samp(speed) AS std
FROM l GROUP BY 1, 2
"""

WIND_JANUARY_MEANS_SQL = f"""
WITH {_WIND}, {_LONG}
SELECT network_id, station, AVG(speed) AS mean FROM l WHERE month(obs_date) = 1 GROUP BY 1, 2
"""

WIND_PERIOD_MEANS_SQL = f"""
WITH {_WIND}, {_LONG}
SELECT network_id, 'year' AS freq, CAST(date_trunc('year', obs_date) AS DATE) AS period_start, station, AVG(speed) AS mean
FROM l GROUP BY ALL
UNION ALL
SELECT network_id, 'month', CAST(date_trunc('month', obs_date) AS DATE), station, AVG(speed) FROM l GROUP BY ALL
UNION ALL
SELECT network_id, 'week', CAST(date_trunc('week', obs_date) AS DATE), station, AVG(speed) FROM l GROUP BY ALL
"""

WIND_IMPUTE_MEAN_SQL = f"""
WITH {_WIND},
m AS (SELECT network_id, {", ".join(f"AVG({s}) AS m_{s}" for s in STATIONS)} FROM w GROUP BY 1)
SELECT network_id, obs_date, {", ".join(f"COALESCE({s}, m_{s}) AS {s}" for s in STATIONS)}
FROM w JOIN m USING (network_id)
"""

WIND_STANDARDIZE_SQL = f"""
WITH {_WIND},
m AS (SELECT network_id, {", ".join(f"AVG({s}) AS m_{s}, stddev_samp({s}) AS s_{s}" for s in STATIONS)}
      FROM w GROUP BY 1)
SELECT network_id, obs_date,
       {", ".join(f"CASE WHEN s_{s} = 0 THEN CASE WHEN {s} IS NOT NULL THEN 0.0 END ELSE ({s} - m_{s}) / s_{s} END AS {s}"
                  for s in STATIONS)}
FROM w JOIN m USING (network_id)
"""

WIND_STATION_PAIR_DISTANCE_SQL = f"""
WITH {_WIND}
SELECT network_id, COUNT(*) AS n, AVG(pow(aln - brk, 2)) AS mse, sqrt(SUM(pow(aln - brk, 2))) AS distance
FROM w WHERE aln IS NOT NULL AND brk IS NOT NULL GROUP BY 1
"""

WIND_STATION_REGRESSION_SQL = f"""
WITH {_WIND},
m AS (SELECT network_id, COUNT(*) AS n, covar_samp(aln, lom) AS c, var_samp(aln) AS vx, var_samp(lom) AS vy,
             AVG(aln) AS mx, AVG(lom) AS my
      FROM w WHERE aln IS NOT NULL AND lom IS NOT NULL GROUP BY 1)
SELECT network_id, n, CASE WHEN vx > 0 THEN c / vx END AS slope, my - CASE WHEN vx > 0 THEN c / vx END * mx AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN c * c / (vx * vy) END AS r2
FROM m WHERE n >= 2
"""

WIND_WEEKLY_STATS_FIRST_YEAR_SQL = f"""
WITH {_WIND}, {_LONG},
k AS (SELECT network_id, station, speed,
             CAST(obs_date + ((7 - dayofweek(obs_date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end FROM l),
s AS (SELECT network_id, MIN(week_end) AS f, MAX(week_end) AS t FROM k GROUP BY 1),
spine AS (SELECT network_id, CAST(f + (7 * i) * INTERVAL 1 DAY AS DATE) AS week_end, station
          FROM s, range(1, 53) r(i), (SELECT unnest([{", ".join(repr(x) for x in STATIONS)}]) AS station) st
          WHERE f + (7 * i) * INTERVAL 1 DAY <= t),
a AS (SELECT network_id, week_end, station, MIN(speed) AS min, MAX(speed) AS max, AVG(speed) AS mean,
             stddev_samp(speed) AS std FROM k GROUP BY ALL)
SELECT spine.network_id, spine.week_end, spine.station, a.min, a.max, a.mean, a.std
FROM spine LEFT JOIN a USING (network_id, week_end, station)
"""

WIND_STATION_PEAK_DAYS_SQL = f"""
WITH {_WIND}, {_LONG},
peaks AS (
  SELECT network_id, station, MIN(obs_date) AS peak_date
  FROM (SELECT *, MAX(speed) OVER (PARTITION BY network_id, station) AS top FROM l)
  WHERE speed = top GROUP BY 1, 2
)
SELECT k.network_id, k.station, p.peak_date
FROM (SELECT DISTINCT network_id, station FROM l) k
LEFT JOIN peaks p ON p.network_id = k.network_id AND p.station = k.station
"""

WIND_DAY_SPREAD_SQL = f"""
WITH {_WIND}
SELECT network_id, obs_date,
       CASE WHEN greatest({_STATION_LIST}) = 0 THEN NULL
            ELSE CAST(least({_STATION_LIST}) AS DOUBLE) / greatest({_STATION_LIST}) END AS min_max_ratio,
       list_sort(list_filter([{_STATION_LIST}], lambda x: x IS NOT NULL), 'DESC')[2] AS second_highest,
       {" + ".join(STATIONS)} AS total
FROM w
"""


def wind_diagonal_zeroing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wind record with both diagonals of the station block set to zero.

    Rows take a 0-based position ``pos`` in (network, day, readings) order over
    the whole table.  Station ``i`` (in the fixed station order) reads 0 on the
    row where ``pos == i`` and on the row where ``n - 1 - pos == i``, counting
    the second diagonal from the bottom row; every other cell is kept as is.
    The position comes from one range-partitioned sort with per-partition
    offsets, and ``n`` is a single count, so no task ever holds the whole table.
    """
    wide = _wind(spark, data_dir)
    order = ["network_id", "obs_date", *STATIONS]
    indexed = row_index(wide, [F.col(c).asc_nulls_first() for c in order])
    n = wide.count()
    pos = F.col("pos")
    zeroed = [F.when((pos == i) | (F.lit(n - 1) - pos == i), F.lit(0.0)).otherwise(F.col(s)).alias(s)
              for i, s in enumerate(STATIONS)]
    return indexed.select("pos", "network_id", "obs_date", *zeroed)

WIND_QUANTILE_PAIRS_SQL = f"""
WITH {_WIND},
a AS (SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY aln) - 1 AS pos, aln FROM w WHERE aln IS NOT NULL),
b AS (SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY lom) - 1 AS pos, lom FROM w WHERE lom IS NOT NULL)
SELECT network_id, pos, aln, lom FROM a FULL JOIN b USING (network_id, pos)
"""

WIND_TEXT_LOAD_SQL = f"""
WITH f AS (SELECT line_id, file_id, list_filter(regexp_split_to_array(value, '[ \\t\\r]+'), lambda x: x <> '') AS f FROM wind_text),
d AS (SELECT *, try_cast(concat(1900 + try_cast(f[1] AS INTEGER), '-', f[2], '-', f[3]) AS DATE) AS obs_date FROM f
      WHERE len(f) = 15 AND regexp_full_match(concat_ws(' ', f[1], f[2], f[3]), '[0-9]+ [0-9]+ [0-9]+')
        AND try_cast(f[1] AS INTEGER) <= 99
        AND len(list_filter(f[4:], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)|NaN'))) = 0),
s AS (SELECT line_id, file_id, obs_date, unnest({STATIONS}) AS station, unnest(f[4:]) AS speed FROM d WHERE obs_date IS NOT NULL)
SELECT line_id, file_id, obs_date, station, CAST(speed AS DOUBLE) AS speed FROM s WHERE speed <> 'NaN'
"""

WIND_IMPUTATION_ERROR_SQL = f"""
WITH w AS ({WIND_LOAD_SQL}),
p AS ({" UNION ALL ".join(
    f"SELECT network_id, '{s}' AS station, {s} AS speed, row_number() OVER (PARTITION BY network_id ORDER BY obs_date, "
    f"{', '.join(f'{c} NULLS FIRST' for c in STATIONS)}) AS n FROM w WHERE {s} IS NOT NULL" for s in STATIONS)}),
f AS (SELECT network_id, station, AVG(speed) AS fill FROM p WHERE n % 5 <> 0 GROUP BY 1, 2)
SELECT p.network_id, p.station, COUNT(*) AS hidden, ANY_VALUE(fill) AS fill, AVG(abs(fill - speed)) AS mae,
       sqrt(AVG((fill - speed) * (fill - speed))) AS rmse
FROM p JOIN f ON p.network_id IS NOT DISTINCT FROM f.network_id AND p.station = f.station
WHERE n % 5 = 0 GROUP BY 1, 2
"""
