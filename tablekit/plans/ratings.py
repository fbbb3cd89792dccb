"""Rating-event reports: ingest, quarantine, current ratings, counts, samples, order.

``valid_ratings`` is the shared cleaning step: a rating event is valid when its
user, movie and time are present and its value is one of the ten star values;
exact repeated events are kept once.  Every report below starts from it, except
the two that describe the raw table (key uniqueness and the star cube).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import epoch_parts, epoch_to_timestamp, epoch_to_utc_date
from tablekit.functions.numeric import keyed_uniform, nan_to_null
from tablekit.operators import chartdata
from tablekit.operators.groups import for_each_group_in_batches
from tablekit.operators.ordering import neighbours, rank_descending, row_index
from tablekit.operators.positions import range_counts, rows_between
from tablekit.plans.tables import read_table
from tablekit.session import ensure_checkpoint_dir, new_output_path
from tablekit.sources.files import folder_exists

# The ten valid star values, 0.5 to 5.0 in steps of 0.5.
STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]

SPLIT_SEED = 20240601
SAMPLE_SEED = 20240602


WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def is_valid_rating() -> F.Column:
    return (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
            & F.coalesce(F.col("rating").isin(STARS), F.lit(False)))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating events, each distinct event once."""
    return ratings.select(*RATING_COLUMNS).where(is_valid_rating()).dropDuplicates(RATING_COLUMNS)


def with_rating_parts(df: DataFrame) -> DataFrame:
    """Add ``rated_at`` (the epoch as a timestamp) and its UTC year, month and day."""
    return df.withColumn("rated_at", epoch_to_timestamp("ts")).withColumns(epoch_parts("ts"))


def rating_year() -> F.Column:
    return F.year(epoch_to_utc_date("ts"))


def quarantine_reason() -> F.Column:
    """The first validation rule a raw rating row breaks, or NULL if it passes."""
    r = F.col("rating")
    return (F.when(F.col("ts").isNull(), "missing_ts")
            .when(r.isNull() | F.isnan(r), "missing_rating")
            .when(~r.isin(STARS), "bad_rating")
            .when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "missing_key"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(load_ratings(spark, data_dir))


# ---------------------------------------------------------------- ingest

CLEAN_COLUMNS = ["user_id", "movie_id", "rating", "ts", "rated_at", "year", "month", "day"]


def write_clean_ratings(raw: DataFrame, path: str) -> DataFrame:
    """Write valid, de-duplicated ratings partitioned by year and read them back.

    The folder is new for every run and Spark's commit protocol publishes it only
    when every task has finished, so a stopped run leaves nothing a reader uses and
    a rerun writes a complete table of its own: no repeated or missing rows.
    """
    with_rating_parts(valid_ratings(raw)).hint("rebalance", F.col("year")).write.partitionBy("year").parquet(path)
    spark = raw.sparkSession
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def write_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write every raw row that fails validation, with its reason, and read it back."""
    bad = raw.select(*RATING_COLUMNS).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    bad.write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating table: valid rows once, with UTC date parts; invalid rows go to quarantine."""
    raw = load_ratings(spark, data_dir)
    base = new_output_path(spark, "ratings_ingest")
    write_quarantine(raw, f"{base}/quarantine")
    return write_clean_ratings(raw, f"{base}/ratings")


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows that fail validation, each with the first rule it breaks."""
    raw = load_ratings(spark, data_dir)
    return write_quarantine(raw, new_output_path(spark, "ratings_quarantine"))


# ---------------------------------------------------------------- current rating per pair

EVENTS_SCHEMA = "user_id bigint, movie_id bigint, events array<struct<ts:bigint,rating:double>>"
COMMIT_SCHEMA = "version bigint, bucket int, folder string"
BUCKETS = 16


def current_folders(spark: SparkSession, table: str) -> tuple[int, dict[int, str]]:
    """The last version of the table at ``table``, and the folder with each bucket's current rows."""
    if not folder_exists(spark, f"{table}/commits"):
        return 0, {}
    rows = spark.read.schema(COMMIT_SCHEMA).json(f"{table}/commits").groupBy("bucket").agg(
        F.max("version").alias("version"), F.max_by("folder", "version").alias("folder")).collect()
    return max((r["version"] for r in rows), default=0), {r["bucket"]: r["folder"] for r in rows}


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge a batch of valid rating events into the per-pair table in the folder ``table``.

    The table keeps, per (user_id, movie_id), the distinct (ts, rating) events seen so far.  Merging
    is a set union, so applying a batch twice, or batches in any order, gives the same table.

    Users are dealt over ``buckets`` (the same number for every merge), and only the buckets that the
    batch touches are written anew, into a folder of their own.  One small record then makes these
    current.  A run that stops before it leaves the table as it was, and the batch can be merged
    again.  Former versions of a bucket are left for the table's owner to remove.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    incoming = batch.groupBy("user_id", "movie_id").agg(F.collect_set(F.struct("ts", "rating")).alias("_new"))
    touched = [r[0] for r in batch.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    version, folders = current_folders(spark, table)
    stored = [folders[b] for b in touched if b in folders]
    state = (spark.read.schema(EVENTS_SCHEMA).parquet(*stored) if stored else spark.createDataFrame([], EVENTS_SCHEMA))
    merged = state.join(incoming, ["user_id", "movie_id"], "full").select(
        "user_id", "movie_id", F.coalesce(F.array_union("events", "_new"), "events", "_new").alias("events"), bucket.alias("bucket"))
    folder = f"{table}/data-{uuid.uuid4().hex}"
    merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
    record = [(version + 1, b, f"{folder}/bucket={b}") for b in touched]
    spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{table}/commits")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current rating of every (user, movie): the event with the largest ts, then the largest rating."""
    folders = [*current_folders(spark, table)[1].values()]
    events = spark.read.schema(EVENTS_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], EVENTS_SCHEMA)
    latest = F.array_max("events")
    return events.select("user_id", "movie_id", latest["rating"].alias("rating"), latest["ts"].alias("ts"),
                         F.size("events").cast("long").alias("n_events"))


# Starts of the periods whose ratings arrive as one batch each (2008 and 2016, UTC).
BATCH_STARTS = [1199145600, 1451606400]


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie), merged from one batch of events per period."""
    table = new_output_path(spark, "ratings_latest")
    valid, ts = _valid(spark, data_dir), F.col("ts")
    for start, end in zip([None, *BATCH_STARTS], [*BATCH_STARTS, None]):
        inside = (ts >= start if start else F.lit(True)) & (ts < end if end else F.lit(True))
        merge_latest(spark, table, valid.where(inside))
    return read_latest(spark, table)


# ---------------------------------------------------------------- raw-table profiles

def key_uniqueness(ratings: DataFrame) -> DataFrame:
    """Row, distinct-key and repeated-key counts for two candidate keys.

    The finer key is counted once; the coarser key's counts are sums of the finer
    key's counts, so the table is shuffled only once.
    """
    fine = ratings.groupBy("user_id", "movie_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    coarse = fine.groupBy("user_id", "movie_id").agg(F.sum("_n").alias("_n"))

    def summary(counts: DataFrame, key: str) -> DataFrame:
        return counts.agg(
            F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_n") > 1).alias("repeated_keys"),
            F.max("_n").cast("long").alias("max_rows_per_key")
        ).select(F.lit(key).alias("key"), "rows", "distinct_keys", "repeated_keys", "max_rows_per_key",
                 F.coalesce(F.col("max_rows_per_key") <= 1, F.lit(True)).alias("unique"))

    return summary(coarse, "user_id,movie_id").unionByName(summary(fine, "user_id,movie_id,ts"))


def ratings_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether (user, movie) and (user, movie, time) identify rating rows, and how often they repeat."""
    return key_uniqueness(load_ratings(spark, data_dir))


def rating_star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per stored rating value (NaN and NULL as one missing group) plus a grand total."""
    raw = load_ratings(spark, data_dir).select(nan_to_null("rating").alias("rating"))
    cube = raw.cube("rating").agg(F.count(F.lit(1)).alias("count"), F.grouping("rating").alias("_g"))
    return cube.select((F.col("_g") == 1).alias("is_total"), "rating", "count")


# ---------------------------------------------------------------- counts by period

def rating_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per UTC calendar year."""
    return (_valid(spark, data_dir).groupBy(rating_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("count")))


def rating_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per month of the year, pooled over all years."""
    return (_valid(spark, data_dir).groupBy(F.month(epoch_to_utc_date("ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def n_year_bucket_counts(valid: DataFrame, years: int = 3) -> DataFrame:
    """Ratings and distinct raters per ``years``-year bucket starting at the first year.

    Ratings are first reduced to counts per (year, user) and written once; the
    first and last year come from that table, and buckets run from the first to
    the last occupied one, empty buckets counting 0.
    """
    ensure_checkpoint_dir(valid.sparkSession)
    per_year_user = (valid.groupBy(rating_year().alias("year"), "user_id")
                     .agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True))
    span = per_year_user.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    spark = valid.sparkSession
    schema = "bucket_start int, bucket_end int, count bigint, users bigint"
    if span["lo"] is None:
        return spark.createDataFrame([], schema)
    y0, last = int(span["lo"]), int(span["hi"])
    start = (F.lit(y0) + F.floor((F.col("year") - y0) / years) * years).cast("int")
    counts = per_year_user.groupBy(start.alias("bucket_start")).agg(
        F.sum("_n").alias("count"), F.count_distinct("user_id").alias("users"))
    spine = spark.createDataFrame([(b,) for b in range(y0, last + 1, years)], "bucket_start int")
    return (spine.join(F.broadcast(counts), "bucket_start", "left")
            .select("bucket_start", (F.col("bucket_start") + years - 1).cast("int").alias("bucket_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def ratings_three_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings and distinct raters per three-year bucket, empty buckets included."""
    return n_year_bucket_counts(_valid(spark, data_dir), 3)


def rating_star_crosstab_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per (year, star) for every occurring year and all ten stars, zero-filled."""
    valid = _valid(spark, data_dir)
    counts = valid.groupBy(rating_year().alias("year"), F.col("rating").alias("star")).agg(
        F.count(F.lit(1)).alias("count"))
    years = counts.select("year").distinct()
    grid = years.select("year", F.explode(F.array(*[F.lit(s) for s in STARS])).alias("star"))
    return (grid.join(counts, ["year", "star"], "left")
            .select("year", "star", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


# ---------------------------------------------------------------- distributions

QUANTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def rating_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of valid rating values with a rank error well under 1%.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, and
    always returns values that occur in the data.
    """
    valid = _valid(spark, data_dir)
    q = valid.agg(F.percentile_approx("rating", QUANTILE_PROBS, 10000).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILE_PROBS]), F.col("_i") + 1).alias("p"), "value")


def movie_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of valid ratings per rated movie id."""
    return _valid(spark, data_dir).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_cnt"))


def movie_avg_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) of per-movie mean ratings on 101 points."""
    return chartdata.gaussian_kde_grid(movie_avg_rating(spark, data_dir), "avg_rating", 101)


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def movie_popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies in ten equal-frequency bins of their valid-rating counts."""
    return chartdata.equal_frequency_bins(movie_avg_rating(spark, data_dir), "rating_cnt", DECILES, "movies")


# ---------------------------------------------------------------- samples and splits

def keyed_split(df: DataFrame, seed: int, test_fraction: float, cols: list[str]) -> DataFrame:
    """Label each row 'train' or 'test' from a hash of the seed and the row's values.

    The label does not depend on partitioning or retries, and each row is labelled
    exactly once, so the two sets are disjoint and together complete.
    """
    return df.withColumn("split", F.when(keyed_uniform(seed, *cols) < test_fraction, "test").otherwise("train"))


def ratings_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings split 0.8 / 0.2 into training and test rows."""
    valid = _valid(spark, data_dir).select("user_id", "movie_id", "ts", "rating")
    return keyed_split(valid, SPLIT_SEED, 0.2, ["user_id", "movie_id", "ts", "rating"])


def keyed_sample(df: DataFrame, seed: int, fraction: float, cols: list[str]) -> DataFrame:
    """Bernoulli sample without replacement that is reproducible under any partitioning."""
    return df.where(keyed_uniform(seed, *cols) < fraction)


def ratings_sample_10pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten percent of valid ratings, each kept independently with probability 0.1."""
    valid = _valid(spark, data_dir).select("user_id", "movie_id", "ts", "rating")
    return keyed_sample(valid, SAMPLE_SEED, 0.1, ["user_id", "movie_id", "ts", "rating"])


# ---------------------------------------------------------------- order within users

USER_ORDER = ["ts", "movie_id", "rating"]


def user_rating_lag_lead(spark: SparkSession, data_dir: str, long_user: int = 1_000_000) -> DataFrame:
    """Each valid rating with the user's previous and next rating in time order."""
    nb = neighbours(_valid(spark, data_dir), ["user_id"], USER_ORDER, ["rating"], rating_year(),
                    long_group=long_user, sized_by=load_ratings(spark, data_dir))
    return nb.select("user_id", "movie_id", "ts", "rating",
                     F.col("rating_lag1").alias("prev_rating"), F.col("rating_lead1").alias("next_rating"))


def user_rating_intervals(spark: SparkSession, data_dir: str, long_user: int = 1_000_000) -> DataFrame:
    """Seconds since the user's previous rating and the change of that gap (0 where undefined)."""
    nb = neighbours(_valid(spark, data_dir), ["user_id"], USER_ORDER, ["ts"], rating_year(), lags=2, leads=0,
                    long_group=long_user, sized_by=load_ratings(spark, data_dir))
    gap = F.coalesce(F.col("ts") - F.col("ts_lag1"), F.lit(0))
    prev_gap = F.coalesce(F.col("ts_lag1") - F.col("ts_lag2"), F.lit(0))
    return nb.select("user_id", "movie_id", "ts", "rating",
                     gap.cast("long").alias("gap"),
                     F.when(F.col("ts_lag1").isNull(), F.lit(0)).otherwise(gap - prev_gap).cast("long").alias("gap_change"))


def ratings_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global 0-based position of every valid rating in time order, with the user's activity rank.

    The user rank joins a per-user table on user_id; adaptive execution splits the
    partition of a very active user when that join is planned as a sort-merge join.
    """
    valid = _valid(spark, data_dir)
    indexed = row_index(valid, ["ts", "user_id", "movie_id", "rating"])
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    ranked = rank_descending(per_user, "n_ratings", "user_rank").select("user_id", "user_rank")
    return indexed.join(ranked, "user_id").select("user_id", "movie_id", "ts", "rating", "pos", "user_rank")


PAGE_ROWS = 1000
DAY_SECONDS = 86400
RATING_ORDER = ["ts", "user_id", "movie_id", "rating"]


def ratings_page(valid: DataFrame, days: DataFrame, page: int, page_rows: int = PAGE_ROWS) -> DataFrame:
    """One page (from 0) of the ratings in time order; ``days`` holds their counts per day."""
    rows = rows_between(valid, days, RATING_ORDER, DAY_SECONDS, page * page_rows, (page + 1) * page_rows)
    return rows.select(F.lit(page).cast("long").alias("page"), "pos", "user_id", "movie_id", "ts", "rating")


def ratings_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first, the middle and the last page of 1,000 ratings in time order.

    Counts per day are written once; each page then reads only the days that it touches.
    """
    valid = _valid(spark, data_dir)
    path = new_output_path(spark, "rating_days")
    range_counts(valid, "ts", DAY_SECONDS).write.parquet(path)
    days = spark.read.parquet(path)
    pages = -(-(days.agg(F.sum("rows")).first()[0] or 0) // PAGE_ROWS)
    wanted = sorted({0, pages // 2, max(pages - 1, 0)})
    return reduce(DataFrame.unionByName, [ratings_page(valid, days, p) for p in wanted])


# ---------------------------------------------------------------- user code per group

USER_SUMMARY_SCHEMA = "user_id bigint, ratings bigint, mean_rating double, first_ts bigint, last_ts bigint"


def user_group_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand each user's valid rating rows to pandas code: count, mean, first and last time.

    The code is called once per user and reads that user's rows in batches.
    """
    def summarise(batches) -> list[tuple]:
        n, total, first, last, user = 0, 0.0, [], [], None
        for pdf in batches:
            user, rating, ts = [pdf[c].to_numpy() for c in ("user_id", "rating", "ts")]
            n, total = n + len(ts), total + float(rating.sum())
            first.append(ts.min())
            last.append(ts.max())
        return [(user[0], n, total / n, min(first), max(last))]

    return for_each_group_in_batches(_valid(spark, data_dir), ["user_id"], summarise, USER_SUMMARY_SCHEMA)


def rating_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per UTC hour of the day, with one column per weekday."""
    day = F.weekday(epoch_to_utc_date("ts"))
    hour = F.pmod(F.floor(F.col("ts") / 3600), F.lit(24)).cast("int")
    return _valid(spark, data_dir).groupBy(hour.alias("hour")).agg(
        *[F.avg(F.when(day == k, F.col("rating"))).alias(name) for k, name in enumerate(WEEKDAYS)])


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALID_RATINGS_CTE = """
valid AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)"""

RATING_COUNTS_BY_YEAR_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, COUNT(*) AS count
FROM valid GROUP BY 1
"""

RATING_COUNTS_BY_MONTH_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(month(epoch_ms(ts * 1000)) AS INTEGER) AS month, COUNT(*) AS count
FROM valid GROUP BY 1
"""

RATINGS_INGEST_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts, epoch_ms(ts * 1000) AS rated_at,
       CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year,
       CAST(month(epoch_ms(ts * 1000)) AS INTEGER) AS month,
       CAST(day(epoch_ms(ts * 1000)) AS INTEGER) AS day
FROM valid
"""

RATINGS_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ts IS NULL THEN 'missing_ts'
            WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
            WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
            ELSE 'missing_key' END AS reason
FROM ratings
WHERE ts IS NULL OR rating IS NULL OR isnan(rating)
   OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
   OR user_id IS NULL OR movie_id IS NULL
"""

RATINGS_LATEST_UPSERT_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, arg_max(rating, ts * 100 + rating * 10) AS rating, max(ts) AS ts,
       COUNT(*) AS n_events
FROM valid GROUP BY user_id, movie_id
"""

RATINGS_KEY_UNIQUENESS_SQL = """
WITH k2 AS (SELECT user_id, movie_id, COUNT(*) AS n FROM ratings GROUP BY ALL),
     k3 AS (SELECT user_id, movie_id, ts, COUNT(*) AS n FROM ratings GROUP BY ALL)
SELECT 'user_id,movie_id' AS key, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, MAX(n) AS max_rows_per_key,
       MAX(n) <= 1 AS "unique" FROM k2
UNION ALL
SELECT 'user_id,movie_id,ts', CAST(SUM(n) AS BIGINT), COUNT(*), COUNT(*) FILTER (WHERE n > 1), MAX(n),
       MAX(n) <= 1 FROM k3
"""

RATING_STAR_CUBE_SQL = """
WITH r AS (SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM ratings)
SELECT false AS is_total, rating, COUNT(*) AS count FROM r GROUP BY rating
UNION ALL
SELECT true, NULL, COUNT(*) FROM r
"""

RATINGS_THREE_YEAR_COUNTS_SQL = f"""
WITH {VALID_RATINGS_CTE},
y AS (SELECT user_id, year(epoch_ms(ts * 1000)) AS year FROM valid),
b AS (SELECT user_id, (SELECT MIN(year) FROM y) + 3 * CAST(floor((year - (SELECT MIN(year) FROM y)) / 3) AS BIGINT) AS s FROM y),
spine AS (SELECT unnest(range((SELECT MIN(s) FROM b), (SELECT MAX(s) FROM b) + 1, 3)) AS s)
SELECT CAST(spine.s AS INTEGER) AS bucket_start, CAST(spine.s + 2 AS INTEGER) AS bucket_end,
       COUNT(b.s) AS count, COUNT(DISTINCT b.user_id) AS users
FROM spine LEFT JOIN b ON b.s = spine.s GROUP BY spine.s
"""

RATING_STAR_CROSSTAB_BY_YEAR_SQL = f"""
WITH {VALID_RATINGS_CTE},
y AS (SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, rating FROM valid),
grid AS (SELECT DISTINCT year, star FROM y,
         (SELECT unnest([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS star) s)
SELECT grid.year, grid.star, COUNT(y.rating) AS count
FROM grid LEFT JOIN y ON y.year = grid.year AND y.rating = grid.star
GROUP BY grid.year, grid.star
"""

MOVIE_AVG_RATING_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, AVG(rating) AS avg_rating, COUNT(*) AS rating_cnt FROM valid GROUP BY movie_id
"""

RATINGS_ROW_INDEX_SQL = f"""
WITH {VALID_RATINGS_CTE},
per_user AS (SELECT user_id, COUNT(*) AS n FROM valid GROUP BY user_id),
ranked AS (SELECT user_id, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS user_rank FROM per_user)
SELECT v.user_id, v.movie_id, v.ts, v.rating,
       row_number() OVER (ORDER BY v.ts, v.user_id, v.movie_id, v.rating) - 1 AS pos, r.user_rank
FROM valid v JOIN ranked r USING (user_id)
"""

USER_RATING_LAG_LEAD_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, ts, rating,
       lag(rating) OVER w AS prev_rating, lead(rating) OVER w AS next_rating
FROM valid WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id, rating)
"""

USER_RATING_INTERVALS_SQL = f"""
WITH {VALID_RATINGS_CTE},
g AS (SELECT user_id, movie_id, ts, rating,
             COALESCE(ts - lag(ts) OVER w, 0) AS gap
      FROM valid WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id, rating))
SELECT user_id, movie_id, ts, rating, gap,
       COALESCE(gap - lag(gap) OVER w, 0) AS gap_change
FROM g WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id, rating)
"""

RATING_WEEK_HEATMAP_SQL = f"""
WITH {VALID_RATINGS_CTE},
t AS (SELECT rating, make_timestamp(ts * 1000000) AS rated FROM valid)
SELECT CAST(hour(rated) AS INTEGER) AS hour,
       {", ".join(f"AVG(rating) FILTER (WHERE isodow(rated) = {k}) AS {name}" for k, name in enumerate(WEEKDAYS, 1))}
FROM t GROUP BY 1
"""

RATINGS_PAGES_SQL = f"""
WITH {VALID_RATINGS_CTE},
p AS (SELECT row_number() OVER (ORDER BY ts, user_id, movie_id, rating) - 1 AS pos, * FROM valid),
n AS (SELECT CAST(ceil(COUNT(*) / {PAGE_ROWS}.0) AS BIGINT) AS pages FROM valid)
SELECT pos // {PAGE_ROWS} AS page, pos, user_id, movie_id, ts, rating FROM p, n
WHERE pos // {PAGE_ROWS} IN (0, pages // 2, pages - 1)
"""
