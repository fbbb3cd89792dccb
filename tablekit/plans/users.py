"""Tag events and per-user activity: tag ingest, tag counts, activity logs, address reports.

Accounts are keyed by a normalised e-mail address (surrounding white space removed,
lower case), so two accounts of one person pool.  Fact tables are aggregated per
user before they meet the account table, so the join sees one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import epoch_parts, epoch_to_timestamp, epoch_to_utc_date
from tablekit.functions.text import normalized_email, normalized_label
from tablekit.operators.ordering import top_rows
from tablekit.plans.ratings import is_valid_rating, valid_ratings
from tablekit.plans.tables import read_table
from tablekit.session import new_output_path

TAG_COLUMNS = ["user_id", "movie_id", "tag", "ts"]


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tags")


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Tag events with exact repeated rows kept once."""
    return tags.select(*TAG_COLUMNS).dropDuplicates(TAG_COLUMNS)


def clean_tags(tags: DataFrame) -> DataFrame:
    """Distinct tag events with UTC date parts and the normalised tag text."""
    return (distinct_tags(tags)
            .withColumn("tagged_at", epoch_to_timestamp("ts"))
            .withColumns(epoch_parts("ts"))
            .withColumn("tag_norm", normalized_label("tag")))


def tags_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag table with UTC date parts and normalised text, written partitioned by year."""
    path = new_output_path(spark, "tags")
    clean_tags(load_tags(spark, data_dir)).hint("rebalance", F.col("year")).write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(
        "user_id", "movie_id", "tag", "ts", "tagged_at", "year", "month", "day", "tag_norm")


def tag_counts_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tag events per UTC (year, month)."""
    d = epoch_to_utc_date("ts")
    return (distinct_tags(load_tags(spark, data_dir))
            .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def tag_frequency_extremes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest (place 1 is the mode) and ``k`` rarest normalised tags."""
    counts = (clean_tags(load_tags(spark, data_dir)).where(F.col("tag_norm").isNotNull())
              .groupBy(F.col("tag_norm").alias("tag")).agg(F.count(F.lit(1)).alias("count")))
    common = top_rows(counts, [F.col("count").desc(), "tag"], k).withColumn("kind", F.lit("common"))
    rare = top_rows(counts, [F.col("count").asc(), "tag"], k).withColumn("kind", F.lit("rare"))
    cols = ["kind", "place", "tag", "count"]
    return common.select(*cols).unionByName(rare.select(*cols))


def user_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity log: valid ratings and distinct tag events, aligned by column name."""
    rated = (valid_ratings(read_table(spark, data_dir, "ratings"))
             .select("user_id", "movie_id", "ts", F.lit("rating").alias("kind"), "rating"))
    tagged = (distinct_tags(load_tags(spark, data_dir))
              .select("user_id", "movie_id", "ts", F.lit("tag").alias("kind"), "tag"))
    return (rated.unionByName(tagged, allowMissingColumns=True)
            .select("user_id", "movie_id", "ts", "kind", F.col("rating").cast("double"), F.col("tag").cast("string")))


def users_rated_xor_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present among valid raters or among taggers, but not both."""
    rated = read_table(spark, data_dir, "ratings").where(is_valid_rating()).select("user_id").distinct() \
        .withColumn("_r", F.lit(True))
    tagged = load_tags(spark, data_dir).select("user_id").distinct().withColumn("_t", F.lit(True))
    both = rated.join(tagged, "user_id", "full")
    return (both.where(F.col("_r").isNull() | F.col("_t").isNull())
            .select("user_id", F.when(F.col("_r"), "rated_only").otherwise("tagged_only").alias("side")))


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "raters")
            .select("user_id", normalized_email("email").alias("email"))
            .where(F.col("email").isNotNull()))


def user_tags_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """All normalised tags of each address, ordered by time, joined with spaces."""
    tags = (clean_tags(load_tags(spark, data_dir)).where(F.col("tag_norm").isNotNull())
            .select("user_id", "ts", "tag_norm"))
    joined = tags.join(_addresses(spark, data_dir), "user_id")
    ordered = F.array_sort(F.collect_list(F.struct("ts", "tag_norm", "user_id")))
    return (joined.groupBy("email")
            .agg(ordered.alias("_tags"))
            .select("email", F.array_join(F.transform("_tags", lambda t: t.getField("tag_norm")), " ").alias("tags_list"),
                    F.size("_tags").cast("long").alias("tag_cnt")))


def user_rating_stats_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating and rating count per address (accounts sharing an address pool)."""
    per_user = (valid_ratings(read_table(spark, data_dir, "ratings"))
                .groupBy("user_id").agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_cnt")))
    return (per_user.join(_addresses(spark, data_dir), "user_id")
            .groupBy("email")
            .agg((F.sum("_sum") / F.sum("_cnt")).alias("avg_rating"), F.sum("_cnt").cast("long").alias("cnt")))


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating, rating count and all tag text of each address in one row.

    Ratings and tags are each summed up per address before they meet, so neither repeats the other.
    """
    rated = user_rating_stats_by_email(spark, data_dir).withColumnRenamed("cnt", "rating_cnt")
    tagged = user_tags_by_email(spark, data_dir)
    none = F.lit(0).cast("long")
    return (rated.join(tagged, "email", "full")
            .select("email", "avg_rating", F.coalesce("rating_cnt", none).alias("rating_cnt"), "tags_list",
                    F.coalesce("tag_cnt", none).alias("tag_cnt")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID = """
valid AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)"""

_TAGS = r"""
t AS (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags),
tn AS (SELECT *, NULLIF(lower(regexp_replace(regexp_replace(tag, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '')
                 AS tag_norm FROM t)"""

TAGS_INGEST_SQL = f"""
WITH {_TAGS}
SELECT user_id, movie_id, tag, ts, epoch_ms(ts * 1000) AS tagged_at,
       CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(ts * 1000)) AS INTEGER) AS month,
       CAST(day(epoch_ms(ts * 1000)) AS INTEGER) AS day, tag_norm
FROM tn
"""

TAG_COUNTS_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(ts * 1000)) AS INTEGER) AS month,
       COUNT(*) AS count
FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags) GROUP BY 1, 2
"""

TAG_FREQUENCY_EXTREMES_SQL = f"""
WITH {_TAGS},
c AS (SELECT tag_norm AS tag, COUNT(*) AS count FROM tn WHERE tag_norm IS NOT NULL GROUP BY 1),
r AS (SELECT 'common' AS kind, CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS place, tag, count FROM c
      UNION ALL
      SELECT 'rare', CAST(row_number() OVER (ORDER BY count, tag) AS INTEGER), tag, count FROM c)
SELECT * FROM r WHERE place <= 5
"""

USER_ACTIVITY_UNION_SQL = f"""
WITH {_VALID}
SELECT user_id, movie_id, ts, 'rating' AS kind, rating, CAST(NULL AS VARCHAR) AS tag FROM valid
UNION ALL
SELECT user_id, movie_id, ts, 'tag', CAST(NULL AS DOUBLE), tag FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags)
"""

USERS_RATED_XOR_TAGGED_SQL = f"""
WITH {_VALID},
r AS (SELECT DISTINCT user_id FROM valid), t AS (SELECT DISTINCT user_id FROM tags)
SELECT user_id, 'rated_only' AS side FROM r WHERE user_id NOT IN (SELECT user_id FROM t)
UNION ALL
SELECT user_id, 'tagged_only' FROM t WHERE user_id NOT IN (SELECT user_id FROM r)
"""

USER_TAGS_BY_EMAIL_SQL = rf"""
WITH {_TAGS},
a AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM raters WHERE email IS NOT NULL)
SELECT a.email, string_agg(tn.tag_norm, ' ' ORDER BY tn.ts, tn.tag_norm, tn.user_id) AS tags_list,
       COUNT(*) AS tag_cnt
FROM tn JOIN a USING (user_id) WHERE tn.tag_norm IS NOT NULL GROUP BY a.email
"""

USER_RATING_STATS_BY_EMAIL_SQL = rf"""
WITH {_VALID},
a AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM raters WHERE email IS NOT NULL)
SELECT a.email, AVG(v.rating) AS avg_rating, COUNT(*) AS cnt FROM valid v JOIN a USING (user_id) GROUP BY a.email
"""

USER_ACTIVITY_REPORT_SQL = f"""
SELECT coalesce(r.email, t.email) AS email, r.avg_rating, coalesce(r.cnt, 0) AS rating_cnt, t.tags_list,
       coalesce(t.tag_cnt, 0) AS tag_cnt
FROM ({USER_RATING_STATS_BY_EMAIL_SQL}) r FULL JOIN ({USER_TAGS_BY_EMAIL_SQL}) t ON r.email = t.email
"""
