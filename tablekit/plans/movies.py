"""Movie-catalogue reports: title parsing, genres, and ratings per genre and title.

Ratings are reduced to one row per movie (sum, count, min, max of valid ratings)
before they meet the catalogue, so the large, skewed rating table is shuffled once
for de-duplication and once for the per-movie partial aggregate; the joins and the
per-genre or per-title roll-ups then work on catalogue-sized tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import epoch_to_utc_date
from tablekit.functions.text import fill_spaces_rarest_char
from tablekit.operators import chartdata
from tablekit.operators.aggregate import share_of_total
from tablekit.operators.ordering import row_index, top_rows
from tablekit.plans.ratings import is_valid_rating, keyed_sample, rating_year, valid_ratings
from tablekit.plans.tables import read_table
from tablekit.session import ensure_checkpoint_dir, new_output_path

# Whole title: shortest leading text, optional white space, '(dddd)', optional trailing white space.
TITLE_YEAR_PATTERN = r"(?s)^(.*?)\s*\((\d{4})\)\s*$"
# First bracketed four-digit number anywhere in the title.
ANY_YEAR_PATTERN = r"\((\d{4})\)"

LAG_SAMPLE_SEED = 20240603


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(read_table(spark, data_dir, "ratings"))


def parse_titles(movies: DataFrame) -> DataFrame:
    """Split each title into a clean name and release year; count the genres."""
    t = F.col("title")
    matched = t.rlike(TITLE_YEAR_PATTERN)
    return movies.select(
        "movie_id", "title",
        F.when(matched, F.regexp_extract(t, TITLE_YEAR_PATTERN, 1)).otherwise(t).alias("title_clean"),
        F.when(matched, F.regexp_extract(t, TITLE_YEAR_PATTERN, 2).cast("int")).alias("release_year"),
        "genres",
        F.when(F.col("genres").isNull(), F.lit(0))
        .otherwise(F.size(F.split("genres", r"\|", -1))).cast("int").alias("genre_count"))


def first_bracketed_year() -> F.Column:
    """The first '(dddd)' anywhere in the title as an integer, NULL if there is none."""
    return F.nullif(F.regexp_extract("title", ANY_YEAR_PATTERN, 1), F.lit("")).cast("int")


def explode_genres(movies: DataFrame, keep_missing: bool = False) -> DataFrame:
    """One row per movie and '|'-separated genre, text kept exactly.

    With ``keep_missing`` a movie without genres gives one row with a NULL genre.
    """
    parts = F.split("genres", r"\|", -1)
    gen = F.explode_outer(parts) if keep_missing else F.explode(parts)
    return movies.select("movie_id", gen.alias("genre"), "title")


def per_movie_ratings(valid: DataFrame) -> DataFrame:
    """Sum, count, minimum and maximum of valid ratings per movie id."""
    return valid.groupBy("movie_id").agg(
        F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_cnt"),
        F.min("rating").alias("_min"), F.max("rating").alias("_max"))


def _rollup_stats(per_movie: DataFrame, keys: list[str]) -> DataFrame:
    return per_movie.groupBy(*keys).agg(
        F.min("_min").alias("min_rating"), (F.sum("_sum") / F.sum("_cnt")).alias("avg_rating"),
        F.max("_max").alias("max_rating"), F.sum("_cnt").cast("long").alias("rating_cnt"))


def genre_stats(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Min, mean, max and count of valid ratings per genre; a rating counts once per genre."""
    genres = explode_genres(movies).select("movie_id", "genre")
    return _rollup_stats(per_movie_ratings(valid).join(genres, "movie_id"), ["genre"])


def title_stats(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Rating statistics per exact title text; movies sharing a title merge."""
    return _rollup_stats(per_movie_ratings(valid).join(movies.select("movie_id", "title"), "movie_id"), ["title"])


# ---------------------------------------------------------------- catalogue

def movies_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie table with clean title, release year and genre count, written and read back."""
    path = new_output_path(spark, "movies")
    parse_titles(load_movies(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre."""
    return explode_genres(load_movies(spark, data_dir))


def title_rarest_char_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie title with its spaces replaced by the title's rarest character.

    The count runs over each title's own characters (spaces excluded), ties go
    to the character seen first, and titles that are null, empty or all spaces
    pass through unchanged.  It is a per-row expression, so it needs no shuffle.
    """
    return load_movies(spark, data_dir).select(
        "movie_id", "title", fill_spaces_rarest_char("title").alias("filled_title"))


def title_year_pattern_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles without a bracketed year anywhere versus titles failing the anchored pattern."""
    t = F.col("title")
    return load_movies(spark, data_dir).agg(
        F.count_if(~t.rlike(ANY_YEAR_PATTERN)).alias("missing_plain"),
        F.count_if(~t.rlike(TITLE_YEAR_PATTERN)).alias("missing_anchored"),
    ).withColumn("gain", F.col("missing_plain") - F.col("missing_anchored"))


def release_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of release years (movies without a year left out)."""
    return chartdata.equal_width_histogram(parse_titles(load_movies(spark, data_dir)), "release_year", 50)


def genre_lump_rare(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Keep the ``keep`` most frequent genres; every other genre, and a missing one, is 'Other'."""
    rows = explode_genres(load_movies(spark, data_dir), keep_missing=True).select("movie_id", "genre")
    freq = rows.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("_n"))
    top = top_rows(freq, [F.col("_n").desc(), "genre"], keep).select(F.col("genre").alias("_top"))
    return (rows.join(F.broadcast(top), F.col("genre") == F.col("_top"), "left")
            .select("movie_id", "genre", F.coalesce("_top", F.lit("Other")).alias("genre_lumped")))


# ---------------------------------------------------------------- ratings per genre

def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, mean, max and count of valid ratings per genre."""
    return genre_stats(load_movies(spark, data_dir), _valid(spark, data_dir))


def genre_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three genres with the highest mean rating and the three with the most ratings."""
    stats = genre_stats(load_movies(spark, data_dir), _valid(spark, data_dir)).select(
        "genre", "avg_rating", "rating_cnt")
    by_avg = top_rows(stats, [F.col("avg_rating").desc(), "genre"], 3).withColumn("ranking", F.lit("avg"))
    by_cnt = top_rows(stats, [F.col("rating_cnt").desc(), "genre"], 3).withColumn("ranking", F.lit("count"))
    cols = ["ranking", "place", "genre", "avg_rating", "rating_cnt"]
    return by_avg.select(*cols).unionByName(by_cnt.select(*cols))


def genres_above_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres whose mean rating beats the mean of all valid ratings before genre expansion.

    The global mean is taken over every valid rating once, including ratings of
    movies missing from the catalogue; it is a scalar subquery over the same
    per-movie aggregate the genre statistics use.
    """
    movies = load_movies(spark, data_dir)
    per_movie = per_movie_ratings(_valid(spark, data_dir))
    genres = explode_genres(movies).select("movie_id", "genre")
    stats = _rollup_stats(per_movie.join(genres, "movie_id"), ["genre"])
    return spark.sql(
        "SELECT genre, avg_rating, rating_cnt FROM {stats} "
        "WHERE avg_rating > (SELECT SUM(_sum) / SUM(_cnt) FROM {per_movie})",
        stats=stats, per_movie=per_movie)


def genre_share_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's percentage of a year's genre-rating pairs."""
    per_movie_year = (_valid(spark, data_dir).groupBy("movie_id", rating_year().alias("year"))
                      .agg(F.count(F.lit(1)).alias("_n")))
    genres = explode_genres(load_movies(spark, data_dir)).select("movie_id", "genre")
    pairs = (per_movie_year.join(genres, "movie_id").groupBy("year", "genre")
             .agg(F.sum("_n").cast("long").alias("pairs")))
    return share_of_total(pairs, "pairs", "pct", within=["year"]).select("year", "genre", "pairs", "pct")


# ---------------------------------------------------------------- ratings per title

def title_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per title with its place by rating count (most rated first)."""
    stats = title_stats(load_movies(spark, data_dir), _valid(spark, data_dir))
    ranked = row_index(stats, [F.col("rating_cnt").desc(), F.col("title").asc()])
    return ranked.select("title", "min_rating", "avg_rating", "max_rating", "rating_cnt", "pos")


def avg_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of per-title mean ratings."""
    stats = title_stats(load_movies(spark, data_dir), _valid(spark, data_dir))
    return chartdata.equal_width_histogram(stats, "avg_rating", 20)


def high_rated_title_counts(spark: SparkSession, data_dir: str, threshold: float = 4.5) -> DataFrame:
    """Rating counts of titles whose mean rating is at least ``threshold``."""
    stats = title_stats(load_movies(spark, data_dir), _valid(spark, data_dir))
    return stats.where(F.col("avg_rating") >= threshold).select("title", "rating_cnt")


def movies_never_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies that no valid rating names."""
    rated = read_table(spark, data_dir, "ratings").where(is_valid_rating()).select("movie_id").distinct()
    return load_movies(spark, data_dir).join(rated, "movie_id", "left_anti").select("movie_id", "title")


# ---------------------------------------------------------------- release-to-rating gaps

def release_lag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per gap between the rating's UTC year and the title's first bracketed year."""
    per_movie_year = (_valid(spark, data_dir).groupBy("movie_id", rating_year().alias("_year"))
                      .agg(F.count(F.lit(1)).alias("_n")))
    release = load_movies(spark, data_dir).select("movie_id", first_bracketed_year().alias("_release"))
    return (per_movie_year.join(release, "movie_id")
            .groupBy((F.col("_year") - F.col("_release")).cast("int").alias("release_to_rating_year"))
            .agg(F.sum("_n").cast("long").alias("count")))


def release_lag_sample_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram of release-to-rating gaps over a reproducible 10% sample of
    ratings joined to the catalogue (ratings of titles without a year left out)."""
    valid = _valid(spark, data_dir)
    sample = keyed_sample(valid, LAG_SAMPLE_SEED, 0.1, ["user_id", "movie_id", "ts", "rating"])
    release = load_movies(spark, data_dir).select("movie_id", first_bracketed_year().alias("_release"))
    gaps = sample.join(release, "movie_id").select((rating_year() - F.col("_release")).alias("gap"))
    return chartdata.equal_width_histogram(gaps, "gap", 50)


def high_rating_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic fit of P(rating >= 4) on release-to-rating gap and genre count.

    Both features and the label take few values, so ratings are first counted per
    (gap, genre_count, label); the fit then runs on that small table with the
    counts as weights, which gives the same likelihood as fitting every row.
    """
    valid = _valid(spark, data_dir)
    per_movie = (valid.groupBy("movie_id", rating_year().alias("_year"),
                               (F.col("rating") >= 4.0).cast("double").alias("label"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    movies = parse_titles(load_movies(spark, data_dir)).where(F.col("release_year").isNotNull())
    cells = (per_movie.join(movies.select("movie_id", "release_year", "genre_count"), "movie_id")
             .groupBy((F.col("_year") - F.col("release_year")).cast("double").alias("gap"),
                      F.col("genre_count").cast("double").alias("genre_count"), "label")
             .agg(F.sum("_n").cast("double").alias("weight")))
    # The cells are bounded by (gaps x genre counts x 2) whatever the data size, so
    # they are stored once and read as one partition: each optimiser iteration is
    # then a single small task instead of a job over many partitions.
    ensure_checkpoint_dir(spark)
    cells = cells.checkpoint(eager=True).coalesce(1)
    features = VectorAssembler(inputCols=["gap", "genre_count"], outputCol="features").transform(cells)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               regParam=0.0, elasticNetParam=0.0, standardization=False,
                               fitIntercept=True, maxIter=500, tol=1e-12, family="binomial").fit(features)
    coef = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept)), ("gap", float(coef[0])), ("genre_count", float(coef[1]))]
    return spark.createDataFrame(rows, "term string, coefficient double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID = """
valid AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)"""

_GENRES = """
genres AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre, title FROM movies
           WHERE genres IS NOT NULL)"""

MOVIES_INGEST_SQL = r"""
SELECT movie_id, title,
       CASE WHEN regexp_matches(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$')
            THEN regexp_extract(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$', 1) ELSE title END AS title_clean,
       CASE WHEN regexp_matches(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$')
            THEN CAST(regexp_extract(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$', 2) AS INTEGER) END AS release_year,
       genres,
       CAST(CASE WHEN genres IS NULL THEN 0 ELSE len(string_split(genres, '|')) END AS INTEGER) AS genre_count
FROM movies
"""

MOVIE_GENRES_SQL = f"WITH {_GENRES} SELECT movie_id, genre, title FROM genres"

GENRE_RATING_STATS_SQL = f"""
WITH {_VALID}, {_GENRES}
SELECT genre, MIN(rating) AS min_rating, AVG(rating) AS avg_rating, MAX(rating) AS max_rating,
       COUNT(*) AS rating_cnt
FROM valid JOIN genres USING (movie_id) GROUP BY genre
"""

GENRES_ABOVE_GLOBAL_MEAN_SQL = f"""
WITH {_VALID}, {_GENRES},
stats AS (SELECT genre, AVG(rating) AS avg_rating, COUNT(*) AS rating_cnt
          FROM valid JOIN genres USING (movie_id) GROUP BY genre)
SELECT genre, avg_rating, rating_cnt FROM stats WHERE avg_rating > (SELECT AVG(rating) FROM valid)
"""

GENRE_TOP3_SQL = f"""
WITH {_VALID}, {_GENRES},
stats AS (SELECT genre, AVG(rating) AS avg_rating, COUNT(*) AS rating_cnt
          FROM valid JOIN genres USING (movie_id) GROUP BY genre),
ranked AS (
  SELECT 'avg' AS ranking, CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) AS place,
         genre, avg_rating, rating_cnt FROM stats
  UNION ALL
  SELECT 'count', CAST(row_number() OVER (ORDER BY rating_cnt DESC, genre) AS INTEGER),
         genre, avg_rating, rating_cnt FROM stats)
SELECT * FROM ranked WHERE place <= 3
"""

TITLE_RATING_STATS_SQL = f"""
WITH {_VALID},
stats AS (SELECT title, MIN(rating) AS min_rating, AVG(rating) AS avg_rating, MAX(rating) AS max_rating,
                 COUNT(*) AS rating_cnt
          FROM valid JOIN movies USING (movie_id) GROUP BY title)
SELECT *, row_number() OVER (ORDER BY rating_cnt DESC, title) - 1 AS pos FROM stats
"""

HIGH_RATED_TITLE_COUNTS_SQL = f"""
WITH {_VALID}
SELECT title, COUNT(*) AS rating_cnt FROM valid JOIN movies USING (movie_id)
GROUP BY title HAVING AVG(rating) >= 4.5
"""

AVG_RATING_HISTOGRAM_SQL = f"""
WITH {_VALID},
t AS (SELECT AVG(rating) AS v FROM valid JOIN movies USING (movie_id) GROUP BY title),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 20.0 AS w FROM t),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE LEAST(CAST(floor((v - s.lo) / s.w) AS INTEGER) + 1, 20) END AS bin
      FROM t, s),
spine AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT spine.bin, s.lo + (spine.bin - 1) * s.w AS lo, s.lo + spine.bin * s.w AS hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = spine.bin) AS count
FROM spine, s
"""

RELEASE_YEAR_HISTOGRAM_SQL = r"""
WITH t AS (SELECT CAST(regexp_extract(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$', 2) AS DOUBLE) AS v FROM movies
           WHERE regexp_matches(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$')),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 50.0 AS w FROM t),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE LEAST(CAST(floor((v - s.lo) / s.w) AS INTEGER) + 1, 50) END AS bin
      FROM t, s),
spine AS (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS bin)
SELECT spine.bin, s.lo + (spine.bin - 1) * s.w AS lo, s.lo + spine.bin * s.w AS hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = spine.bin) AS count
FROM spine, s
"""

RELEASE_LAG_COUNTS_SQL = rf"""
WITH {_VALID}
SELECT CAST(year(epoch_ms(v.ts * 1000)) - CAST(NULLIF(regexp_extract(m.title, '\((\d{{4}})\)', 1), '') AS INTEGER)
            AS INTEGER) AS release_to_rating_year,
       COUNT(*) AS count
FROM valid v JOIN movies m USING (movie_id) GROUP BY 1
"""

TITLE_YEAR_PATTERN_GAIN_SQL = r"""
SELECT COUNT(*) FILTER (WHERE NOT regexp_matches(title, '\((\d{4})\)')) AS missing_plain,
       COUNT(*) FILTER (WHERE NOT regexp_matches(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$')) AS missing_anchored,
       COUNT(*) FILTER (WHERE NOT regexp_matches(title, '\((\d{4})\)'))
         - COUNT(*) FILTER (WHERE NOT regexp_matches(title, '(?s)^(.*?)\s*\((\d{4})\)\s*$')) AS gain
FROM movies
"""

GENRE_SHARE_WITHIN_YEAR_SQL = f"""
WITH {_VALID}, {_GENRES},
p AS (SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, genre, COUNT(*) AS pairs
      FROM valid JOIN genres USING (movie_id) GROUP BY 1, 2)
SELECT year, genre, pairs, 100.0 * pairs / SUM(pairs) OVER (PARTITION BY year) AS pct FROM p
"""

GENRE_LUMP_RARE_SQL = """
WITH g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
           UNION ALL SELECT movie_id, NULL FROM movies WHERE genres IS NULL),
top AS (SELECT genre FROM g WHERE genre IS NOT NULL GROUP BY genre ORDER BY COUNT(*) DESC, genre LIMIT 5)
SELECT movie_id, g.genre, COALESCE(top.genre, 'Other') AS genre_lumped
FROM g LEFT JOIN top ON g.genre = top.genre
"""

MOVIES_NEVER_RATED_SQL = f"""
WITH {_VALID}
SELECT movie_id, title FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM valid)
"""
