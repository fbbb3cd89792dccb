"""Contact-table reports: profile, completeness, name case, e-mail check, category codes, chi-square.

The contact table normally lives in a relational database; the database scans
and appends are in ``tablekit.sources.jdbc``, and these reports take the table as
a DataFrame from any source.
"""

from __future__ import annotations

import itertools
import math

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import EMAIL_PATTERN, first_cap, matches_whole, title_case
from tablekit.functions.udfs import column_udf
from tablekit.operators.ordering import group_index, row_index
from tablekit.operators.reshape import null_counts
from tablekit.plans.tables import read_table
from tablekit.session import ensure_checkpoint_dir

CONTACT_FIELDS = ["email", "phone"]


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, present and missing counts, percent missing, row count.

    One aggregate pass counts every column; names and types come from the schema.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}")
                                                       for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                                 F.lit(f.dataType.simpleString()).alias("type"),
                                 F.col(f"_c{i}").alias("present")) for i, f in enumerate(fields)])
    long = counts.select("_rows", F.explode(entries).alias("_e")).select("_rows", "_e.*")
    missing = F.col("_rows") - F.col("present")
    return long.select(
        F.col("position").cast("int"), "column", "type", F.col("present").cast("long"),
        missing.cast("long").alias("missing"),
        F.when(F.col("_rows") > 0, 100.0 * missing / F.col("_rows")).alias("pct_missing"),
        F.col("_rows").cast("long").alias("rows"), (missing > 0).alias("any_missing"))


def people_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the contact table, one row per column in table order."""
    return table_profile(load_people(spark, data_dir))


def people_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with no missing field ('all') and contacts with e-mail and phone ('contact')."""
    people = load_people(spark, data_dir)
    every = F.lit(True)
    for c in people.columns:
        every = every & F.col(c).isNotNull()
    reachable = F.col("email").isNotNull() & F.col("phone").isNotNull()
    cols = ["rule", "person_id", "email", "phone", "age"]
    return (people.where(every).withColumn("rule", F.lit("all")).select(*cols)
            .unionByName(people.where(reachable).withColumn("rule", F.lit("contact")).select(*cols)))


def people_name_capitalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last names and cities with every word capitalised, and cities with only the first letter."""
    return load_people(spark, data_dir).select(
        "person_id", title_case("last_name").alias("last_name_title"),
        title_case("city").alias("city_title"), first_cap("city").alias("city_first"))


def people_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose stored address matches the anchored address pattern."""
    return load_people(spark, data_dir).where(matches_whole("email", EMAIL_PATTERN)).select("person_id", "email")


def frequency_codes(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Code each distinct non-NULL value by falling frequency (0 = most frequent), ties by value.

    Codes are positions in the frequency order of the distinct values, computed with
    the distributed ``row_index``.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    coded = row_index(counts, [F.col("_n").desc(), F.col(col).asc()], pos_col=code_col)
    return coded.select(col, F.col(code_col).cast("int"))


def people_tech_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite technology coded by falling frequency and one-hot encoded (last code all zeros)."""
    people = load_people(spark, data_dir).select("person_id", "favorite_tech")
    codes = frequency_codes(people, "favorite_tech")
    ensure_checkpoint_dir(spark)
    codes = codes.checkpoint(eager=True)
    k = codes.count()
    joined = people.join(codes, "favorite_tech", "left")
    onehot = F.when(F.col("code").isNotNull(), F.transform(
        F.array_repeat(F.lit(0), max(k - 1, 0)), lambda _, i: F.when(i == F.col("code"), 1).otherwise(0)))
    return joined.select("person_id", "favorite_tech", "code", onehot.cast("array<int>").alias("onehot"))


def chi_square_upper_tail(statistic: float, dof: int) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom.

    The regularised upper incomplete gamma function Q(dof/2, statistic/2), by its
    series below ``a + 1`` and by a continued fraction above it, each run until it settles.
    """
    if statistic is None or dof is None or dof <= 0:
        return None
    a, x = dof / 2.0, statistic / 2.0
    if x <= 0:
        return 1.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        n = a
        while True:
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(log_front) * h


def chi_square_tests(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square test of independence of each feature against ``label``.

    The statistic is built from the observed cells only, as
    ``sum(o^2 / e) - N`` with ``e = row_total * column_total / N``, so no table of
    all value pairs is formed.  The p-value of each (statistic, dof) pair is a
    vectorised function applied on the executors.
    """
    @F.pandas_udf("double")
    def upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([chi_square_upper_tail(s, int(d)) if pd.notna(s) and pd.notna(d) else None
                          for s, d in zip(stat, dof)], dtype="float64")

    per_feature = []
    for feat in features:
        pairs = (df.where(F.col(feat).isNotNull() & F.col(label).isNotNull())
                 .select(F.col(feat).cast("string").alias("_f"), F.col(label).cast("string").alias("_l")))
        cells = pairs.groupBy("_f", "_l").agg(F.count(F.lit(1)).alias("_o"))
        rows = cells.groupBy("_f").agg(F.sum("_o").alias("_r"))
        cols = cells.groupBy("_l").agg(F.sum("_o").alias("_c"))
        n = cells.select(F.sum("_o")).scalar()
        r_count = rows.select(F.count(F.lit(1))).scalar()
        c_count = cols.select(F.count(F.lit(1))).scalar()
        stat = (cells.join(rows, "_f").join(cols, "_l")
                .agg(F.sum(F.col("_o").cast("double") / F.col("_r") * F.col("_o") / F.col("_c") * n).alias("_s")))
        per_feature.append(stat.select(
            F.lit(feat).alias("feature"), (F.col("_s") - n).cast("double").alias("statistic"),
            ((r_count - 1) * (c_count - 1)).cast("int").alias("dof")))
    out = per_feature[0]
    for extra in per_feature[1:]:
        out = out.unionByName(extra)
    return out.withColumn("p_value", upper_tail(F.col("statistic"), F.col("dof")))


def people_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square tests of sex and of city against favourite technology."""
    return chi_square_tests(load_people(spark, data_dir), ["sex", "city"], "favorite_tech")


def people_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present cells per column of the contact table, with the percentage missing."""
    return null_counts(load_people(spark, data_dir))


def people_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value stands anywhere in the contact table, and in how many columns."""
    people = load_people(spark, data_dir).drop("person_id")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
                                for c in people.columns]))
    return (people.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count("*").alias("count"), F.count_distinct("name").cast("int").alias("columns")))


# Letters that compatibility decomposition leaves whole, and their plain spelling.
PLAIN_LETTERS = {"ß": "ss", "ł": "l", "ø": "o", "æ": "ae"}


def _plain_letters(names: pa.Array) -> pa.Array:
    """Names in the letters a to z alone: decomposed, lower-cased, all other characters dropped."""
    plain = pc.utf8_lower(pc.utf8_normalize(pc.fill_null(names, ""), "NFKD"))
    for letter, spelt in PLAIN_LETTERS.items():
        plain = pc.replace_substring(plain, letter, spelt)
    return pc.replace_substring_regex(plain, "[^a-z]", "")


def login_names(people: DataFrame) -> DataFrame:
    """A login of its own for every contact: first initial and last name in plain letters.

    Without a last name it is the first name, without either ``user``.  Contacts with the same
    result are numbered by id; the second and later ones carry their number.
    """
    plain = column_udf(_plain_letters, "string")
    first, last = F.col("_first"), F.col("_last")
    base = F.when(last != "", F.concat(F.substring(first, 1, 1), last)).when(first != "", first).otherwise("user")
    named = people.select("person_id", "first_name", "last_name", plain("first_name").alias("_first"),
                          plain("last_name").alias("_last")).withColumn("_base", base)
    number = F.col("_place") + 1
    return group_index(named, ["_base"], ["person_id", "first_name", "last_name"], "_place", "_all").select(
        "person_id", "first_name", "last_name",
        F.when(number == 1, F.col("_base")).otherwise(F.concat("_base", number.cast("string"))).alias("login"))


def people_login_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact with a login name that no other contact has."""
    return login_names(read_table(spark, data_dir, "people"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PEOPLE_PROFILE_SQL = """
WITH c AS (SELECT COUNT(*) AS n, COUNT(person_id) AS c0, COUNT(first_name) AS c1, COUNT(last_name) AS c2,
                  COUNT(email) AS c3, COUNT(phone) AS c4, COUNT(sex) AS c5, COUNT(age) AS c6, COUNT(city) AS c7,
                  COUNT(favorite_tech) AS c8 FROM people),
l AS (SELECT 0 AS position, 'person_id' AS "column", 'bigint' AS type, c0 AS present, n FROM c
      UNION ALL SELECT 1, 'first_name', 'string', c1, n FROM c UNION ALL SELECT 2, 'last_name', 'string', c2, n FROM c
      UNION ALL SELECT 3, 'email', 'string', c3, n FROM c UNION ALL SELECT 4, 'phone', 'string', c4, n FROM c
      UNION ALL SELECT 5, 'sex', 'string', c5, n FROM c UNION ALL SELECT 6, 'age', 'int', c6, n FROM c
      UNION ALL SELECT 7, 'city', 'string', c7, n FROM c UNION ALL SELECT 8, 'favorite_tech', 'string', c8, n FROM c)
SELECT CAST(position AS INTEGER) AS position, "column", type, present, n - present AS missing,
       CASE WHEN n > 0 THEN 100.0 * (n - present) / n END AS pct_missing, n AS rows, n - present > 0 AS any_missing
FROM l
"""

PEOPLE_COMPLETE_ROWS_SQL = """
SELECT 'all' AS rule, person_id, email, phone, age FROM people
WHERE person_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND phone IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND city IS NOT NULL AND favorite_tech IS NOT NULL
UNION ALL
SELECT 'contact', person_id, email, phone, age FROM people WHERE email IS NOT NULL AND phone IS NOT NULL
"""

PEOPLE_VALID_EMAILS_SQL = r"""
SELECT person_id, email FROM people
WHERE regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+')
"""

PEOPLE_TECH_INDEX_SQL = """
WITH f AS (SELECT favorite_tech, COUNT(*) AS n FROM people WHERE favorite_tech IS NOT NULL GROUP BY 1),
c AS (SELECT favorite_tech, CAST(row_number() OVER (ORDER BY n DESC, favorite_tech) - 1 AS INTEGER) AS code FROM f),
k AS (SELECT COUNT(*) AS k FROM f)
SELECT p.person_id, p.favorite_tech, c.code,
       CASE WHEN c.code IS NOT NULL THEN
         CAST(list_transform(range(0, (SELECT GREATEST(k - 1, 0) FROM k)), lambda i: CASE WHEN i = c.code THEN 1 ELSE 0 END)
              AS INTEGER[]) END AS onehot
FROM people p LEFT JOIN c USING (favorite_tech)
"""

PEOPLE_CHI_SQUARE_STATISTIC_SQL = """
WITH p AS (SELECT 'sex' AS feature, sex AS f, favorite_tech AS l FROM people WHERE sex IS NOT NULL AND favorite_tech IS NOT NULL
           UNION ALL
           SELECT 'city', city, favorite_tech FROM people WHERE city IS NOT NULL AND favorite_tech IS NOT NULL),
cells AS (SELECT feature, f, l, COUNT(*) AS o FROM p GROUP BY ALL),
r AS (SELECT feature, f, SUM(o) AS rt FROM cells GROUP BY ALL),
c AS (SELECT feature, l, SUM(o) AS ct FROM cells GROUP BY ALL),
n AS (SELECT feature, SUM(o) AS n, COUNT(DISTINCT f) AS nr, COUNT(DISTINCT l) AS nc FROM cells GROUP BY ALL)
SELECT cells.feature, SUM(o * o * n.n / (rt * ct)) - ANY_VALUE(n.n) AS statistic,
       CAST((ANY_VALUE(nr) - 1) * (ANY_VALUE(nc) - 1) AS INTEGER) AS dof
FROM cells JOIN r USING (feature, f) JOIN c USING (feature, l) JOIN n USING (feature) GROUP BY cells.feature
"""

PEOPLE_MISSING_CELLS_SQL = """
SELECT position, "column", missing, n - missing AS present,
       CASE WHEN n = 0 THEN NULL ELSE missing * 100.0 / n END AS missing_percent, missing > 0 AS any_missing
FROM (
  SELECT 0 AS position, 'person_id' AS "column", COUNT(*) FILTER (WHERE person_id IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 1 AS position, 'first_name' AS "column", COUNT(*) FILTER (WHERE first_name IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 2 AS position, 'last_name' AS "column", COUNT(*) FILTER (WHERE last_name IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 3 AS position, 'email' AS "column", COUNT(*) FILTER (WHERE email IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 4 AS position, 'phone' AS "column", COUNT(*) FILTER (WHERE phone IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 5 AS position, 'sex' AS "column", COUNT(*) FILTER (WHERE sex IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 6 AS position, 'age' AS "column", COUNT(*) FILTER (WHERE age IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 7 AS position, 'city' AS "column", COUNT(*) FILTER (WHERE city IS NULL) AS missing, COUNT(*) AS n FROM people
  UNION ALL
  SELECT 8 AS position, 'favorite_tech' AS "column", COUNT(*) FILTER (WHERE favorite_tech IS NULL) AS missing, COUNT(*) AS n FROM people
)
"""

PEOPLE_VALUE_COUNTS_SQL = """
SELECT value, count(*) AS count, CAST(count(DISTINCT name) AS INTEGER) AS columns
FROM (SELECT unnest([first_name, last_name, email, phone, sex, CAST(age AS VARCHAR), city, favorite_tech]) AS value,
             unnest(range(8)) AS name FROM people)
WHERE value IS NOT NULL GROUP BY value
"""
