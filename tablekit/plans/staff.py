"""Staff reports: age filters and fills, department means, a ranked project report, word counts.

The project report is written both as a headered CSV folder and as a JSON Lines
folder; each new version takes the place of the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import WORD_PATTERN, strip_space
from tablekit.operators.ordering import rank_descending, row_index
from tablekit.plans.tables import read_table
from tablekit.session import shared_dir
from tablekit.sources.files import (escape_text, read_csv_typed, read_json_typed, unescape_text, write_csv,
                                    write_json)

DEFAULT_AGE = 30

PROJECT_REPORT_SCHEMA = "emp_id bigint, name string, age int, department string, projects int, rank int"


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def employees_over_30_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees older than 30 with their place when sorted oldest first (then by id)."""
    older = load_employees(spark, data_dir).where(F.col("age") > 30)
    return row_index(older, [F.col("age").desc(), F.col("emp_id").asc()]).select(
        "emp_id", "name", "age", "department", "pos")


def department_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and head count per department, names trimmed and upper-cased."""
    return (load_employees(spark, data_dir)
            .groupBy(F.upper(strip_space("department")).alias("department"))
            .agg(F.avg("age").alias("avg_age"), F.count(F.lit(1)).alias("n_employees")))


def employee_age_fill(spark: SparkSession, data_dir: str, default_age: int = DEFAULT_AGE) -> DataFrame:
    """Missing ages replaced by a default, flagged, with a completeness flag for the other fields."""
    emp = load_employees(spark, data_dir)
    others = [c for c in emp.columns if c != "age"]
    complete = F.lit(True)
    for c in others:
        complete = complete & F.col(c).isNotNull()
    return emp.select("emp_id", "name", "department",
                      F.coalesce("age", F.lit(default_age)).cast("int").alias("age"),
                      F.col("age").isNull().alias("age_was_missing"), complete.alias("complete"))


def project_report(employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Employees joined to their distinct project rows, ranked by projects (rank with gaps)."""
    joined = employees.join(projects.dropDuplicates(["emp_id", "projects"]), "emp_id")
    return rank_descending(joined, "projects", "rank").select(
        "emp_id", "name", "age", "department", "projects", "rank")


def write_project_report(report: DataFrame, folder: str) -> None:
    """Write the report to ``folder``/csv (headered, text escaped) and ``folder``/json, in place of earlier versions."""
    write_csv(escape_text(report), f"{folder}/csv", replace=True)
    write_json(report, f"{folder}/json", replace=True)


def read_project_report(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The current CSV and JSON versions of the report, both typed alike."""
    return (unescape_text(read_csv_typed(spark, f"{folder}/csv", PROJECT_REPORT_SCHEMA)),
            read_json_typed(spark, f"{folder}/json", PROJECT_REPORT_SCHEMA))


def employee_project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff ranked by project count; also written as the current CSV and JSON Lines report."""
    report = project_report(load_employees(spark, data_dir), read_table(spark, data_dir, "staff_projects"))
    write_project_report(report, f"{shared_dir(spark)}/tablekit/employee_project_report")
    return report


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word (runs of Unicode letters or ASCII digits)."""
    words = read_table(spark, data_dir, "text_lines").select(
        F.explode(F.regexp_extract_all("value", F.lit(WORD_PATTERN), 0)).alias("_w"))
    return words.groupBy(F.lower("_w").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def text_word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word length: occurrences, different words, and occurrences with two or more plain vowels."""
    vowels = F.length(F.regexp_replace("word", "[^aeiou]", ""))
    return word_count(spark, data_dir).groupBy(F.length("word").alias("length")).agg(
        F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum(F.when(vowels >= 2, F.col("count"))), F.lit(0).cast("long")).alias("vowel_words"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EMPLOYEES_OVER_30_SORTED_SQL = """
SELECT emp_id, name, age, department, row_number() OVER (ORDER BY age DESC, emp_id) - 1 AS pos
FROM employees WHERE age > 30
"""

DEPARTMENT_MEAN_AGE_SQL = r"""
SELECT upper(regexp_replace(department, '^\s+|\s+$', '', 'g')) AS department, AVG(age) AS avg_age,
       COUNT(*) AS n_employees
FROM employees GROUP BY 1
"""

EMPLOYEE_AGE_FILL_SQL = f"""
SELECT emp_id, name, department, CAST(COALESCE(age, {DEFAULT_AGE}) AS INTEGER) AS age, age IS NULL AS age_was_missing,
       (emp_id IS NOT NULL AND name IS NOT NULL AND department IS NOT NULL) AS complete
FROM employees
"""

EMPLOYEE_PROJECT_REPORT_SQL = """
WITH j AS (SELECT e.emp_id, e.name, e.age, e.department, p.projects
           FROM employees e JOIN (SELECT DISTINCT emp_id, projects FROM staff_projects) p USING (emp_id))
SELECT emp_id, name, age, department, projects,
       CAST(CASE WHEN projects IS NULL THEN 1 + (SELECT COUNT(projects) FROM j)
                 ELSE rank() OVER (ORDER BY projects DESC NULLS LAST) END AS INTEGER) AS rank
FROM j
"""

WORD_COUNT_SQL = """
SELECT lower(w) AS word, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[\\p{L}0-9]+')) AS w FROM text_lines) GROUP BY 1
"""

TEXT_WORD_LENGTHS_SQL = """
WITH w AS (SELECT lower(unnest(regexp_extract_all(value, '[\\p{L}0-9]+'))) AS w FROM text_lines)
SELECT CAST(length(w) AS INTEGER) AS length, COUNT(*) AS words, COUNT(DISTINCT w) AS distinct_words,
       COUNT(*) FILTER (WHERE length(regexp_replace(w, '[^aeiou]', '', 'g')) >= 2) AS vowel_words
FROM w GROUP BY 1
"""
