"""Load CSV exports of unknown columns: types from all values, damaged lines set aside.

``load_exports`` splits every line once and stores the result by file.  Types come from one
count per file and column; each file then becomes a table of its own with the types found.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.tables import read_table
from tablekit.session import new_output_path
from tablekit.sources.untyped import PATTERNS, column_names, common_type, fits, split_fields

TABLES_AT_ONCE = 8


def split_lines(text: DataFrame, folder: str) -> DataFrame:
    """Write and return the lines that aren't blank: ``file_id, line_id, value, fields`` and ``header``.

    ``header`` holds the fields of the file's first line, and ``is_header`` marks that line.
    """
    spark = text.sparkSession
    bare = F.regexp_replace("value", r"\r\z", "")
    lines = text.select("file_id", "line_id", "value", bare.alias("_bare")).where(~F.col("_bare").rlike(r"(?U)^\s*\z"))
    lines.select("file_id", "line_id", "value", split_fields(F.col("_bare")).alias("fields")).write.parquet(f"{folder}/lines")
    stored = spark.read.parquet(f"{folder}/lines")
    first = stored.groupBy(F.col("file_id").alias("_file")).agg(
        F.min_by(F.struct("line_id", "fields"), "line_id").alias("_first"))
    return stored.join(first, F.col("file_id").eqNullSafe(F.col("_file"))).select(
        *stored.columns, F.col("_first.fields").alias("header"), (F.col("line_id") == F.col("_first.line_id")).alias("is_header"))


def column_types(lines: DataFrame) -> DataFrame:
    """Type, present values and misfits of every column of every file with a readable header."""
    whole = lines.where("header IS NOT NULL AND (is_header OR size(fields) = size(header))")
    cells = whole.select("file_id", "is_header", F.posexplode("fields").alias("_i", "_v"))
    value = F.when(~F.col("is_header") & (F.col("_v") != ""), F.col("_v"))
    counts = cells.groupBy("file_id", "_i").agg(
        F.max(F.when(F.col("is_header"), F.col("_v"))).alias("name"), F.count(value).alias("present"),
        *[F.count_if(fits(value, kind)).alias(f"_{kind}") for kind in PATTERNS])
    typed = counts.withColumn("type", common_type(F.col("present"), {k: F.col(f"_{k}") for k in PATTERNS}))
    fitting = F.col("present")
    for kind in PATTERNS:
        fitting = F.when(F.col("type") == kind, F.col(f"_{kind}")).otherwise(fitting)
    return typed.select("file_id", (F.col("_i") + 1).alias("column_no"), "name", "type", "present",
                        (F.col("present") - fitting).alias("misfits"))


def judge_lines(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``reason`` (why a line can't be loaded, or NULL) and the first ``column_no`` with a misfit."""
    per_file = types.groupBy(F.col("file_id").alias("_file")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_no", "type"))), lambda c: c["type"]).alias("_types"))
    kind = F.col("_types")

    def good(value: F.Column, i: F.Column) -> F.Column:
        out = F.lit(True)
        for name in PATTERNS:
            out = F.when(kind[i] == name, fits(value, name)).otherwise(out)
        return (value == "") | out

    misfit = F.array_position(F.transform("fields", good), F.lit(False)).cast("int")
    reason = (F.when(F.col("fields").isNull() | F.col("header").isNull(), "quotes")
              .when(F.size("fields") != F.size("header"), "fields")
              .when(~F.col("is_header") & (misfit > 0), "value"))
    return (lines.join(per_file, F.col("file_id").eqNullSafe(F.col("_file")), "left")
            .select(*lines.columns, reason.alias("reason"), F.when(reason == "value", misfit).alias("column_no")))


def load_exports(text: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load all files of ``text`` into tables under ``folder``; returns column types and damaged lines.

    ``columns`` holds the types found, ``damaged`` the lines that can't be loaded, and
    ``tables/file_id=<id>`` the rows of one file under the names and types of its columns, with
    ``line_id`` in front.  Missing values are NULL.
    """
    spark = text.sparkSession
    lines = split_lines(text, folder)
    column_types(lines).write.parquet(f"{folder}/columns")
    types = spark.read.parquet(f"{folder}/columns")
    judged = judge_lines(lines, types)
    judged.where("reason IS NOT NULL").select("line_id", "file_id", "value", "reason", "column_no").write.parquet(
        f"{folder}/damaged")
    # Every file with columns keeps its header here, so each has a folder, however few lines fit.
    (judged.where("reason IS NULL").select("file_id", "line_id", "fields", "is_header")
     .hint("rebalance", F.col("file_id")).write.partitionBy("file_id").parquet(f"{folder}/fitting"))

    def write_table(file: Row) -> None:
        name = "file_id=" + ("__HIVE_DEFAULT_PARTITION__" if file["file_id"] is None else str(file["file_id"]))
        names = column_names(["line_id", *[c["name"] for c in file["columns"]]])[1:]
        # Only this file's folder is listed, so a table costs the same however many files there are.
        rows = spark.read.schema("line_id long, fields array<string>, is_header boolean").parquet(f"{folder}/fitting/{name}")
        rows.where("NOT is_header").select("line_id", *[
            F.nullif(F.col("fields")[i], F.lit("")).cast(c["type"]).alias(n)
            for i, (n, c) in enumerate(zip(names, file["columns"]))]).write.parquet(f"{folder}/tables/{name}")

    files = types.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("column_no", "name", "type"))).alias("columns"))
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        for _ in pool.map(inheritable_thread_target(spark)(write_table), files.toLocalIterator()):
            pass
    return types, spark.read.parquet(f"{folder}/damaged")


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the type found for each column of each file."""
    return load_exports(read_table(spark, data_dir, "export_text"), new_output_path(spark, "exports"))[0]


def export_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return every line that didn't fit, with the reason."""
    return load_exports(read_table(spark, data_dir, "export_text"), new_output_path(spark, "exports"))[1]
