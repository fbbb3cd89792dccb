"""Delimited exports of the order, rating and invoice tables, and their typed scans.

Each export has a declared schema, so the scan runs no inference pass and splits
every file across tasks; line breaks inside text are escaped, so a row is always one line.  Writers go through Spark's commit
protocol into a fresh folder, and one file is written per partition, so an export
of any size is written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.tables import SCHEMAS
from tablekit.sources.files import escape_text, read_csv_typed, unescape_text, write_csv

# Column names of the headered rating CSV files, in file order.
RATINGS_CSV_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
RATINGS_CSV_RENAMES = {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "ts"}

LATIN1 = "ISO-8859-1"


def write_menu_export(lines: DataFrame, path: str) -> None:
    """Order lines as tab-separated files with a header; NULL as an empty field."""
    write_csv(escape_text(lines.select(*[f.split()[0] for f in SCHEMAS["menu_orders"].split(", ")])), path, sep="\t")


def read_menu_export(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from tab-separated files, typed as the order table; spaces inside
    fields (such as the trailing space of ``$8.75 ``) are kept."""
    return unescape_text(read_csv_typed(spark, path, SCHEMAS["menu_orders"], sep="\t"))


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Rating events as headered CSV with the column names ``userId,movieId,rating,timestamp``."""
    back = {v: k for k, v in RATINGS_CSV_RENAMES.items()}
    write_csv(ratings.select(*[F.col(c).alias(back[c]) for c in ["user_id", "movie_id", "rating", "ts"]]), path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating events from headered CSV files (every file's header line skipped).

    Fields that do not parse to the declared type read as NULL, so the row count
    always equals the number of data lines.
    """
    raw = read_csv_typed(spark, path, RATINGS_CSV_SCHEMA)
    return raw.select(*[F.col(src).alias(dst) for src, dst in RATINGS_CSV_RENAMES.items()])


def write_invoice_latin1(lines: DataFrame, path: str) -> None:
    """Invoice lines as headered CSV encoded in ISO-8859-1, times as ``yyyy-MM-dd HH:mm:ss``."""
    write_csv(escape_text(lines), path, encoding=LATIN1)


def read_invoice_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines from ISO-8859-1 CSV files, typed as the invoice table; accented
    letters decode to the same characters they had before the export."""
    return unescape_text(read_csv_typed(spark, path, SCHEMAS["invoice_lines"], encoding=LATIN1))
