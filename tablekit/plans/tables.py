"""Declared schemas and loaders for the tables the reports read.

Every scan uses a declared schema (no inference pass), so only the columns a report
selects are read from Parquet and its filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "tags": "user_id bigint, movie_id bigint, tag string, ts bigint",
    "raters": "user_id bigint, email string",
    "employees": "emp_id bigint, name string, age int, department string",
    "staff_projects": "emp_id bigint, projects int",
    "text_lines": "line_id bigint, value string",
    "people": ("person_id bigint, first_name string, last_name string, email string, "
               "phone string, sex string, age int, city string, favorite_tech string"),
    "invoice_lines": ("invoice_no string, stock_code string, description string, quantity int, "
                      "invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string"),
    "menu_orders": ("order_id bigint, quantity int, item_name string, "
                    "choice_description string, item_price string"),
    "export_text": "line_id bigint, file_id bigint, value string",
    "wind_text": "line_id bigint, file_id bigint, value string",
    "wind_daily": ("network_id bigint, yr int, mo int, dy int, aln double, brk double, cdr double, "
                   "dun double, elm double, fen double, glr double, hsk double, ivr double, "
                   "jkl double, kes double, lom double"),
}

# The twelve wind stations, in column order.
STATIONS = ["aln", "brk", "cdr", "dun", "elm", "fen", "glr", "hsk", "ivr", "jkl", "kes", "lom"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
