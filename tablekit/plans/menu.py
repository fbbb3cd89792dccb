"""Restaurant order-line reports: revenue from price text, top items, distinct items.

Prices arrive as text such as ``'$8.75 '``; they are parsed once into exact
decimals (``currency_to_decimal``), so money sums are exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import currency_to_decimal
from tablekit.operators.ordering import top_rows
from tablekit.plans.tables import read_table


def load_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu_orders")


def with_prices(lines: DataFrame) -> DataFrame:
    """Add ``price`` (the line's price as a decimal) and ``line_revenue`` (quantity times price)."""
    return (lines.withColumn("price", currency_to_decimal("item_price"))
            .withColumn("line_revenue", F.col("quantity").cast("decimal(10,0)") * F.col("price")))


def menu_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue (exact decimal), items sold, distinct orders and unreadable prices."""
    lines = with_prices(load_menu(spark, data_dir))
    return lines.agg(
        F.sum("line_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(F.col("price").isNull()).alias("bad_prices"))


def menu_order_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over orders of each order's total line revenue (unreadable lines skipped)."""
    per_order = (with_prices(load_menu(spark, data_dir)).groupBy("order_id")
                 .agg(F.coalesce(F.sum("line_revenue"), F.lit(0)).alias("_total")))
    return per_order.agg(F.count(F.lit(1)).alias("orders"), F.avg(F.col("_total").cast("double")).alias("mean_revenue"))


def menu_most_ordered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items with the largest total quantity and the most ordered choice description."""
    lines = load_menu(spark, data_dir)
    items = lines.groupBy(F.col("item_name").alias("value")).agg(F.sum("quantity").cast("long").alias("quantity"))
    choices = (lines.where(F.col("choice_description").isNotNull())
               .groupBy(F.col("choice_description").alias("value"))
               .agg(F.sum("quantity").cast("long").alias("quantity")))
    top_items = top_rows(items, [F.col("quantity").desc(), "value"], 5).withColumn("kind", F.lit("item"))
    top_choice = top_rows(choices, [F.col("quantity").desc(), "value"], 1).withColumn("kind", F.lit("choice"))
    cols = ["kind", "place", "value", "quantity"]
    return top_items.select(*cols).unionByName(top_choice.select(*cols))


def menu_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per distinct item name, with the number of distinct items on every row."""
    per_item = load_menu(spark, data_dir).groupBy("item_name").agg(F.count(F.lit(1)).alias("lines"))
    return per_item.withColumn("n_items", per_item.select(F.count(F.lit(1))).scalar())


def menu_items_over_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold on some line at more than ten dollars per unit, with the largest such price."""
    per_unit = with_prices(load_menu(spark, data_dir)).withColumn(
        "_unit", F.col("price") / F.col("quantity").cast("decimal(10,0)"))
    return (per_unit.where(F.col("_unit") > 10).groupBy("item_name")
            .agg(F.round(F.max("_unit"), 2).cast("decimal(10,2)").alias("max_price_per_item")))


def menu_single_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per (item, choice) bought singly: the first order's line, smallest price text first."""
    singles = load_menu(spark, data_dir).where(F.col("quantity") == 1)
    first = F.min(F.struct(F.col("order_id"), F.col("item_price").isNull(), F.col("item_price"))).alias("_first")
    return (singles.groupBy("item_name", "choice_description").agg(first)
            .select("item_name", "choice_description", F.col("_first.order_id").alias("order_id"),
                    F.col("_first.item_price").alias("item_price")))


def menu_order_value_histogram(spark: SparkSession, data_dir: str, width: int = 10, bins: int = 59) -> DataFrame:
    """Orders per band of order value; the last band includes its upper edge, empty bands count 0."""
    total = F.coalesce(F.sum("line_revenue"), F.lit(0))
    per_order = with_prices(load_menu(spark, data_dir)).groupBy("order_id").agg(total.alias("_total"))
    band = F.least(F.floor(F.col("_total") / width), F.lit(bins - 1)).cast("long")
    counts = (per_order.where(F.col("_total").between(0, width * bins))
              .groupBy(band.alias("id")).agg(F.count(F.lit(1)).alias("orders")))
    return spark.range(bins).join(counts, "id", "left").select(
        F.col("id").cast("int").alias("bin"), (F.col("id") * width).cast("int").alias("lo"),
        ((F.col("id") + 1) * width).cast("int").alias("hi"), F.coalesce("orders", F.lit(0).cast("long")).alias("orders"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PRICED = r"""
p AS (SELECT *, TRY_CAST(regexp_replace(item_price, '[$\s]', '', 'g') AS DECIMAL(18, 2)) AS price FROM menu_orders)"""

MENU_REVENUE_TOTAL_SQL = f"""
WITH {_PRICED}
SELECT CAST(SUM(quantity * price) AS DECIMAL(20, 2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS items,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) FILTER (WHERE price IS NULL) AS bad_prices
FROM p
"""

MENU_ORDER_MEAN_REVENUE_SQL = f"""
WITH {_PRICED},
o AS (SELECT order_id, COALESCE(SUM(quantity * price), 0) AS t FROM p GROUP BY order_id)
SELECT COUNT(*) AS orders, CAST(AVG(t) AS DOUBLE) AS mean_revenue FROM o
"""

MENU_MOST_ORDERED_ITEMS_SQL = """
WITH i AS (SELECT item_name AS value, CAST(SUM(quantity) AS BIGINT) AS quantity FROM menu_orders GROUP BY 1),
c AS (SELECT choice_description AS value, CAST(SUM(quantity) AS BIGINT) AS quantity FROM menu_orders
      WHERE choice_description IS NOT NULL GROUP BY 1),
r AS (SELECT 'item' AS kind, CAST(row_number() OVER (ORDER BY quantity DESC, value) AS INTEGER) AS place, value, quantity FROM i
      UNION ALL
      SELECT 'choice', CAST(row_number() OVER (ORDER BY quantity DESC, value) AS INTEGER), value, quantity FROM c)
SELECT * FROM r WHERE (kind = 'item' AND place <= 5) OR (kind = 'choice' AND place = 1)
"""

MENU_DISTINCT_ITEMS_SQL = """
SELECT item_name, COUNT(*) AS lines, (SELECT COUNT(DISTINCT item_name) FROM menu_orders) AS n_items
FROM menu_orders GROUP BY item_name
"""

MENU_ITEMS_OVER_10_SQL = f"""
WITH {_PRICED}
SELECT item_name, CAST(round(MAX(price / quantity), 2) AS DECIMAL(10, 2)) AS max_price_per_item
FROM p WHERE price / quantity > 10 GROUP BY item_name
"""

MENU_SINGLE_ITEM_PRICES_SQL = """
SELECT item_name, choice_description, order_id, item_price FROM (
  SELECT *, row_number() OVER (PARTITION BY item_name, choice_description
                               ORDER BY order_id, item_price NULLS LAST) AS rn
  FROM menu_orders WHERE quantity = 1) WHERE rn = 1
"""

MENU_ORDER_VALUE_HISTOGRAM_SQL = f"""
WITH {_PRICED},
o AS (SELECT order_id, COALESCE(SUM(quantity * price), 0) AS t FROM p GROUP BY order_id)
SELECT CAST(b AS INTEGER) AS bin, CAST(10 * b AS INTEGER) AS lo, CAST(10 * b + 10 AS INTEGER) AS hi,
       (SELECT COUNT(*) FROM o WHERE t >= 10 * b AND (t < 10 * b + 10 OR (b = 58 AND t = 590))) AS orders
FROM range(59) r(b)
"""
