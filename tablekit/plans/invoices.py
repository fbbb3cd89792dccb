"""Online-retail invoice reports: top lines, markets, calendar resampling, profiles, box plots.

Invoice lines are aggregated before anything is ordered or joined: per country,
per month, per customer or per distinct price.  One country holds most invoices,
so every per-country statistic is built from partial aggregates (and exact
percentiles from distinct-value counts) rather than from a country's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablekit.functions.dates import (business_month_label, last_weekday_of_month, month_span, month_to_day,
                                      parse_date)
from tablekit.operators import chartdata
from tablekit.operators.aggregate import (box_stats, describe_numeric, exact_percentiles, share_of_total,
                                         top_value, weekly_totals)
from tablekit.operators.ordering import row_index, top_rows
from tablekit.operators.reshape import join_with_suffixes, null_counts, numeric_columns, totals_by_level
from tablekit.operators.setops import difference
from tablekit.plans.tables import read_table, table_path
from tablekit.session import ensure_checkpoint_dir
from tablekit.sources.files import unescape_text


def load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _revenue() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


def top_invoice_lines_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` lines with the largest revenue; place 3 is the third-largest line."""
    lines = load_invoices(spark, data_dir).select(
        "invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price", _revenue().alias("revenue"))
    top = top_rows(lines, [F.col("revenue").desc(), "invoice_no", "stock_code", "invoice_ts"], k)
    return top.select("place", "invoice_no", "stock_code", "quantity", "unit_price", "revenue")


def country_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("country").agg(F.sum("quantity").cast("long").alias("quantity"))


def invoice_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries at places 2 to 11 by total quantity (the leading home market skipped)."""
    totals = country_totals(load_invoices(spark, data_dir))
    return top_rows(totals, [F.col("quantity").desc(), "country"], 10, offset=1, first_place=2) \
        .select("place", "country", "quantity")


def invoice_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and price per unit per customer in the markets ranked 2 to 4.

    The three markets are a bounded list, so they are broadcast for the semi join.
    """
    sold = load_invoices(spark, data_dir).where(F.col("quantity") > 0)
    markets = top_rows(country_totals(sold), [F.col("quantity").desc(), "country"], 3, offset=1).select("country")
    lines = sold.join(F.broadcast(markets), "country", "left_semi").where(F.col("customer_id").isNotNull())
    return (lines.groupBy("customer_id", "country")
            .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum(_revenue()).alias("revenue"))
            .withColumn("avg_price", F.col("revenue") / F.col("quantity")))


def revenue_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per right-closed one-unit price band (0, 1], ..., (48, 49]."""
    sold = load_invoices(spark, data_dir).where(F.col("quantity") > 0)
    bands = chartdata.right_closed_band_sums(sold, "unit_price", _revenue(), 49)
    return bands.withColumnRenamed("total", "revenue")


def invoice_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per country and their percentage share, also as text such as '12.50%'."""
    invoices = load_invoices(spark, data_dir).select("country", "invoice_no").distinct()
    per_country = invoices.groupBy("country").agg(F.count(F.lit(1)).alias("invoices"))
    shares = share_of_total(per_country, "invoices", "share")
    text = F.concat(F.round("share", 2).cast("decimal(10,2)").cast("string"), F.lit("%"))
    return shares.select("country", "invoices", "share", text.alias("share_text"))


def country_cancellation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, cancelled lines (invoice number starting with 'C') and their percentage per country."""
    return (load_invoices(spark, data_dir).groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("invoice_no").startswith("C")).alias("cancelled"))
            .withColumn("pct_cancelled", 100.0 * F.col("cancelled") / F.col("lines")))


# ---------------------------------------------------------------- calendar

def invoice_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month, ISO week, day of year and weekday (1 = Sunday) of each invoice's first line."""
    first = load_invoices(spark, data_dir).groupBy("invoice_no").agg(F.min("invoice_ts").alias("_ts"))
    d = F.to_date("_ts")
    return first.select("invoice_no", d.alias("invoice_date"), F.dayofmonth(d).alias("day_of_month"),
                        F.weekofyear(d).alias("iso_week"), F.dayofyear(d).alias("day_of_year"),
                        F.dayofweek(d).alias("weekday"))


def invoice_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last invoice date, whole days between them and calendar months spanned."""
    span = load_invoices(spark, data_dir).agg(F.to_date(F.min("invoice_ts")).alias("first_date"),
                                             F.to_date(F.max("invoice_ts")).alias("last_date"))
    return span.select("first_date", "last_date",
                       F.datediff("last_date", "first_date").alias("days"),
                       month_span("first_date", "last_date").cast("int").alias("months"))


def _month_spine(spark: SparkSession, first, last) -> DataFrame:
    """One row per month start from the month of ``first`` to that of ``last``."""
    return spark.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def invoice_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month (labelled by its last day, empty months 0) and per year
    (labelled January 1).  Lines are summed per month once; the span comes from that
    small table."""
    ensure_checkpoint_dir(spark)
    lines = load_invoices(spark, data_dir)
    monthly = (lines.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month"))
               .agg(F.sum(_revenue()).alias("revenue")).checkpoint(eager=True))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "kind string, label date, revenue double")
    months = (_month_spine(spark, span["lo"], span["hi"])
              .join(F.broadcast(monthly), "month", "left")
              .select("month", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    by_month = months.select(F.lit("month").alias("kind"), F.last_day("month").alias("label"), "revenue")
    by_year = (months.groupBy(F.trunc("month", "year").alias("label"))
               .agg(F.sum("revenue").alias("revenue"))
               .select(F.lit("year").alias("kind"), "label", "revenue"))
    return by_month.unionByName(by_year)


def invoice_business_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per business month, labelled by the month's last weekday.

    Weekend days after a month's last weekday belong to the next month's label.
    Labels run from the first to the last occupied one; empty labels have 0 lines.
    """
    ensure_checkpoint_dir(spark)
    lines = load_invoices(spark, data_dir)
    per_label = (lines.groupBy(business_month_label(F.to_date("invoice_ts")).alias("label"))
                 .agg(F.sum("unit_price").alias("_sum"), F.count(F.lit(1)).alias("lines")).checkpoint(eager=True))
    span = per_label.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "label date, mean_unit_price double, lines bigint")
    labels = _month_spine(spark, span["lo"], span["hi"]).select(last_weekday_of_month("month").alias("label"))
    return (labels.join(F.broadcast(per_label), "label", "left")
            .select("label", (F.col("_sum") / F.col("lines")).alias("mean_unit_price"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


# Calendar quarters of the trading year, as (year, quarter) pivot values.
TRADING_QUARTERS = [(2010, 4), (2011, 1), (2011, 2), (2011, 3), (2011, 4)]


def invoice_quantity_pivot_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per country with one column per trading-year quarter (NULL where none).

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    lines = load_invoices(spark, data_dir)
    key = F.year("invoice_ts") * 10 + F.quarter("invoice_ts")
    values = [y * 10 + q for y, q in TRADING_QUARTERS]
    pivoted = (lines.where(key.isin(values)).withColumn("_q", key)
               .groupBy("country").pivot("_q", values).agg(F.sum("quantity").cast("long")))
    return pivoted.select("country", *[F.col(str(y * 10 + q)).alias(f"q{y}_{q}") for y, q in TRADING_QUARTERS])


# ---------------------------------------------------------------- profiles

def invoice_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of quantity and unit price, as doubles."""
    lines = load_invoices(spark, data_dir)
    long = lines.select(F.explode(F.array(
        F.struct(F.lit("quantity").alias("column"), F.col("quantity").cast("double").alias("value")),
        F.struct(F.lit("unit_price").alias("column"), F.col("unit_price").cast("double").alias("value")))).alias("_c")
    ).select("_c.column", "_c.value")
    return describe_numeric(long, ["column"], "value").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


CATEGORICAL_COLUMNS = ["invoice_no", "stock_code", "description", "country"]


def invoice_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text column: non-NULL count, distinct count, most frequent value and its count."""
    lines = load_invoices(spark, data_dir)
    long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_COLUMNS])).alias("_c")
    ).select("_c.column", "_c.value")
    return top_value(long, ["column"], "value").select("column", "count", "distinct", "top", "freq")


def detect_continuous(df: DataFrame, threshold: int = 20, rsd: float = 0.01) -> DataFrame:
    """Numeric columns whose approximate distinct count exceeds ``threshold``.

    One pass computes a HyperLogLog++ sketch per numeric column; text and time
    columns are never considered.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    spark = df.sparkSession
    if not numeric:
        return spark.createDataFrame([], "column string, approx_distinct bigint")
    counts = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in numeric])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("approx_distinct")) for c in numeric])).alias("_c")
    ).select("_c.column", "_c.approx_distinct")
    return long.where(F.col("approx_distinct") > threshold)


def invoice_detect_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric invoice columns with more than 20 distinct values."""
    return detect_continuous(load_invoices(spark, data_dir), 20)


def invoice_price_box_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of unit price per country over lines with positive quantity."""
    sold = load_invoices(spark, data_dir).where(F.col("quantity") > 0).select("country", "unit_price")
    return box_stats(sold, ["country"], "unit_price")


def invoice_rows_at_median_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose invoice count equals the minimum or the interpolated median over customers.

    Invoice counts per customer are written once; the two statistics come from the
    distinct counts of that table (at most sqrt(2N) values) and are applied as literals.
    """
    ensure_checkpoint_dir(spark)
    lines = load_invoices(spark, data_dir).where(F.col("customer_id").isNotNull())
    per_customer = (lines.select("customer_id", "invoice_no").distinct().groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("invoices")).checkpoint(eager=True))
    med = exact_percentiles(per_customer, [], "invoices", {"median": 0.5}).first()
    low = per_customer.agg(F.min("invoices").alias("m")).first()
    if low["m"] is None:
        return spark.createDataFrame([], "statistic string, customer_id bigint, invoices bigint")
    at_min = per_customer.where(F.col("invoices") == int(low["m"])).select(F.lit("min").alias("statistic"), "*")
    at_med = (per_customer.where(F.col("invoices").cast("double") == float(med["median"]))
              .select(F.lit("median").alias("statistic"), "*"))
    return at_min.unionByName(at_med).select("statistic", "customer_id", "invoices")


def invoice_weekly_totals_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per ISO week for cancelled and kept invoice lines, as two stacked series.

    Each line is tagged by whether its invoice is a cancellation (number starting
    with 'C'); weeks are labelled by ISO week-based year and week number, so the
    days around New Year are never mixed into the wrong year's week.
    """
    lines = load_invoices(spark, data_dir).select(
        F.when(F.col("invoice_no").startswith("C"), F.lit("cancelled")).otherwise(F.lit("kept")).alias("flag"),
        F.to_date("invoice_ts").alias("invoice_date"), "quantity")
    return weekly_totals(lines, ["flag"], "invoice_date", "quantity").withColumn("total", F.col("total").cast("long"))


# ---------------------------------------------------------------- missing cells and scatter points

def invoice_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present cells per column of the invoice lines (NaN prices count as missing)."""
    return null_counts(load_invoices(spark, data_dir))


def invoice_price_quantity_points(spark: SparkSession, data_dir: str, per_country: int = 200) -> DataFrame:
    """Up to ``per_country`` sold lines per country as (quantity, unit price) scatter points.

    Lines with a positive quantity and price are chosen by the lowest repeatable
    hashes of the whole line, in two steps so the home market (most of the lines)
    is never ranked in one task.  The cap is the point of the report: a readable
    plot per market.
    """
    lines = load_invoices(spark, data_dir).where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    key = ["invoice_no", "stock_code", "invoice_ts", "customer_id", "description"]
    return chartdata.scatter_points(lines, "quantity", "unit_price", key, per_country, facet=["country"])


# What makes two invoice lines equal whatever invoice and day they belong to.
LINE_CONTENT = ["stock_code", "description", "quantity", "unit_price", "customer_id", "country"]


def invoice_lines_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each month without an equal line in the month after it, repeats kept."""
    lines = load_invoices(spark, data_dir)
    columns = lines.columns
    month = F.trunc(F.col("invoice_ts").cast("date"), "month")
    lines = lines.withColumn("month", month)
    following = lines.withColumn("month", F.add_months("month", -1))
    return difference(lines, following, ["month", *LINE_CONTENT]).select("month", *columns)


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invoices, units, revenue and mean unit price of every product."""
    return load_invoices(spark, data_dir).groupBy("stock_code").agg(
        F.count("*").alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
        F.sum("quantity").cast("long").alias("units"), F.sum(_revenue()).alias("revenue"),
        F.avg("unit_price").alias("mean_price"))


AUDIT_ORDER = ["invoice_ts", "invoice_no", "stock_code", "quantity", "unit_price", "customer_id", "description", "country"]


def invoice_audit_lines(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """Every ``step``-th invoice line in time order, numbered from the newest."""
    lines = load_invoices(spark, data_dir)
    kept = lines.select(F.count(F.lit(1))).scalar() / step
    placed = row_index(lines, AUDIT_ORDER).withColumn("pos", F.col("pos") + 1).where(F.col("pos") % step == 0)
    return placed.select((F.floor(kept) - F.col("pos") / step + 1).cast("long").alias("place"), "pos", *lines.columns)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in every later month."""
    months = (load_invoices(spark, data_dir).where("quantity > 0 and customer_id is not null")
              .select("customer_id", F.trunc("invoice_ts", "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    size = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("_all"))
    return (months.join(first, "customer_id")
            .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")).join(size, "cohort")
            .select("cohort", "months_since", "customers", (F.col("customers") / F.col("_all")).alias("share")))


def products_bought_together(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Ordered pairs of products that share at least ``percent`` % of invoices, with confidence and lift.

    A pair can only be that common if both products are, so rare products leave before
    pairs are formed; what is left per invoice does not grow with the table.
    """
    baskets = (load_invoices(spark, data_dir).where("quantity > 0")
               .select("invoice_no", "stock_code").distinct())
    n = baskets.select(F.count_distinct("invoice_no")).scalar()
    common = (baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("held"))
              .where(100 * F.col("held") >= percent * n))
    items = baskets.join(common, "stock_code")
    pairs = (items.toDF("product_a", "invoice_no", "held_a").join(items.toDF("product_b", "invoice_no", "held_b"), "invoice_no")
             .where("product_a <> product_b").groupBy("product_a", "product_b", "held_a", "held_b")
             .agg(F.count(F.lit(1)).alias("baskets")).where(100 * F.col("baskets") >= percent * n))
    confidence = F.col("baskets") / F.col("held_a")
    return pairs.select("product_a", "product_b", "baskets", (F.col("baskets") / n).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col("held_b") / n)).alias("lift"))


def invoice_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of every numeric measure per country and month, per country, and overall.

    Measures come from the table's own schema, so a numeric column added later is included;
    columns named as ids are not measures.
    """
    lines = spark.read.parquet(table_path(data_dir, "invoice_lines"))
    measures = [c for c in numeric_columns(lines) if not c.endswith("_id")]
    return totals_by_level(lines.withColumn("month", _month("invoice_ts")),
                           {"month": ["country", "month"], "country": ["country"], "all": []}, measures)


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c).cast("date"), "month")


def invoice_months_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per customer, country and product in each month, beside the month before.

    Lines are summed first, so the join holds one row per key and month; missing customers match.
    """
    keys = ["month", "customer_id", "country", "stock_code"]
    totals = (load_invoices(spark, data_dir).withColumn("month", _month("invoice_ts")).groupBy(*keys)
              .agg(F.sum("quantity").alias("quantity"), F.sum(_revenue()).alias("revenue")))
    span = load_invoices(spark, data_dir).agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
    first, last = span.select(_month("first"), _month("last")).first()
    before = totals.withColumn("month", F.add_months("month", 1)).where(F.col("month") <= F.lit(last))
    return join_with_suffixes(before, totals.where(F.col("month") > F.lit(first)), keys, "full", null_safe=True).select(
        *keys, "quantity_x", "revenue_x", "quantity_y", "revenue_y")


PAYMENT_DAY = 4


def payment_dates(statement: DataFrame) -> DataFrame:
    """Invoice and payment date from the lines of a text statement (column ``value``).

    A line holds the invoice number, its date such as ``01 Jan 2010`` and the month to pay in such
    as ``Jan 2010``, set apart by tabs; payment is due on the 4th of that month.  Month names are
    English whatever the machine's language.  Text that is no date gives NULL.
    """
    def field(i: int) -> F.Column:
        return F.regexp_extract("value", r"^(.*)\t([^\t]*)\t([^\t]*)$", i)

    return unescape_text(statement.select(
        F.nullif(field(1), F.lit("")).alias("invoice_no"), parse_date(field(2)).alias("invoice_date"),
        month_to_day(field(3), PAYMENT_DAY).alias("payment_date")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_INVOICE_LINES_BY_REVENUE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY quantity * unit_price DESC, invoice_no, stock_code, invoice_ts) AS INTEGER)
           AS place, invoice_no, stock_code, quantity, unit_price, quantity * unit_price AS revenue
  FROM invoice_lines) WHERE place <= 10
"""

INVOICE_TOP_COUNTRIES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY SUM(quantity) DESC, country) AS INTEGER) AS place, country,
         CAST(SUM(quantity) AS BIGINT) AS quantity
  FROM invoice_lines GROUP BY country) WHERE place BETWEEN 2 AND 11
"""

INVOICE_CUSTOMER_SUMMARY_SQL = """
WITH sold AS (SELECT * FROM invoice_lines WHERE quantity > 0),
m AS (SELECT country FROM sold GROUP BY country ORDER BY SUM(quantity) DESC, country LIMIT 3 OFFSET 1)
SELECT customer_id, country, CAST(SUM(quantity) AS BIGINT) AS quantity, SUM(quantity * unit_price) AS revenue,
       SUM(quantity * unit_price) / SUM(quantity) AS avg_price
FROM sold WHERE country IN (SELECT country FROM m) AND customer_id IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BY_PRICE_BAND_SQL = """
WITH b AS (SELECT CAST(ceil(unit_price) AS INTEGER) AS band, quantity * unit_price AS r FROM invoice_lines
           WHERE quantity > 0 AND unit_price > 0 AND unit_price <= 49),
spine AS (SELECT CAST(unnest(range(1, 50)) AS INTEGER) AS band)
SELECT spine.band, CAST(spine.band - 1 AS DOUBLE) AS lo, CAST(spine.band AS DOUBLE) AS hi,
       COALESCE(SUM(b.r), 0.0) AS revenue
FROM spine LEFT JOIN b USING (band) GROUP BY spine.band
"""

INVOICE_COUNTRY_SHARES_SQL = """
WITH c AS (SELECT country, COUNT(DISTINCT invoice_no) AS invoices FROM invoice_lines GROUP BY country),
s AS (SELECT country, invoices, 100.0 * invoices / (SELECT SUM(invoices) FROM c) AS share FROM c)
SELECT country, invoices, share, CAST(CAST(round(share, 2) AS DECIMAL(10, 2)) AS VARCHAR) || '%' AS share_text FROM s
"""

COUNTRY_CANCELLATION_SHARE_SQL = """
SELECT country, COUNT(*) AS lines, COUNT(*) FILTER (WHERE invoice_no LIKE 'C%') AS cancelled,
       100.0 * COUNT(*) FILTER (WHERE invoice_no LIKE 'C%') / COUNT(*) AS pct_cancelled
FROM invoice_lines GROUP BY country
"""

INVOICE_CALENDAR_PARTS_SQL = """
WITH f AS (SELECT invoice_no, CAST(MIN(invoice_ts) AS DATE) AS d FROM invoice_lines GROUP BY invoice_no)
SELECT invoice_no, d AS invoice_date, CAST(day(d) AS INTEGER) AS day_of_month, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday
FROM f
"""

INVOICE_DATE_SPAN_SQL = """
WITH s AS (SELECT CAST(MIN(invoice_ts) AS DATE) AS first_date, CAST(MAX(invoice_ts) AS DATE) AS last_date FROM invoice_lines)
SELECT first_date, last_date, CAST(last_date - first_date AS INTEGER) AS days,
       CAST((year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date) + 1 AS INTEGER) AS months
FROM s
"""

INVOICE_MONTHLY_REVENUE_SQL = """
WITH m AS (SELECT date_trunc('month', invoice_ts) AS month, SUM(quantity * unit_price) AS revenue
           FROM invoice_lines GROUP BY 1),
spine AS (SELECT unnest(generate_series((SELECT MIN(month) FROM m), (SELECT MAX(month) FROM m), INTERVAL 1 MONTH)) AS month),
filled AS (SELECT CAST(spine.month AS DATE) AS month, COALESCE(m.revenue, 0.0) AS revenue
           FROM spine LEFT JOIN m ON m.month = spine.month)
SELECT 'month' AS kind, last_day(month) AS label, revenue FROM filled
UNION ALL
SELECT 'year', CAST(date_trunc('year', month) AS DATE), SUM(revenue) FROM filled GROUP BY 2
"""

INVOICE_BUSINESS_MONTH_MEAN_SQL = """
WITH d AS (SELECT CAST(invoice_ts AS DATE) AS d, unit_price FROM invoice_lines),
lw AS (SELECT d, unit_price, last_day(d) AS e FROM d),
l1 AS (SELECT d, unit_price,
              CASE dayofweek(e) WHEN 6 THEN e - 1 WHEN 0 THEN e - 2 ELSE e END AS this_label,
              last_day(CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE)) AS ne FROM lw),
l2 AS (SELECT unit_price,
              CASE WHEN d <= this_label THEN this_label
                   ELSE CASE dayofweek(ne) WHEN 6 THEN ne - 1 WHEN 0 THEN ne - 2 ELSE ne END END AS label FROM l1),
agg AS (SELECT label, SUM(unit_price) AS s, COUNT(*) AS n FROM l2 GROUP BY label),
months AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', (SELECT MIN(label) FROM agg)) AS TIMESTAMP),
                                              CAST(date_trunc('month', (SELECT MAX(label) FROM agg)) AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS DATE) AS m),
labels AS (SELECT CASE dayofweek(last_day(m)) WHEN 6 THEN last_day(m) - 1 WHEN 0 THEN last_day(m) - 2
                       ELSE last_day(m) END AS label FROM months)
SELECT labels.label, agg.s / agg.n AS mean_unit_price, COALESCE(agg.n, 0) AS lines
FROM labels LEFT JOIN agg USING (label)
"""

INVOICE_QUANTITY_PIVOT_QUARTER_SQL = """
SELECT country,
  CAST(SUM(quantity) FILTER (WHERE year(invoice_ts) = 2010 AND quarter(invoice_ts) = 4) AS BIGINT) AS q2010_4,
  CAST(SUM(quantity) FILTER (WHERE year(invoice_ts) = 2011 AND quarter(invoice_ts) = 1) AS BIGINT) AS q2011_1,
  CAST(SUM(quantity) FILTER (WHERE year(invoice_ts) = 2011 AND quarter(invoice_ts) = 2) AS BIGINT) AS q2011_2,
  CAST(SUM(quantity) FILTER (WHERE year(invoice_ts) = 2011 AND quarter(invoice_ts) = 3) AS BIGINT) AS q2011_3,
  CAST(SUM(quantity) FILTER (WHERE year(invoice_ts) = 2011 AND quarter(invoice_ts) = 4) AS BIGINT) AS q2011_4
FROM invoice_lines
WHERE (year(invoice_ts) = 2010 AND quarter(invoice_ts) = 4) OR year(invoice_ts) = 2011
GROUP BY country
"""

INVOICE_DESCRIBE_NUMERIC_SQL = """
WITH l AS (SELECT 'quantity' AS "column", CAST(quantity AS DOUBLE) AS v FROM invoice_lines
           UNION ALL SELECT 'unit_price', unit_price FROM invoice_lines)
SELECT "column", COUNT(v) AS count, AVG(v) AS mean, stddev_samp(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, MAX(v) AS max
FROM l GROUP BY 1
"""

INVOICE_DESCRIBE_CATEGORICAL_SQL = """
WITH l AS (SELECT 'invoice_no' AS "column", invoice_no AS v FROM invoice_lines
           UNION ALL SELECT 'stock_code', stock_code FROM invoice_lines
           UNION ALL SELECT 'description', description FROM invoice_lines
           UNION ALL SELECT 'country', country FROM invoice_lines),
c AS (SELECT "column", v, COUNT(*) AS n FROM l WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT "column", CAST(SUM(n) AS BIGINT) AS count, COUNT(*) AS "distinct", arg_min(v, (-n, v)) AS top, MAX(n) AS freq
FROM c GROUP BY 1
"""

INVOICE_PRICE_BOX_BY_COUNTRY_SQL = """
WITH s AS (SELECT country, unit_price AS v FROM invoice_lines WHERE quantity > 0),
q AS (SELECT country, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM s GROUP BY country),
w AS (SELECT q.country, MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM s JOIN q USING (country) GROUP BY q.country)
SELECT q.country, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       (SELECT COUNT(*) FROM s WHERE s.country = q.country AND (s.v < w.whisker_lo OR s.v > w.whisker_hi)) AS outliers
FROM q JOIN w USING (country)
"""

INVOICE_ROWS_AT_MEDIAN_QUANTITY_SQL = """
WITH c AS (SELECT customer_id, COUNT(DISTINCT invoice_no) AS invoices FROM invoice_lines
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT 'min' AS statistic, customer_id, invoices FROM c WHERE invoices = (SELECT MIN(invoices) FROM c)
UNION ALL
SELECT 'median', customer_id, invoices FROM c WHERE invoices = (SELECT median(invoices) FROM c)
"""

INVOICE_MISSING_CELLS_SQL = """
SELECT position, "column", missing, n - missing AS present,
       CASE WHEN n = 0 THEN NULL ELSE missing * 100.0 / n END AS missing_percent, missing > 0 AS any_missing
FROM (
  SELECT 0 AS position, 'invoice_no' AS "column", COUNT(*) FILTER (WHERE invoice_no IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 1 AS position, 'stock_code' AS "column", COUNT(*) FILTER (WHERE stock_code IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 2 AS position, 'description' AS "column", COUNT(*) FILTER (WHERE description IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 3 AS position, 'quantity' AS "column", COUNT(*) FILTER (WHERE quantity IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 4 AS position, 'invoice_ts' AS "column", COUNT(*) FILTER (WHERE invoice_ts IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 5 AS position, 'unit_price' AS "column", COUNT(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 6 AS position, 'customer_id' AS "column", COUNT(*) FILTER (WHERE customer_id IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
  UNION ALL
  SELECT 7 AS position, 'country' AS "column", COUNT(*) FILTER (WHERE country IS NULL) AS missing, COUNT(*) AS n FROM invoice_lines
)
"""

INVOICE_WEEKLY_TOTALS_BY_FLAG_SQL = """
SELECT CASE WHEN invoice_no LIKE 'C%' THEN 'cancelled' ELSE 'kept' END AS flag,
       CAST(isoyear(CAST(invoice_ts AS DATE)) AS INTEGER) AS week_year,
       CAST(weekofyear(CAST(invoice_ts AS DATE)) AS INTEGER) AS week,
       CAST(SUM(quantity) AS BIGINT) AS total
FROM invoice_lines GROUP BY 1, 2, 3
"""

INVOICE_LINES_DIFFERENCE_SQL = """
SELECT CAST(date_trunc('month', a.invoice_ts) AS DATE) AS month, a.*
FROM invoice_lines a
WHERE NOT EXISTS (
  SELECT 1 FROM invoice_lines b
  WHERE date_trunc('month', b.invoice_ts) = date_trunc('month', a.invoice_ts) + INTERVAL 1 MONTH
    AND b.stock_code IS NOT DISTINCT FROM a.stock_code AND b.description IS NOT DISTINCT FROM a.description
    AND b.quantity IS NOT DISTINCT FROM a.quantity AND b.unit_price IS NOT DISTINCT FROM a.unit_price
    AND b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.country IS NOT DISTINCT FROM a.country)
"""

PRODUCT_SALES_TOTALS_SQL = """
SELECT stock_code, count(*) AS lines, count(DISTINCT invoice_no) AS invoices, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue, avg(unit_price) AS mean_price
FROM invoice_lines GROUP BY stock_code
"""

INVOICE_AUDIT_LINES_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in AUDIT_ORDER)}) AS pos
           FROM invoice_lines)
SELECT row_number() OVER (ORDER BY pos DESC) AS place, pos, invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, customer_id, country
FROM p WHERE pos % 5 = 0
"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM invoice_lines
           WHERE quantity > 0 AND customer_id IS NOT NULL),
c AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS cohort FROM m)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, COUNT(*) AS customers,
       COUNT(*) / (SELECT COUNT(DISTINCT customer_id) FROM c d WHERE d.cohort = c.cohort) AS share
FROM c GROUP BY cohort, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0),
n AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM b),
h AS (SELECT stock_code, COUNT(*) AS held FROM b GROUP BY 1),
p AS (SELECT x.stock_code AS product_a, y.stock_code AS product_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / i.held AS confidence,
       baskets / i.held / (j.held / n) AS lift
FROM p, n, h i, h j WHERE i.stock_code = product_a AND j.stock_code = product_b AND 100 * baskets >= n
"""

INVOICE_TOTALS_BY_LEVEL_SQL = """
WITH l AS (SELECT country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, quantity,
                  CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price FROM invoice_lines)
SELECT CASE grouping(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END AS level, country, month,
       COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity_sum, AVG(quantity) AS quantity_mean,
       SUM(unit_price) AS unit_price_sum, AVG(unit_price) AS unit_price_mean
FROM l GROUP BY GROUPING SETS ((country, month), (country), ())
"""

INVOICE_MONTHS_SIDE_BY_SIDE_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, customer_id, country, stock_code,
                  SUM(quantity) AS quantity, SUM(quantity * unit_price) AS revenue
           FROM invoice_lines GROUP BY ALL),
s AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, customer_id, country, stock_code,
             quantity AS qx, revenue AS rx, NULL AS qy, NULL AS ry FROM t
      UNION ALL SELECT month, customer_id, country, stock_code, NULL, NULL, quantity, revenue FROM t)
SELECT month, customer_id, country, stock_code, CAST(MAX(qx) AS BIGINT) AS quantity_x, MAX(rx) AS revenue_x,
       CAST(MAX(qy) AS BIGINT) AS quantity_y, MAX(ry) AS revenue_y
FROM s WHERE month > (SELECT MIN(month) FROM t) AND month <= (SELECT MAX(month) FROM t) GROUP BY 1, 2, 3, 4
"""
