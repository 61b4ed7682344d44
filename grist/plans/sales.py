"""Sales reports over the order records of the shop export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators.records import first_failure, keep_rows
from grist.plans import shop
from grist.sources.tables import read_table

BAD_PRICE = "BAD_PRICE"
BAD_DATE = "BAD_DATE"

_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_PRICE = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NAMED_DAY = rf"\A[0-9]{{2}}-({'|'.join(_MONTHS)})-[0-9]{{4}}\z"


def priced_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``amount``, ``day`` and ``reason``, which names the field that can't be read.

    A price is up to 12 digits with at most two decimals; a date is a real day
    written ``yyyy-MM-dd`` or ``dd-MMM-yyyy``. Nothing is trimmed.
    """
    date = F.col("order_date")
    number = F.lpad(((F.instr(F.lit("".join(_MONTHS)), F.substring(date, 4, 3)) + 2) / 3).cast("int").cast("string"), 2, "0")
    named = F.concat_ws("-", F.substring(date, 8, 4), number, F.substring(date, 1, 2))
    iso = F.when(date.rlike(_ISO_DAY), date).when(date.rlike(_NAMED_DAY), named)
    amount = F.when(F.col("price").rlike(_PRICE), F.col("price").try_cast("decimal(18,2)"))
    read = orders.withColumn("amount", amount).withColumn("day", iso.try_cast("date"))
    rules = [(BAD_PRICE, F.col("amount").isNull()), (BAD_DATE, F.col("day").isNull())]
    return read.withColumn("reason", first_failure(rules))


def sales_by_day(priced: DataFrame) -> DataFrame:
    """Orders and exact revenue per product and day, over orders that can be read."""
    good = keep_rows(priced, F.col("reason").isNull())
    return good.groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )


def set_aside(priced: DataFrame) -> DataFrame:
    """Orders without a readable price or date: ``line_id, reason``."""
    return keep_rows(priced, F.col("reason").isNotNull()).select("line_id", "reason")


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and day: ``product, day, orders, revenue``."""
    records = read_table(spark, data_dir, shop.SHOP_TABLE).select("line_id", "line")
    return sales_by_day(priced_orders(shop.orders_of(shop.classify(records))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``shop_records`` view.

READABLE_ORDERS_SQL = """
, d AS (
  SELECT cid, product, price,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE)
              WHEN regexp_full_match(order_date, '[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END AS day
  FROM ord WHERE regexp_full_match(price, '[0-9]{1,12}([.][0-9]{1,2})?')
)
"""

DAILY_PRODUCT_SALES_SQL = shop.CLASSIFIED_SQL + READABLE_ORDERS_SQL + """
SELECT product, day, count(*) AS orders, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM d WHERE day IS NOT NULL GROUP BY product, day
"""
