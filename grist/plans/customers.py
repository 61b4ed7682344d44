"""What customers have in common: products bought together, value scores, similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.case import convert_case
from grist.operators.companions import top_companions
from grist.operators.joins import broadcast_if_bounded
from grist.operators.ordering import with_positions
from grist.operators.records import keep_rows
from grist.operators.similar import similar_pairs
from grist.plans import sales, shop
from grist.session import cut_lineage
from grist.sources.tables import read_table

COMPANIONS = 10
SCORES = 5
NAME_DISTANCE = 2


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.classify(read_table(spark, data_dir, shop.SHOP_TABLE).select("line_id", "line"))


def also_bought(orders: DataFrame, top: int = COMPANIONS) -> DataFrame:
    """For each product, the others that most of its customers also bought."""
    found = top_companions(orders.select(F.col("cid").alias("group"), F.col("product").alias("item")), top)
    return found.select(F.col("item").alias("product"), "rank", F.col("other").alias("other_product"), F.col("groups").alias("customers"))


def value_scores(priced: DataFrame, scores: int = SCORES) -> DataFrame:
    """Last order day, number of orders and revenue of every customer, each with a score from 1 to ``scores``.

    A score is the customer's place among all, so equal values score alike.
    """
    customers = keep_rows(priced, F.col("reason").isNull()).groupBy("cid").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )
    customers = cut_lineage(customers)
    n = customers.count()
    for value, score in (("last_day", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        # Equal values are few where many customers have them, so their places are joined by value.
        places = with_positions(customers.select(value), [value], max_groups=1).groupBy(value).agg(F.min("position").alias("place"))
        found = (1 + F.floor(scores * (F.col("place") - 1) / F.lit(n))).cast("int").alias(score)
        customers = customers.join(broadcast_if_bounded(places), value).select(*customers.columns, found)
    return customers


def similar_names(customers: DataFrame, distance: int = NAME_DISTANCE) -> DataFrame:
    """Names that are equal or nearly so under different customer ids; case doesn't matter.

    Expects one row for each cid. A name that several cids have is a row with
    itself, at distance 0.
    """
    names = customers.select(convert_case("name").alias("name")).where("name <> ''")
    names = cut_lineage(names.groupBy("name").agg(F.count(F.lit(1)).alias("customers")))
    others = names.select(F.col("name").alias("other_name"), F.col("customers").alias("other_customers"))
    pairs = similar_pairs(names, "name", distance).withColumnsRenamed({"a": "name", "b": "other_name"})
    near = pairs.join(names, "name").join(others, "other_name")
    equal = names.where("customers > 1").select("*", F.col("name").alias("other_name"), F.lit(0).alias("distance"), F.col("customers").alias("other_customers"))
    return near.unionByName(equal).select("name", "other_name", "distance", "customers", "other_customers")


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products that most customers of each product also bought."""
    return also_bought(shop.orders_of(_classified(spark, data_dir)))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they ordered."""
    return value_scores(sales.priced_orders(shop.orders_of(_classified(spark, data_dir))))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who may be registered twice: names within two edits, or equal, under different ids."""
    return similar_names(shop.latest_customers(shop.customers_of(_classified(spark, data_dir))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``shop_records`` view.

ALSO_BOUGHT_PRODUCTS_SQL = shop.CLASSIFIED_SQL + f"""
, bought AS (SELECT DISTINCT cid, product FROM ord),
pairs AS (
  SELECT a.product, b.product AS other_product, count(*) AS customers
  FROM bought a JOIN bought b ON a.cid = b.cid AND a.product <> b.product GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY customers DESC, other_product) AS rank FROM pairs
)
SELECT product, CAST(rank AS INTEGER) AS rank, other_product, customers FROM ranked WHERE rank <= {COMPANIONS}
"""

CUSTOMER_VALUE_SCORES_SQL = shop.CLASSIFIED_SQL + sales.READABLE_ORDERS_SQL + f"""
, valued AS (
  SELECT cid, max(day) AS last_day, count(*) AS orders, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM d WHERE day IS NOT NULL GROUP BY cid
)
SELECT *, CAST(1 + {SCORES} * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + {SCORES} * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + {SCORES} * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM valued
"""
