"""Retail order-line reports over ``store_orders``.

Every row counts, exact repeats included.  Money is summed as decimals.  Sorted
reports break every tie on a key column, so a limit always cuts at a
deterministic place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators.relational import sort_by_key, top_k
from carrel.sources.tables import load_table

RETAIL_TOTAL = "decimal(28,4)"


def order_quantities(sales: DataFrame) -> DataFrame:
    """Line count and total quantity per order; rows without a quantity count nowhere."""
    return (sales.where(F.col("quantity").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                      F.sum("quantity").cast("bigint").alias("quantity")))


def order_distinct_products(sales: DataFrame) -> DataFrame:
    """Distinct products and total quantity per order (a repeated product counts once)."""
    return (sales.groupBy("order_id")
                 .agg(F.count_distinct("product_id").cast("bigint").alias("n_products"),
                      F.sum("quantity").cast("bigint").alias("quantity")))


def profit_by_customer(sales: DataFrame) -> DataFrame:
    """Exact profit per customer id; all-null profits give null, negatives stay."""
    return (sales.groupBy("customer_id")
                 .agg(F.sum("profit").cast(RETAIL_TOTAL).alias("profit")))


def sales_by_state_date(sales: DataFrame) -> DataFrame:
    """Exact sales per (state, order date)."""
    return (sales.groupBy("state", "order_date")
                 .agg(F.sum("sales").cast(RETAIL_TOTAL).alias("sales")))


def sales_by_category_date(sales: DataFrame) -> DataFrame:
    """Exact sales per (category, order date)."""
    return (sales.groupBy("category", "order_date")
                 .agg(F.sum("sales").cast(RETAIL_TOTAL).alias("sales")))


def sales_by_customer_name(sales: DataFrame) -> DataFrame:
    """Exact sales per exact customer name; namesakes with different ids merge."""
    return (sales.groupBy("customer_name")
                 .agg(F.sum("sales").cast(RETAIL_TOTAL).alias("sales")))


def distinct_customers(sales: DataFrame) -> DataFrame:
    """One row per customer id with the least of its names in binary order."""
    return sales.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def customer_profits(sales: DataFrame) -> DataFrame:
    """Per customer id: least name and exact profit; all-null customers are left out."""
    return (sales.groupBy("customer_id")
                 .agg(F.min("customer_name").alias("customer_name"),
                      F.sum("profit").cast(RETAIL_TOTAL).alias("profit"))
                 .where(F.col("profit").isNotNull()))


def _profit_order():
    return [F.col("profit").desc(), F.col("customer_id").asc()]


def customers_by_profit(sales: DataFrame) -> DataFrame:
    """Customers ordered by total profit, largest first, then by id."""
    return customer_profits(sales).orderBy(*_profit_order())


def top_k_customers_by_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total profit."""
    return top_k(customer_profits(sales), k, _profit_order())


def top_k_rows_by_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k order lines with the highest profit; ties broken on row, order and product ids."""
    rows = (sales.where(F.col("profit").isNotNull())
                 .select("row_id", "order_id", "customer_id", "product_id", "sales", "profit"))
    order = [F.col("profit").desc(), F.col("row_id").asc(), F.col("order_id").asc(),
             F.col("product_id").asc(), F.col("customer_id").asc(), F.col("sales").asc()]
    return top_k(rows, k, order)


def orders_by_ship_date(sales: DataFrame, descending: bool = False) -> DataFrame:
    """One row per order (earliest order date, earliest ship date) in ship-date
    order; orders without a ship date come last either way."""
    per_order = (sales.groupBy("order_id")
                      .agg(F.min("order_date").alias("order_date"),
                           F.min("ship_date").alias("ship_date")))
    ship = F.col("ship_date").desc_nulls_last() if descending else F.col("ship_date").asc_nulls_last()
    return per_order.orderBy(ship, F.col("order_id").asc())


def order_ids_descending(sales: DataFrame) -> DataFrame:
    """Distinct order ids in reverse binary (byte) order."""
    return sort_by_key(sales.select("order_id").distinct(), ["order_id"], descending=True)


def order_ship_delays(sales: DataFrame) -> DataFrame:
    """Shipping delay per ship mode over orders (one order per order id and
    mode, dated by its earliest order and ship dates): orders, orders not
    shipped, orders shipped before they were placed, and the mean and longest
    delay in days of the shipped ones."""
    orders = (sales.groupBy("order_id", "ship_mode")
                   .agg(F.min("order_date").alias("order_date"), F.min("ship_date").alias("ship_date")))
    delay = F.datediff("ship_date", "order_date")
    return (orders.groupBy("ship_mode")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"),
                       F.count_if(F.col("ship_date").isNull()).cast("bigint").alias("n_unshipped"),
                       F.count_if(delay < 0).cast("bigint").alias("n_shipped_before_order"),
                       F.avg(delay).alias("avg_delay_days"),
                       F.max(delay).cast("int").alias("max_delay_days")))


# --------------------------------------------------------------------------- entry points

def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "store_orders")


def products_bought_together(store_orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders and do so more often than
    chance (``lift`` above 1), most frequent first.

    Products in fewer orders cannot be in a pair and leave before orders are paired up."""
    baskets = store_orders.select("order_id", "product_id").distinct()
    n_orders = store_orders.agg(F.count_distinct("order_id").alias("n_orders"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    often = baskets.join(sold, "product_id")
    a = often.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = often.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b", "n_a", "n_b")
             .agg(F.count("*").alias("n_together")).where(F.col("n_together") >= min_orders))
    lift = F.col("n_together").cast("double") * n_orders.scalar() / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.withColumn("lift", lift).where("lift > 1")
            .select("product_a", "product_b", "n_together", "n_a", "n_b", "lift")
            .orderBy(F.desc("n_together"), "product_a", "product_b"))


def query_products_bought_together(spark, folder):
    return products_bought_together(load_table(spark, folder, "store_orders"))


def query_order_quantities(spark, folder):
    return order_quantities(_sales(spark, folder))


def query_order_distinct_products(spark, folder):
    return order_distinct_products(_sales(spark, folder))


def query_profit_by_customer(spark, folder):
    return profit_by_customer(_sales(spark, folder))


def query_sales_by_state_date(spark, folder):
    return sales_by_state_date(_sales(spark, folder))


def query_sales_by_category_date(spark, folder):
    return sales_by_category_date(_sales(spark, folder))


def query_sales_by_customer_name(spark, folder):
    return sales_by_customer_name(_sales(spark, folder))


def query_distinct_customers(spark, folder):
    return distinct_customers(_sales(spark, folder))


def query_customers_by_profit(spark, folder):
    return customers_by_profit(_sales(spark, folder))


def query_top_k_customers_by_profit(spark, folder, k: int = 10):
    return top_k_customers_by_profit(_sales(spark, folder), k)


def query_top_k_rows_by_profit(spark, folder, k: int = 10):
    return top_k_rows_by_profit(_sales(spark, folder), k)


def query_orders_by_ship_date(spark, folder, descending: bool = False):
    return orders_by_ship_date(_sales(spark, folder), descending)


def query_order_ship_delays(spark, folder):
    return order_ship_delays(_sales(spark, folder))


def query_order_ids_descending(spark, folder):
    return order_ids_descending(_sales(spark, folder))


# --------------------------------------------------------------------------- reference SQL

ORDER_QUANTITIES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM store_orders WHERE quantity IS NOT NULL GROUP BY order_id
"""

ORDER_DISTINCT_PRODUCTS_SQL = """
SELECT order_id, CAST(count(DISTINCT product_id) AS BIGINT) AS n_products,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM store_orders GROUP BY order_id
"""

PROFIT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(profit) AS DECIMAL(28,4)) AS profit FROM store_orders GROUP BY customer_id
"""

SALES_BY_STATE_DATE_SQL = """
SELECT state, order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM store_orders GROUP BY state, order_date
"""

SALES_BY_CATEGORY_DATE_SQL = """
SELECT category, order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM store_orders GROUP BY category, order_date
"""

SALES_BY_CUSTOMER_NAME_SQL = """
SELECT customer_name, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM store_orders GROUP BY customer_name
"""

DISTINCT_CUSTOMERS_SQL = """
SELECT customer_id, min(customer_name) AS customer_name FROM store_orders GROUP BY customer_id
"""

CUSTOMERS_BY_PROFIT_SQL = """
SELECT customer_id, min(customer_name) AS customer_name, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM store_orders GROUP BY customer_id HAVING sum(profit) IS NOT NULL
ORDER BY profit DESC, customer_id
"""

TOP_K_CUSTOMERS_BY_PROFIT_SQL = CUSTOMERS_BY_PROFIT_SQL + "LIMIT 10\n"

TOP_K_ROWS_BY_PROFIT_SQL = """
SELECT row_id, order_id, customer_id, product_id, sales, profit
FROM store_orders WHERE profit IS NOT NULL
ORDER BY profit DESC, row_id, order_id, product_id, customer_id, sales
LIMIT 10
"""

ORDERS_BY_SHIP_DATE_SQL = """
SELECT order_id, min(order_date) AS order_date, min(ship_date) AS ship_date
FROM store_orders GROUP BY order_id
ORDER BY ship_date ASC NULLS LAST, order_id
"""

ORDER_IDS_DESCENDING_SQL = """
SELECT DISTINCT order_id FROM store_orders ORDER BY order_id DESC
"""

ORDER_SHIP_DELAYS_SQL = """
WITH o AS (
  SELECT order_id, ship_mode, min(order_date) AS order_date, min(ship_date) AS ship_date
  FROM store_orders GROUP BY 1, 2)
SELECT ship_mode, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS n_unshipped,
       CAST(count(*) FILTER (WHERE ship_date < order_date) AS BIGINT) AS n_shipped_before_order,
       avg(date_diff('day', order_date, ship_date)) AS avg_delay_days,
       CAST(max(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_delay_days
FROM o GROUP BY ship_mode
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM store_orders),
     sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_together
               FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
               GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, n_together, a.n AS n_a, b.n AS n_b,
       CAST(n_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM store_orders) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
WHERE n_together * (SELECT count(DISTINCT order_id) FROM store_orders) > a.n * b.n
"""
