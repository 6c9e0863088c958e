"""Gold layer: dimensions, the order fact and the two marts.

The fact and the inventory mart read the staging models, not the
dimensions.  Joins are plain equi-joins: Catalyst and AQE choose broadcast
when a side is measured small at run time and a shuffle join otherwise;
AQE's skew-join split handles a hot customer (the guest account) on the
order side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import avg_half_up
from orderlake.functions.stock import stock_status
from orderlake.functions.text import is_sales_status
from orderlake.schemas import FACT_COLUMNS

CUSTOMER_DIM_COLUMNS = ("customer_id", "first_name", "last_name", "email", "state", "membership_tier",
                        "customer_created_date")
PRODUCT_DIM_COLUMNS = ("product_id", "product_name", "category", "product_price", "is_active")


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Current cleaned customers without load metadata; repeated ids are kept."""
    return stg_customers.select(*CUSTOMER_DIM_COLUMNS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Cleaned products, inactive ones included, without load metadata."""
    return stg_products.select(*PRODUCT_DIM_COLUMNS)


def fct_orders(stg_orders: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Every staged order with its customer's state and tier and its product's name and category.

    Left joins keep orphans with NULL attributes; a key listed k times in a
    dimension yields k fact rows.  ``total_amount`` is not recomputed.
    """
    customers = stg_customers.select("customer_id", F.col("state").alias("customer_state"), "membership_tier")
    products = stg_products.select("product_id", "product_name", "category")
    return (stg_orders
            .join(customers, "customer_id", "left")
            .join(products, "product_id", "left")
            .select(*FACT_COLUMNS))


def sales_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that count as sales: status present and not cancelled."""
    return fact.where(is_sales_status(F.col("order_status")))


def mart_daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, customers, units, revenue and average order value per day, category and state.

    An order has one customer, so the two distinct counts come from stacked
    aggregations instead of Spark's ``Expand`` rewrite (which would copy every
    fact row once per distinct count): rows are first combined per order
    (join fan-out rows collapse, sums kept), then per customer, then per group.
    Every level combines partially before its shuffle.
    """
    keys = ["sales_date", "category", "customer_state"]
    per_order = (sales_rows(fact)
                 .groupBy(F.to_date("order_date").alias("sales_date"), "category", "customer_state",
                          "order_id", "customer_id")
                 .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"),
                      F.sum("total_amount").alias("amount"),
                      F.count("total_amount").alias("amounts")))
    per_customer = (per_order.groupBy(*keys, "customer_id")
                    .agg(F.count("order_id").alias("orders"), F.sum("units").alias("units"),
                         F.sum("amount").alias("amount"), F.sum("amounts").alias("amounts")))
    per_group = (per_customer.groupBy(*keys)
                 .agg(F.sum("orders").alias("total_orders"),
                      F.count("customer_id").alias("unique_customers"),
                      F.sum("units").alias("units_sold"),
                      F.sum("amount").alias("revenue_sum"),
                      F.sum("amounts").alias("amounts")))
    return per_group.select(*keys,
                            F.col("total_orders").cast("bigint").alias("total_orders"),
                            F.col("unique_customers").cast("bigint").alias("unique_customers"),
                            F.col("units_sold").cast("bigint").alias("units_sold"),
                            F.col("revenue_sum").cast("decimal(18,2)").alias("revenue"),
                            avg_half_up(F.col("revenue_sum"), F.col("amounts")).alias("average_order_value"))


def mart_inventory_health(stg_inventory: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Each stock row with product name, category and OUT_OF_STOCK / LOW_STOCK / HEALTHY."""
    products = stg_products.select("product_id", "product_name", "category")
    return (stg_inventory.join(products, "product_id", "left")
            .select("product_id", "product_name", "category", "warehouse", "quantity_on_hand", "reorder_level",
                    stock_status(F.col("quantity_on_hand"), F.col("reorder_level")).alias("inventory_status")))
