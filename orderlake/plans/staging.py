"""Silver layer: typed, cleaned views over the raw tables.

Each model is a list of Spark SQL expressions, used both as a DataFrame
projection (``selectExpr``) and as the body of a published SQL view, so the
view and the in-memory plan can never drift apart.  Trimming is ``trim``,
which removes U+0020 only; tabs and other blanks stay.  Nothing is filtered.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STG_ORDERS = (
    "CAST(order_id AS BIGINT) AS order_id",
    "CAST(customer_id AS BIGINT) AS customer_id",
    "CAST(product_id AS BIGINT) AS product_id",
    "CAST(quantity AS INT) AS quantity",
    "CAST(unit_price AS DECIMAL(12,2)) AS unit_price",
    "CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct",
    "CAST(total_amount AS DECIMAL(12,2)) AS total_amount",
    "lower(trim(status)) AS order_status",
    "CAST(order_date AS TIMESTAMP_NTZ) AS order_date",
    "CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at",
    "loaded_at",
)

STG_CUSTOMERS = (
    "CAST(customer_id AS BIGINT) AS customer_id",
    "trim(first_name) AS first_name",
    "trim(last_name) AS last_name",
    "lower(trim(email)) AS email",
    "upper(trim(state)) AS state",
    "trim(membership_tier) AS membership_tier",
    "TRY_CAST(substring_index(CAST(created_at AS STRING), ' ', 1) AS DATE) AS customer_created_date",
    "loaded_at",
)

STG_PRODUCTS = (
    "CAST(product_id AS BIGINT) AS product_id",
    "trim(product_name) AS product_name",
    "trim(category) AS category",
    "TRY_CAST(price AS DECIMAL(12,2)) AS product_price",
    "CAST(active AS BOOLEAN) AS is_active",
    "loaded_at",
)

STG_INVENTORY = (
    "CAST(product_id AS BIGINT) AS product_id",
    "trim(warehouse) AS warehouse",
    "CAST(quantity_on_hand AS INT) AS quantity_on_hand",
    "CAST(reorder_level AS INT) AS reorder_level",
    "TRY_CAST(last_updated AS TIMESTAMP_NTZ) AS last_updated",
    "loaded_at",
)

#: staging model name -> (raw table it reads, projection)
STAGING_MODELS = {
    "stg_orders": ("orders", STG_ORDERS),
    "stg_customers": ("customers", STG_CUSTOMERS),
    "stg_products": ("products", STG_PRODUCTS),
    "stg_inventory": ("inventory", STG_INVENTORY),
}


def stamp_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``loaded_at``: one UTC instant for the whole load of a source."""
    return df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.selectExpr(*STG_ORDERS)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.selectExpr(*STG_CUSTOMERS)


def stg_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.selectExpr(*STG_PRODUCTS)


def stg_inventory(raw_inventory: DataFrame) -> DataFrame:
    return raw_inventory.selectExpr(*STG_INVENTORY)


def view_sql(model: str, raw_table: str) -> str:
    """SELECT statement of a staging view over the named raw table."""
    _, projection = STAGING_MODELS[model]
    return f"SELECT {', '.join(projection)} FROM {raw_table}"
