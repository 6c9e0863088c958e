"""Column lists and types shared by the loaders, models and checks."""

from __future__ import annotations

from pyspark.sql import types as T

#: The ten order columns every order file must carry, in their required order.
ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "quantity", "unit_price",
    "discount_pct", "total_amount", "status", "order_date", "updated_at",
)

#: Spark types of the parsed order columns (raw and staging).
ORDER_TYPES = {
    "order_id": T.LongType(),
    "customer_id": T.LongType(),
    "product_id": T.LongType(),
    "quantity": T.IntegerType(),
    "unit_price": T.DecimalType(12, 2),
    "discount_pct": T.DecimalType(5, 2),
    "total_amount": T.DecimalType(12, 2),
    "status": T.StringType(),
    "order_date": T.TimestampNTZType(),
    "updated_at": T.TimestampNTZType(),
}

#: Order-file status values the accepted-values check allows.
ACCEPTED_STATUSES = ("completed", "shipped", "processing", "cancelled")

#: The fourteen gold order-fact columns, in order.
FACT_COLUMNS = (
    "order_id", "customer_id", "product_id", "quantity", "unit_price",
    "discount_pct", "total_amount", "order_status", "order_date", "updated_at",
    "customer_state", "membership_tier", "product_name", "category",
)

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

PRODUCT_FEED_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(12, 3)),
    T.StructField("active", T.BooleanType()),
])
