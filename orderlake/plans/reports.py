"""Business reports over the raw orders, the order fact and the source snapshots.

``sales`` means orders whose status, trimmed and lower-cased, is present and
not 'cancelled'.  Reports over the fact count join fan-out rows as rows, like
the daily-sales mart.  Every report is a grouped aggregation (partial
aggregation map-side, so a hot key such as the guest account is combined
before the shuffle) or a join against a de-duplicated key set.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import discounted_total
from orderlake.functions.stock import stock_status
from orderlake.functions.text import clean_status, is_sales_status, trim_spaces
from orderlake.plans.models import sales_rows
from orderlake.session import stored

GUEST_CUSTOMER_ID = 1


def sales_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders that count as sales, with ``order_status`` cleaned."""
    return (raw_orders.withColumn("order_status", clean_status("status"))
            .where(is_sales_status(F.col("order_status"))))


def month_of(ts) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def revenue_by_tier_month(fact: DataFrame) -> DataFrame:
    """Orders, customers and revenue per month and tier; distinct counts by stacked aggregation.

    An order has one customer, so rows are combined per order, then per
    customer, then per group - no ``Expand`` copy of the fact rows.
    """
    keys = ["sales_month", "membership_tier"]
    per_order = (sales_rows(fact)
                 .groupBy(month_of("order_date").alias("sales_month"), "membership_tier", "order_id", "customer_id")
                 .agg(F.sum("total_amount").alias("amount")))
    per_customer = (per_order.groupBy(*keys, "customer_id")
                    .agg(F.count("order_id").alias("orders"), F.sum("amount").alias("amount")))
    return (per_customer.groupBy(*keys)
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.count("customer_id").alias("customers"),
                 F.sum("amount").cast("decimal(18,2)").alias("revenue")))


def top_products_by_revenue(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by sales revenue within each category (ties by product_id).

    Rows without a product and products without any amount take no rank.
    """
    per_product = (sales_rows(fact).where(F.col("product_id").isNotNull()).groupBy("category", "product_id")
                   .agg(F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    ranked = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (per_product.withColumn("rank_no", F.row_number().over(ranked))
            .where(F.col("rank_no") <= top_n)
            .select("category", "rank_no", "product_id", "revenue"))


def customer_order_summary(raw_orders: DataFrame) -> DataFrame:
    status = clean_status("status")
    sale = is_sales_status(status)
    return (raw_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_if(sale).alias("orders"),
                 F.count_if(status == "cancelled").alias("cancelled"),
                 F.sum(F.when(sale, F.col("total_amount"))).cast("decimal(18,2)").alias("spend"),
                 F.min("order_date").alias("first_order_at"),
                 F.max("order_date").alias("last_order_at")))


def cancellation_rate_by_category(fact: DataFrame) -> DataFrame:
    """Share of orders cancelled per category; orders are first combined per (category, order)."""
    per_order = (fact.where(F.col("order_status").isNotNull() & F.col("order_id").isNotNull())
                 .groupBy("category", "order_id")
                 .agg(F.max((F.col("order_status") == "cancelled").cast("int")).alias("is_cancelled")))
    counted = (per_order.groupBy("category")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_cancelled").cast("bigint").alias("cancelled")))
    return counted.where(F.col("orders") > 0).select(
        "category", "orders", "cancelled", (F.col("cancelled") / F.col("orders")).cast("double").alias("rate"))


def stock_cover_days(raw_orders: DataFrame, stock_levels: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock left per product at the pace of the last ``window_days`` days of sales.

    The window ends with the latest sales date.  Units are summed per product and
    day and stored before it is looked up, so that the orders are derived once.
    """
    units = F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")).alias("units")
    sales = stored(sales_orders(raw_orders).groupBy("product_id", F.to_date("order_date").alias("day")).agg(units), "daily_units")
    end = sales.agg(F.max("day").alias("d")).first()["d"]
    products = stock_levels.groupBy("product_id").agg(F.sum("quantity_on_hand").cast("bigint").alias("on_hand"))
    if end is None:
        pace = products.select("product_id", F.lit(0.0).alias("daily_units"))
    else:
        start = end - timedelta(days=window_days - 1)
        pace = (sales.where(F.col("day") >= F.lit(start)).groupBy("product_id")
                .agg((F.sum("units") / F.lit(float(window_days))).alias("daily_units")))
    joined = products.join(pace, "product_id", "left").withColumn(
        "daily_units", F.coalesce("daily_units", F.lit(0.0)).cast("double"))
    return joined.select("product_id", "on_hand", "daily_units",
                         F.when(F.col("daily_units") != 0, F.col("on_hand") / F.col("daily_units"))
                         .cast("double").alias("cover_days"))


def warehouse_stock_summary(stg_inventory: DataFrame) -> DataFrame:
    """Per warehouse: stock rows, products, units on hand, and rows out of stock or low."""
    status = stock_status(F.col("quantity_on_hand"), F.col("reorder_level"))
    return (stg_inventory.withColumn("inventory_status", status)
            .groupBy("warehouse")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("product_id").alias("products"),
                 F.sum(F.col("quantity_on_hand").cast("bigint")).alias("units"),
                 F.count_if(F.col("inventory_status") == "OUT_OF_STOCK").alias("out_of_stock"),
                 F.count_if(F.col("inventory_status") == "LOW_STOCK").alias("low_stock")))


def state_sales_rollup(fact: DataFrame) -> DataFrame:
    """Sales by state and category with per-state subtotals and a grand total (ROLLUP).

    The grand total exists even when there are no sales: a row of zero orders is
    added and gives way to the computed one, so the fact is derived only once.
    """
    measures = [F.count_distinct("order_id").alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("revenue")]
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    rolled = (sales_rows(fact).rollup("customer_state", "category").agg(F.grouping_id().alias("gid"), *measures)
              .select(level.alias("rollup_level"), "customer_state", "category", "orders", "revenue"))
    none = fact.sparkSession.createDataFrame([(0, None, None, 0, None)], rolled.schema)
    return (rolled.unionByName(none).groupBy("rollup_level", "customer_state", "category")
            .agg(F.max("orders").alias("orders"), F.max("revenue").alias("revenue")))


def discount_band_revenue(raw_orders: DataFrame) -> DataFrame:
    gross_line = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (sales_orders(raw_orders).groupBy("discount_pct")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(gross_line).cast("decimal(22,2)").alias("gross"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("net")))


def new_vs_returning_daily(raw_orders: DataFrame) -> DataFrame:
    """Per day: customers buying for the first time and customers who bought before."""
    days = (sales_orders(raw_orders)
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", F.to_date("order_date").alias("sales_date")).distinct())
    first = days.groupBy("customer_id").agg(F.min("sales_date").alias("first_day"))
    return (days.join(first, "customer_id")
            .groupBy("sales_date")
            .agg(F.count_if(F.col("sales_date") == F.col("first_day")).alias("new_customers"),
                 F.count_if(F.col("sales_date") > F.col("first_day")).alias("returning_customers")))


def orphan_order_report(raw_orders: DataFrame, customer_accounts: DataFrame, catalog_products: DataFrame) -> DataFrame:
    customers = customer_accounts.select("customer_id").distinct().withColumn("has_customer", F.lit(True))
    products = catalog_products.select("product_id").distinct().withColumn("has_product", F.lit(True))
    flagged = (raw_orders.select("order_id", "customer_id", "product_id")
               .join(customers, "customer_id", "left").join(products, "product_id", "left")
               .select("order_id", "customer_id", "product_id",
                       F.col("has_customer").isNull().alias("missing_customer"),
                       F.col("has_product").isNull().alias("missing_product")))
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def catalog_prices(stg_products: DataFrame) -> DataFrame:
    """Smallest non-NULL catalog price per product, for every product in the catalog."""
    return stg_products.groupBy("product_id").agg(F.min("product_price").alias("catalog_price"))


def price_mismatch_orders(raw_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Catalogued orders whose unit price is NULL or equals none of the product's catalog prices."""
    known = raw_orders.join(catalog_prices(stg_products), "product_id", "inner")
    listed = (stg_products.where(F.col("product_price").isNotNull())
              .select("product_id", F.col("product_price").alias("unit_price")).distinct())
    return (known.join(listed, ["product_id", "unit_price"], "left_anti")
            .select("order_id", "product_id", "unit_price", "catalog_price"))


def amount_recompute_audit(raw_orders: DataFrame) -> DataFrame:
    expected = discounted_total(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    audited = raw_orders.select("order_id", "total_amount", expected.alias("expected_total"))
    return (audited.where(F.col("expected_total").isNotNull()
                          & (F.col("total_amount").isNull() | (F.col("total_amount") != F.col("expected_total"))))
            .withColumn("difference", (F.col("total_amount") - F.col("expected_total")).cast("decimal(18,2)")))


def inactive_product_sales(raw_orders: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Sales booked on products whose every catalog row is marked inactive."""
    inactive = (catalog_products.groupBy("product_id")
                .agg(F.bool_and(F.coalesce(~F.col("active"), F.lit(False))).alias("inactive"))
                .where("inactive").select("product_id"))
    return (sales_orders(raw_orders).join(inactive, "product_id", "left_semi")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("revenue")))


def customer_email_clash(customer_accounts: DataFrame) -> DataFrame:
    email = F.lower(trim_spaces("email"))
    return (customer_accounts.where(F.col("email").isNotNull())
            .groupBy(email.alias("email"))
            .agg(F.count_distinct("customer_id").alias("customers"), F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customers") >= 2))


def approx_unique_customers_daily(raw_orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per day (fixed-size sketches, mergeable map-side)."""
    return (sales_orders(raw_orders).where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("sales_date"))
            .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers"),
                 F.count(F.lit(1)).alias("exact_orders")))


def approx_order_value_quantiles(raw_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per month (Greenwald-Khanna sketches)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (sales_orders(raw_orders).where(F.col("order_date").isNotNull())
            .groupBy(month_of("order_date").alias("sales_month"))
            .agg(F.count("total_amount").alias("n"), q.alias("q"))
            .where(F.col("n") > 0)
            .select("sales_month", "n",
                    F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(12,2)").alias("p99")))


def top_customers_by_orders(raw_orders: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` customers by number of sales orders (ties by customer_id), guest account included."""
    per_customer = (sales_orders(raw_orders).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("total_amount").cast("decimal(18,2)").alias("revenue")))
    top = per_customer.orderBy(F.col("orders").desc(), F.col("customer_id")).limit(top_n)
    ranked = Window.orderBy(F.col("orders").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank_no"), "customer_id", "orders", "revenue")


def hourly_order_profile(raw_orders: DataFrame) -> DataFrame:
    return (sales_orders(raw_orders).where(F.col("order_date").isNotNull())
            .groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday"),
                     F.hour("order_date").cast("int").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("revenue")))


def guest_share_daily(raw_orders: DataFrame, guest_id: int = GUEST_CUSTOMER_ID) -> DataFrame:
    guest = F.col("customer_id") == guest_id
    per_day = (sales_orders(raw_orders).where(F.col("order_date").isNotNull())
               .groupBy(F.to_date("order_date").alias("sales_date"))
               .agg(F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
                    F.coalesce(F.sum(F.when(guest, F.col("total_amount"))), F.lit(0))
                    .cast("decimal(18,2)").alias("guest_revenue")))
    return (per_day.where(F.col("revenue").isNotNull())
            .withColumn("guest_share", F.when(F.col("revenue") != 0,
                                              (F.col("guest_revenue") / F.col("revenue")).cast("double"))))


def price_orders(raw_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Unit price from the catalog (smallest listed price) and the discounted total to the cent."""
    prices = catalog_prices(stg_products).where(F.col("catalog_price").isNotNull())
    return (raw_orders.join(prices, "product_id", "inner")
            .select("order_id", "product_id", F.col("catalog_price").alias("catalog_unit_price"),
                    discounted_total(F.col("quantity"), F.col("catalog_price"), F.col("discount_pct"))
                    .alias("priced_total")))
