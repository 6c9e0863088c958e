"""Customer and product analyses for planning: cohorts, identities, demand, missing order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import trim_spaces
from orderlake.operators.components import connected_components
from orderlake.plans.batches import validation_report
from orderlake.plans.order_load import ARRIVAL_ORDER, final_ledger
from orderlake.plans.reports import month_of, sales_orders
from orderlake.session import stored
from orderlake.sources.tables import OrderInputs

#: Length of a forecast and of the stretches of history it is learned from.
FORECAST_DAYS = 28


def cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month of order: customers who ordered and what they spent.

    Orders are combined per customer and month first, so the guest account's
    many orders meet as a few rows.
    """
    monthly = (sales_orders(raw_orders).where("customer_id is not null and order_date is not null")
               .groupBy("customer_id", month_of("order_date").alias("month")).agg(F.sum("total_amount").alias("amount")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    rows = (monthly.withColumn("cohort_month", cohort)
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count("*").alias("customers"), F.sum("amount").cast("decimal(18,2)").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return rows.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "revenue")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """One identity for all customer ids connected by shared email addresses, also over other ids.

    Every id is linked to the smallest one with the same address, so an
    address shared by many ids gives as many links, not their square.
    """
    emails = stored(customers.select("customer_id", F.lower(trim_spaces("email")).alias("email"))
                    .distinct(), "emails")
    named = emails.where("email <> ''")
    first = named.groupBy("email").agg(F.min("customer_id").alias("first"))
    roots = connected_components(named.join(first, "email").select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    members = (emails.select("customer_id").distinct()
               .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("identity_id")))
    # All ids with an address are in one identity, so the address counts once, with its first id.
    addresses = (first.join(members.withColumnRenamed("customer_id", "first"), "first")
                 .groupBy("identity_id").agg(F.count("*").alias("identity_emails")))
    sizes = members.groupBy("identity_id").agg(F.count("*").alias("identity_customers"))
    return (members.join(sizes, "identity_id").join(addresses, "identity_id", "left")
            .select("customer_id", "identity_id", "identity_customers",
                    F.coalesce("identity_emails", F.lit(0)).cast("bigint").alias("identity_emails")))


def _guesses(first: int) -> dict[str, F.Column]:
    """Forecasts from the stretches ``first`` and older: means of one to four, and the median of three."""
    units = [F.col(f"units_{first + i}") for i in range(4)]
    means = {f"mean_{n}": sum(units[1:n], units[0]) / n for n in range(1, 5)}
    median = F.array_sort(F.array(*units[:3]))[1].cast("double")
    return {name: F.greatest(guess, F.lit(0.0)) for name, guess in (means | {"median_3": median}).items()}


def demand_forecast(raw_orders: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Units each product will sell in the next ``days`` days, with a forecast of the last ``days`` as a check.

    A product's sales are summed over stretches of ``days`` days.  A forecast
    is a mean or median of the latest stretches; which one is chosen for all
    products together, as the one with the least error on the newest stretch
    that the forecast may know.
    """
    sales = sales_orders(raw_orders).where("product_id is not null and order_date is not null").select(
        "product_id", F.to_date("order_date").alias("day"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("units"))
    daily = stored(sales.groupBy("product_id", "day").agg(F.sum("units").alias("units")), "daily_units")
    last = daily.agg(F.max("day")).first()[0]
    stretch = F.floor(F.datediff(F.lit(last).cast("date"), "day") / days)
    products = stored(daily.groupBy("product_id").agg(*[
        F.coalesce(F.sum(F.when(stretch == n, F.col("units"))), F.lit(0)).alias(f"units_{n}") for n in range(6)]), "units")

    def best(known: int) -> str:
        """Name of the guess that would have been nearest for stretch ``known``."""
        errors = products.agg(*[F.sum(F.abs(guess - F.col(f"units_{known}"))).alias(name)
                                for name, guess in _guesses(known + 1).items()]).first().asDict()
        return min(errors, key=lambda name: errors[name] or 0.0)

    return products.select("product_id", F.col("units_0").alias("actual_units"),
                           _guesses(1)[best(1)].alias("backtest_units"), _guesses(0)[best(0)].alias("forecast_units"))


def missing_order_days(inputs: OrderInputs) -> DataFrame:
    """Days between a feed's first and last order file whose file never arrived or never loaded."""
    def name(day: str) -> F.Column:
        return F.concat(F.lit("orders_"), F.col(day).cast("string"), F.lit("_"), F.col("feed"), F.lit(".csv"))

    dated = (inputs.landing.withColumn("day", F.expr("try_cast(substr(file_name, 8, 10) as date)"))
             .where(F.col("file_name") == name("day")))
    days = (dated.groupBy("feed").agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .select("feed", F.explode(F.sequence("first", "last")).alias("business_date"))
            .withColumn("file_name", name("business_date")))
    loaded = final_ledger(inputs).where("status = 'SUCCESS'").select("file_name")
    verdicts = validation_report(inputs.landing, inputs.feed).select("delivery_id", "failed_check")
    arrived = (inputs.landing.join(verdicts, "delivery_id").groupBy("file_name")
               .agg(F.count("*").alias("deliveries"),
                    F.max_by("failed_check", F.struct(*ARRIVAL_ORDER)).alias("last_failed_check")))
    return (days.join(loaded, "file_name", "left_anti").join(arrived, "file_name", "left")
            .select("feed", "business_date", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
                    "last_failed_check"))
