"""Jobs over the core tables: cleaning views, reports and star-schema tables.

Each function reads the raw feeds under ``root``, cleans them and returns the
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import store_for
from mercato.operators import cleaning, engagement, reports, routines, warehouse
from mercato.plans.inputs import Inputs
from mercato.sources.store import Store


def _core(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return Inputs(spark, root).core(table)
    job.__name__ = f"clean_{table}"
    job.__doc__ = f"The cleaned {table} core table."
    return job


clean_categories = _core("categories")
clean_suppliers = _core("suppliers")
clean_products = _core("products")
clean_customers = _core("customers")
clean_orders = _core("orders")
clean_order_items = _core("order_items")
clean_reviews = _core("reviews")


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_dates_table(Inputs(spark, root).raw("shop_orders"))


def sanitize_rating(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sanitize_rating_table(Inputs(spark, root).raw("shop_reviews"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.check_constraints(Inputs(spark, root).feeds())


def company_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.company_avg_rating(Inputs(spark, root).core("reviews"))


def product_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.product_avg_rating(i.core("products"), i.core("reviews"))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_revenue(Inputs(spark, root).core("order_items"))


def monthly_revenue(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    i = Inputs(spark, root)
    return reports.monthly_revenue(i.core("orders"), i.core("order_items"), year)


def orders_in_month(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    return reports.orders_in_month(Inputs(spark, root).core("orders"), year, month)


def orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.orders_by_state(i.core("orders"), i.core("customers"))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.product_catalog(i.core("products"), i.core("categories"), i.core("reviews"))


def sales_and_reviews_summary(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.sales_and_reviews_summary(
        i.core("products"), i.core("categories"), i.core("order_items"), i.core("reviews"))


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.supplier_performance(i.core("reviews"), i.core("products"), i.core("suppliers"))


def customer_value_summary(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.customer_value_summary(i.core("customers"), i.core("orders"), i.core("order_items"))


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.customer_order_history(i.core("customers"), i.core("orders"))


def order_dashboard(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.order_dashboard(i.core("customers"), i.core("orders"))


def geographic_sales(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.geographic_sales(i.core("customers"), i.core("orders"), i.core("order_items"))


def running_sales_total(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.running_sales_total(i.core("orders"), i.core("order_items"))


def customer_purchase_categories(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.customer_purchase_categories(
        i.core("customers"), i.core("orders"), i.core("order_items"), i.core("products"),
        i.core("categories"))


def customer_recent_purchases(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.customer_recent_purchases(
        i.core("customers"), i.core("orders"), i.core("order_items"), i.core("products"))


def customer_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_avg_rating(Inputs(spark, root).core("reviews"))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_customer(Inputs(spark, root).core("customers"))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return warehouse.dim_product(i.core("products"), i.core("categories"), i.core("suppliers"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return warehouse.dim_date(i.core("orders"), i.core("reviews"))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return warehouse.fact_sales(i.core("orders"), i.core("order_items"))


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_reviews(Inputs(spark, root).core("reviews"))


def revenue_by_year_category(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return warehouse.revenue_by_year_category(
        warehouse.fact_sales(i.core("orders"), i.core("order_items")),
        warehouse.dim_date(i.core("orders"), i.core("reviews")),
        warehouse.dim_product(i.core("products"), i.core("categories"), i.core("suppliers")),
    )


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The products that the change log names, with their categories."""
    i = Inputs(spark, root)
    named = i.raw("change_log").where("source_table = 'products'").select(F.col("row_key").alias("product_id"))
    return reports.lookup_by_key(i.core("products"), i.core("categories"), named)


def product_engagement(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return engagement.product_engagement(i.raw("customer_activity"), i.core("products"), i.core("order_items"))


def report_routines(spark: SparkSession, root: str) -> DataFrame:
    """Register the report routines over stored tables, and call each with every argument the data holds."""
    cores = Inputs(spark, root).cores()
    stored = Store(spark, store_for(spark, root)).publish("report_tables", {t: cores[t] for t in routines.TABLES})
    routines.register(spark, {t: stored.read(t) for t in routines.TABLES})
    return spark.sql(routines.ALL_CALLS)
