"""The Silver and Gold layers as dictionaries of DataFrame plans.

``silver_layer_plans`` turns the nine Bronze (or raw) tables into the nine
Silver tables; ``gold_layer_plans`` turns Silver into the fourteen Gold
tables. Marts read Silver, not the facts. The sample variant builds the seven
Silver and four Gold tables of the lighter cluster sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import marts, silver, star
from emporium.sources.tables import BRONZE_NAMES, RAW_COLUMNS, read_raw

SILVER_TABLES = (
    "customers",
    "geolocation",
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "product_category_translation",
)
GOLD_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
    "fact_delivery",
    "agg_sales_by_month",
    "agg_sales_by_category",
    "agg_delivery_performance",
    "agg_seller_performance",
    "agg_customer_satisfaction",
)
SAMPLE_SILVER_TABLES = (
    "orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
)
SAMPLE_GOLD_TABLES = ("dim_customers", "dim_products", "dim_sellers", "fact_orders")


class LazyTables(Mapping):
    """Named DataFrame plans built on first use.

    A step that needs three tables of a layer builds only those three plans
    (and what they read), which keeps plan construction proportional to the
    work asked for.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def raw_tables(spark: SparkSession, folder: str, *, fill_absent: bool = False) -> LazyTables:
    """The nine raw exports of ``folder`` under their Bronze names, with table order."""
    return LazyTables({
        BRONZE_NAMES[name]: (lambda n=name: read_raw(spark, folder, n, fill_absent=fill_absent))
        for name in RAW_COLUMNS
    })


def silver_layer_plans(bronze: Mapping[str, DataFrame]) -> LazyTables:
    """Silver plans from Bronze tables (lineage columns pass through)."""
    b = bronze
    return LazyTables({
        "customers": lambda: silver.clean_customers(b["customers"]),
        "geolocation": lambda: silver.clean_geolocation(b["geolocation"]),
        "orders": lambda: silver.clean_orders(b["orders"]),
        "order_items": lambda: silver.clean_order_items(b["order_items"]),
        "order_payments": lambda: silver.clean_payments(b["order_payments"]),
        "order_reviews": lambda: silver.clean_reviews(b["order_reviews"]),
        "products": lambda: silver.clean_products(b["products"], b["product_category_translation"]),
        "sellers": lambda: silver.clean_sellers(b["sellers"]),
        "product_category_translation": lambda: silver.clean_category_translation(
            b["product_category_translation"]
        ),
    })


def gold_layer_plans(silver_tables: Mapping[str, DataFrame]) -> LazyTables:
    """Gold plans from Silver tables."""
    s = silver_tables
    return LazyTables({
        "dim_customers": lambda: star.dim_customers_from(s["customers"]),
        "dim_products": lambda: star.dim_products_from(s["products"]),
        "dim_sellers": lambda: star.dim_sellers_from(s["sellers"]),
        "dim_date": lambda: star.dim_date_from(s["orders"]),
        "fact_orders": lambda: star.fact_orders_from(s["orders"]),
        "fact_order_items": lambda: star.fact_order_items_from(s["order_items"]),
        "fact_payments": lambda: star.fact_payments_from(s["order_payments"]),
        "fact_reviews": lambda: star.fact_reviews_from(s["order_reviews"]),
        "fact_delivery": lambda: star.fact_delivery_from(s["orders"]),
        "agg_sales_by_month": lambda: marts.agg_sales_by_month_from(s["orders"], s["order_items"]),
        "agg_sales_by_category": lambda: marts.agg_sales_by_category_from(
            s["order_items"], s["products"]
        ),
        "agg_delivery_performance": lambda: marts.agg_delivery_performance_from(s["orders"]),
        "agg_seller_performance": lambda: marts.agg_seller_performance_from(
            s["order_items"], s["sellers"]
        ),
        "agg_customer_satisfaction": lambda: marts.agg_customer_satisfaction_from(
            s["orders"], s["order_reviews"]
        ),
    })


def sample_silver_plans(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cluster sample's seven Silver tables."""
    return {
        "orders": silver.clean_orders(bronze["orders"]),
        "customers": silver.clean_customers(bronze["customers"]),
        "order_items": silver.clean_order_items(bronze["order_items"]),
        "order_payments": silver.clean_payments(bronze["order_payments"], distinct=True),
        "order_reviews": silver.clean_reviews_distinct(bronze["order_reviews"]),
        "products": silver.clean_products(bronze["products"]),
        "sellers": silver.clean_sellers(bronze["sellers"]),
    }


def sample_gold_plans(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cluster sample's four Gold tables."""
    s = silver_tables
    return {
        "dim_customers": star.dim_customers_from(s["customers"]),
        "dim_products": star.dim_products_from(s["products"]),
        "dim_sellers": star.dim_sellers_from(s["sellers"]),
        "fact_orders": star.fact_orders_from(s["orders"], with_year=True),
    }


def silver_from_folder(spark: SparkSession, folder: str) -> LazyTables:
    return silver_layer_plans(raw_tables(spark, folder))


def gold_from_folder(spark: SparkSession, folder: str) -> LazyTables:
    return gold_layer_plans(silver_from_folder(spark, folder))
