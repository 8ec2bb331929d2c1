"""Where customers and sellers are, and how goods travel between them.

A zip prefix has many geolocation rows; they are reduced to one place per prefix before
anything is joined with them, so no join multiplies rows. Order lines are counted per
seller and destination before sellers are joined, so a seller with a large share of all
lines is a few rows by then.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import whole_days
from emporium.plans import silver, star
from emporium.plans.marts import join_key
from emporium.session import new_run_folder
from emporium.sources.storage import read_table, write_table
from emporium.sources.tables import read_raw

EARTH_RADIUS_KM = 6371.0


def zip_places_from(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: its mean point and most frequent city spelling.

    The point is the mean over rows with both coordinates, null if there is none. Cities
    with equally many rows: the first in code-point order.
    """
    has_point = F.expr("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL")
    per_city = (
        geolocation.where("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), "geolocation_city")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(has_point).alias("points"),
            F.sum(F.when(has_point, F.col("geolocation_lat"))).alias("lat"),
            F.sum(F.when(has_point, F.col("geolocation_lng"))).alias("lng"),
        )
    )
    city = F.when(F.col("geolocation_city").isNotNull(), F.struct(-F.col("rows"), "geolocation_city"))
    return per_city.groupBy("zip_code_prefix").agg(
        F.try_divide(F.sum("lat"), F.sum("points")).alias("geolocation_lat"),
        F.try_divide(F.sum("lng"), F.sum("points")).alias("geolocation_lng"),
        F.min(city)["geolocation_city"].alias("geolocation_city"),
    )


def stored_zip_places(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all zip prefixes, kept as a table of their own."""
    root = new_run_folder(spark, "places")
    write_table(zip_places_from(silver.clean_geolocation(read_raw(spark, folder, "geolocation"))), root, "zip_places")
    return read_table(spark, root, "zip_places")


def located_parties(customers: DataFrame, sellers: DataFrame, places: DataFrame) -> DataFrame:
    """Every customer and seller with the place of its zip prefix, null where that is unknown."""
    parties = [
        table.select(
            F.lit(party).alias("party"),
            F.col(f"{party}_id").alias("party_id"),
            F.col(f"{party}_zip_code_prefix").alias("zip_code_prefix"),
        )
        for party, table in (("customer", customers), ("seller", sellers))
    ]
    return parties[0].union(parties[1]).join(places, "zip_code_prefix", "left").select(
        "party", "party_id", "zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city"
    )


def _with_customer(orders: DataFrame, customers: DataFrame, column: str) -> DataFrame:
    """Orders of known customers, with one column of the customer."""
    found = customers.select(join_key("customer_id").alias("_customer_key"), column)
    return orders.withColumn("_customer_key", join_key("customer_id")).join(found, "_customer_key").drop("_customer_key")


def _with_seller(totals: DataFrame, sellers: DataFrame, *columns: str) -> DataFrame:
    """Totals per seller, for known sellers, with columns of the seller."""
    return totals.join(sellers.select("seller_id", *columns), "seller_id")


def _kilometres(a: str, b: str) -> Column:
    """Great-circle distance between the points (a_lat, a_lng) and (b_lat, b_lng)."""
    half = f"""pow(sin(radians({b}_lat - {a}_lat) / 2), 2)
        + cos(radians({a}_lat)) * cos(radians({b}_lat)) * pow(sin(radians({b}_lng - {a}_lng) / 2), 2)"""
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(least(1D, sqrt({half})))")


def seller_customer_distance_from(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, places: DataFrame
) -> DataFrame:
    """Per seller state: lines with both ends known, and their mean distance in kilometres."""
    buyers = _with_customer(orders.select("order_id", "customer_id"), customers, "customer_zip_code_prefix")
    sold = items.select("order_id", "seller_id").join(buyers, "order_id")
    sold = sold.groupBy("seller_id", "customer_zip_code_prefix").agg(F.count("*").alias("lines"))
    routes = _with_seller(sold, sellers, "seller_state", "seller_zip_code_prefix")
    for end in ("seller", "customer"):
        points = places.where("geolocation_lat IS NOT NULL").select(
            F.col("zip_code_prefix").alias(f"{end}_zip_code_prefix"),
            F.col("geolocation_lat").alias(f"{end}_lat"),
            F.col("geolocation_lng").alias(f"{end}_lng"),
        )
        routes = routes.join(points, f"{end}_zip_code_prefix")
    return routes.groupBy("seller_state").agg(
        F.sum("lines").alias("measured_items"),
        (F.sum(_kilometres("seller", "customer") * F.col("lines")) / F.sum("lines")).alias("avg_distance_km"),
    )


def late_delivery_routes_from(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and customer state: delivered lines, mean days, late lines, and late hand-overs among them."""
    delivered = orders.where("order_delivered_customer_date IS NOT NULL").select(
        "order_id",
        "customer_id",
        "order_delivered_carrier_date",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        star.late_flag().alias("is_late_delivery"),
    )
    sold = items.select("order_id", "seller_id", "shipping_limit_date").join(
        _with_customer(delivered, customers, "customer_state"), "order_id"
    )
    late_handover = F.expr("is_late_delivery AND order_delivered_carrier_date > shipping_limit_date")
    sold = sold.groupBy("seller_id", "customer_state").agg(
        F.count("*").alias("lines"),
        F.sum("delivery_days").alias("days"),
        F.count("delivery_days").alias("timed"),
        F.count_if("is_late_delivery").alias("late"),
        F.count_if(late_handover).alias("late_handover"),
    )
    return _with_seller(sold, sellers, "seller_state").groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("delivered_items"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        F.sum("late").alias("late_items"),
        F.sum("late_handover").alias("late_handover_items"),
    )


def delivery_promise_from(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, share: str = "0.9"
) -> DataFrame:
    """Per seller and customer state: within how many days at least `share` of the orders arrived.

    An order counts once for each state that its sellers are in. Deliveries are counted by
    whole days first, so a busy route is a few hundred rows when its limit is looked up.
    """
    days = whole_days("order_purchase_timestamp", "order_delivered_customer_date")
    delivered = orders.where("order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", days.alias("full_days"),
        whole_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimated_days"),
    )
    begun = F.expr("order_delivered_customer_date > order_purchase_timestamp + make_dt_interval(full_days)").cast("int")
    delivered = delivered.withColumn("days", F.greatest(F.lit(0), F.col("full_days") + begun))
    arrived = _with_customer(delivered, customers, "customer_state").withColumn("_order_key", join_key("order_id"))
    states = sellers.select(join_key("seller_id").alias("_seller_key"), "seller_state")
    sold = items.select("order_id", "seller_id").distinct().withColumn("_seller_key", join_key("seller_id"))
    sold = sold.join(states, "_seller_key").select(join_key("order_id").alias("_order_key"), "seller_state").distinct()
    route = ["seller_state", "customer_state"]
    by_days = sold.join(arrived, "_order_key").groupBy(*route, "days").agg(
        F.count("*").alias("orders"), F.sum("estimated_days").alias("estimated"), F.count("estimated_days").alias("estimates")
    )
    so_far = F.sum("orders").over(Window.partitionBy(*route).orderBy("days"))
    everything = F.sum("orders").over(Window.partitionBy(*route))
    kept = F.col("so_far") >= F.col("everything") * F.lit(Decimal(share))
    by_days = by_days.withColumns({"so_far": so_far, "everything": everything})
    return by_days.groupBy(*route).agg(
        F.sum("orders").alias("deliveries"),
        F.min(F.when(kept, F.col("days"))).alias("promise_days"),
        F.try_divide(F.sum("estimated"), F.sum("estimates")).alias("avg_estimated_days"),
    )


# --- queries over a folder of raw exports ------------------------------------------------


def geolocation_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer and seller with the mean point and usual city spelling of its zip prefix."""
    return located_parties(
        star.gold_customers(spark, folder), star.gold_sellers(spark, folder), stored_zip_places(spark, folder)
    )


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance that sold lines travel from seller to customer, per seller state."""
    return seller_customer_distance_from(
        star.gold_order_items(spark, folder),
        star.gold_orders(spark, folder),
        star.gold_customers(spark, folder),
        star.gold_sellers(spark, folder),
        stored_zip_places(spark, folder),
    )


def late_delivery_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time and late lines per route between states, and who caused the delay."""
    return late_delivery_routes_from(
        star.gold_order_items(spark, folder),
        star.gold_orders(spark, folder),
        star.gold_customers(spark, folder),
        star.gold_sellers(spark, folder),
    )


def delivery_promise(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest promise that nine of ten orders would have kept, per route, beside the one made."""
    return delivery_promise_from(
        star.gold_order_items(spark, folder),
        star.gold_orders(spark, folder),
        star.gold_customers(spark, folder),
        star.gold_sellers(spark, folder),
    )


# --- cross-check SQL ------------------------------------------------------------------

ZIP_PLACES_SQL = f"""
WITH g AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng, geolocation_city AS city
  FROM ({silver.SILVER_GEOLOCATION_FROM}) WHERE geolocation_zip_code_prefix IS NOT NULL),
points AS (
  SELECT zip, avg(lat) FILTER (lng IS NOT NULL) AS lat, avg(lng) FILTER (lat IS NOT NULL) AS lng FROM g GROUP BY 1),
cities AS (
  SELECT zip, city FROM g WHERE city IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) = 1)
SELECT zip, lat, lng, city FROM points LEFT JOIN cities USING (zip)"""

GEOLOCATION_BY_ZIP_SQL = f"""
SELECT party, party_id, p.zip AS zip_code_prefix, z.lat AS geolocation_lat, z.lng AS geolocation_lng,
  z.city AS geolocation_city
FROM (SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip FROM ({star.DIM_CUSTOMERS_SQL})
      UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix FROM ({star.DIM_SELLERS_SQL})) p
LEFT JOIN ({ZIP_PLACES_SQL}) z ON z.zip = p.zip"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH places AS ({ZIP_PLACES_SQL}),
ends AS (
  SELECT s.seller_state, radians(a.lat) AS lat1, radians(a.lng) AS lng1, radians(b.lat) AS lat2, radians(b.lng) AS lng2
  FROM ({star.FACT_ORDER_ITEMS_SQL}) i
  JOIN ({star.FACT_ORDERS_SQL}) o ON o.order_id = i.order_id
  JOIN ({star.DIM_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
  JOIN ({star.DIM_SELLERS_SQL}) s ON s.seller_id = i.seller_id
  JOIN places a ON a.zip = s.seller_zip_code_prefix AND a.lat IS NOT NULL
  JOIN places b ON b.zip = c.customer_zip_code_prefix AND b.lat IS NOT NULL)
SELECT seller_state, count(*) AS measured_items, avg(2 * 6371 * asin(least(1, sqrt(
  power(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * power(sin((lng2 - lng1) / 2), 2))))) AS avg_distance_km
FROM ends GROUP BY 1"""

LATE_DELIVERY_ROUTES_SQL = f"""
SELECT s.seller_state, c.customer_state, count(*) AS delivered_items, avg(d.delivery_days) AS avg_delivery_days,
  count(*) FILTER (d.is_late_delivery) AS late_items,
  count(*) FILTER (d.is_late_delivery AND o.order_delivered_carrier_date > i.shipping_limit_date) AS late_handover_items
FROM ({star.FACT_ORDER_ITEMS_SQL}) i
JOIN ({star.FACT_ORDERS_SQL}) o ON o.order_id = i.order_id
JOIN ({star.FACT_DELIVERY_SQL}) d ON d.order_id = o.order_id
JOIN ({star.DIM_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
JOIN ({star.DIM_SELLERS_SQL}) s ON s.seller_id = i.seller_id
WHERE d.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2"""

DELIVERY_PROMISE_SQL = f"""
WITH arrived AS (
  SELECT DISTINCT seller_state, customer_state, o.order_id, order_purchase_timestamp AS bought,
    order_delivered_customer_date AS delivered, estimated_delivery_days AS estimated
  FROM ({star.FACT_ORDER_ITEMS_SQL}) i JOIN ({star.DIM_SELLERS_SQL}) s USING (seller_id)
  JOIN ({star.FACT_ORDERS_SQL}) o ON o.order_id = i.order_id JOIN ({star.DIM_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
  JOIN (SELECT order_id, estimated_delivery_days FROM ({star.FACT_DELIVERY_SQL})) d ON d.order_id = o.order_id
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
ranked AS (
  SELECT *, greatest(0, ceil(date_diff('microsecond', bought, delivered) / 86400000000.0)) AS days,
    row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY delivered - bought) AS place,
    count(*) OVER (PARTITION BY seller_state, customer_state) AS everything
  FROM arrived)
SELECT seller_state, customer_state, count(*) AS deliveries,
  CAST(min(CASE WHEN 10 * place >= 9 * everything THEN days END) AS INTEGER) AS promise_days, avg(estimated) AS avg_estimated_days
FROM ranked GROUP BY 1, 2"""
