"""Distances between sellers and buyers, and what they mean for freight and delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import fractional_days
from tradelens.operators.marts import zip_positions

EARTH_RADIUS_KM = 6371.0
BAND_KM = 250


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Haversine distance on a sphere, the same in both directions; NULL if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def line_distances(items: DataFrame, orders: DataFrame, customers_geo: DataFrame, sellers: DataFrame,
                   centroids: DataFrame) -> DataFrame:
    """Order lines with the times of their order and ``distance_km`` from seller to buyer (NULL if a place is unknown)."""
    places = zip_positions(centroids)
    origins = sellers.join(places, F.col("seller_zip_code_prefix") == F.col("geolocation_zip_code_prefix"), "left").select(
        "seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    buyers = customers_geo.select("customer_id", "customer_zip_lat", "customer_zip_lng")
    times = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date")
    distance = great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_zip_lat", "customer_zip_lng")))
    return (items.join(times.join(buyers, "customer_id", "left"), "order_id", "left").join(origins, "seller_id", "left")
            .withColumn("distance_km", distance))


def freight_by_distance(lines: DataFrame, band: int = BAND_KM) -> DataFrame:
    """Mean freight and delivery time of the lines in each distance band; unknown distances form a band of their own."""
    start = (F.floor(F.col("distance_km") / band) * band).cast("int").alias("distance_from_km")
    return lines.groupBy(start).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("freight_value").alias("avg_freight_value"),
        F.avg(fractional_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("avg_delivery_days"),
    )
