"""K-means regions of device activity.

Positions are clustered as points on the unit sphere (x, y, z), so regions are
not distorted near the poles or split at the date line; centres are reported
back as latitude and longitude. Spark ML's k-means (k-means|| initialisation)
runs distributed over all positioned events.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.operators.device_reports import has_position


def unit_vector(df: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    return df.withColumn("_x", F.cos(lat) * F.cos(lng)).withColumn("_y", F.cos(lat) * F.sin(lng)).withColumn(
        "_z", F.sin(lat)
    )


def kmeans_regions(events: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> tuple[DataFrame, DataFrame]:
    """Cluster positioned events into ``k`` regions.

    Returns (regions, homes): regions has (region, center_lat, center_lng,
    events, devices); homes has one row per device with its home region (the
    region holding most of its events, ties to the lower region id), the
    events there and its positioned events overall.
    """
    pts = unit_vector(events.where(has_position()).select("deviceId", "lat", "lng"))
    feats = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="region").fit(feats)
    assigned = model.transform(feats).select("deviceId", F.col("region").cast("int").alias("region"))
    centers = model.clusterCenters()
    rows = []
    for i, c in enumerate(centers):
        x, y, z = (float(v) for v in c)
        norm = math.sqrt(x * x + y * y + z * z) or 1.0
        rows.append((i, math.degrees(math.asin(max(-1.0, min(1.0, z / norm)))), math.degrees(math.atan2(y, x))))
    spark = events.sparkSession
    centre_df = spark.createDataFrame(rows, "region int, center_lat double, center_lng double")
    per_region = assigned.groupBy("region").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("deviceId").alias("devices")
    )
    regions = centre_df.join(per_region, "region", "left").fillna(0, ["events", "devices"])
    per_device = assigned.groupBy("deviceId", "region").agg(F.count(F.lit(1)).alias("region_events"))
    w = Window.partitionBy("deviceId").orderBy(F.col("region_events").desc(), F.col("region").asc())
    homes = per_device.withColumn("_r", F.row_number().over(w)).withColumn(
        "events", F.sum("region_events").over(Window.partitionBy("deviceId"))
    )
    homes = homes.where(F.col("_r") == 1).select(
        "deviceId", F.col("region").alias("home_region"), "region_events", "events"
    )
    return regions, homes
