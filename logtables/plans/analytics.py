"""Analytical jobs: heavy hitters, graph analyses, clustering and free SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables import catalog
from logtables.functions.access import request_path, request_time
from logtables.operators.clustering import kmeans_regions
from logtables.operators.graph import bipartite_components, pagerank
from logtables.operators.sessions import previous_in_session
from logtables.operators.sketches import heavy_hitters
from logtables.plans.reports import parsed_access_records
from logtables.session import prepare
from logtables.sources.tables import read_table

# The flagship report, run when no other SQL text is given.
METHOD_STATUS_SQL = """
SELECT method, responseCode, count(*) AS requests, CAST(sum(contentSize) AS BIGINT) AS bytes
FROM logs GROUP BY method, responseCode
"""


def heavy_hitter_clients(spark: SparkSession, tables_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Client addresses sending at least ``support`` of all parsed requests, from one sketch pass."""
    return heavy_hitters(parsed_access_records(spark, tables_dir).select("ipAddress"), "ipAddress", support, error)


def linked_users(logs: DataFrame) -> DataFrame:
    """User names clustered through shared client addresses, transitively.

    Returns (userID, component, users, addresses): the component is named by
    its least user name; users and addresses count its members.
    """
    links = logs.where(F.col("userID") != "-").select("userID", "ipAddress").distinct()
    labels = bipartite_components(links, "userID", "ipAddress")
    users = labels.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    addresses = links.join(labels, "userID").groupBy("component").agg(F.count_distinct("ipAddress").alias("addresses"))
    return labels.join(users, "component").join(addresses, "component").select("userID", "component", "users", "addresses")


def linked_users_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return linked_users(read_table(spark, tables_dir, "weblog_landed"))


def path_transitions(logs: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """Weighted path-to-path transitions inside client sessions, and all session paths.

    Within a session rows are ordered by request time, then endpoint; each
    consecutive pair with different paths adds 1 to the edge's weight.
    """
    df = logs.withColumn("request_time", request_time(F.col("dateTimeString"))).where(F.col("request_time").isNotNull())
    df = df.select("ipAddress", "endpoint", request_path(F.col("endpoint")).alias("path"), F.unix_micros("request_time").alias("_t"))
    df = previous_in_session(
        df, ["ipAddress"], "_t", "path", gap_minutes * 60 * 1_000_000, bucket_seconds * 1_000_000, order=["endpoint"]
    )
    edges = df.where(F.col("_prev_value").isNotNull() & (F.col("_prev_value") != F.col("path")))
    edges = edges.groupBy(F.col("_prev_value").alias("src"), F.col("path").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    nodes = df.select(F.col("path").alias("node")).distinct()
    return edges, nodes


def endpoint_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of paths over the transitions visitors make between them."""
    prepare(spark)
    edges, nodes = path_transitions(read_table(spark, tables_dir, "weblog_landed"))
    return pagerank(edges, nodes, damping).select(F.col("node").alias("path"), "score", "out_edges")


def kmeans_device_locations(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Each device's home region among ``k`` k-means regions of positioned events.

    Columns: deviceId, home_region, center_lat, center_lng (the region's
    centre), region_events (the device's events there) and events (its
    positioned events overall).
    """
    prepare(spark)
    regions, homes = kmeans_regions(read_table(spark, tables_dir, "device_landed"), k)
    centres = regions.select(F.col("region").alias("home_region"), "center_lat", "center_lng")
    return homes.join(F.broadcast(centres), "home_region").select(
        "deviceId", "home_region", "center_lat", "center_lng", "region_events", "events"
    )


def sql_query(spark: SparkSession, tables_dir: str, text: str = METHOD_STATUS_SQL, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over the landed tables.

    Registers views ``weblog_landed`` and ``device_landed`` over the stored
    tables, and ``logs`` as another name for the access-log table.
    """
    prepare(spark)
    path = f"{tables_dir.rstrip('/')}/weblog_landed.parquet"
    catalog.register_view(spark, "weblog_landed", path)
    catalog.register_view(spark, "logs", path)
    catalog.register_view(spark, "device_landed", f"{tables_dir.rstrip('/')}/device_landed.parquet")
    return catalog.query(spark, text, args)
