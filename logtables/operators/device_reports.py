"""Reports over device events: landed rows (with ``event_date``) or freshly decoded ones.

Null app names and models form their own groups; names compare exactly as
stored (case, spaces and Unicode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.functions.device import event_date
from logtables.operators.ranking import top_n_per_group
from logtables.operators.sessions import assign_sessions, previous_in_session

EARTH_RADIUS_KM = 6371.0


def has_position(lat: Column | None = None, lng: Column | None = None) -> Column:
    """Not both coordinates 0.0, and both within their ranges."""
    lat = F.col("lat") if lat is None else lat
    lng = F.col("lng") if lng is None else lng
    return ~((lat == 0.0) & (lng == 0.0)) & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)


def daily_active(events: DataFrame) -> DataFrame:
    """Distinct devices and events per (event_date, appName)."""
    return events.groupBy("event_date", "appName").agg(
        F.count_distinct("deviceId").alias("devices"), F.count(F.lit(1)).alias("events")
    )


def model_share(events: DataFrame) -> DataFrame:
    """Distinct devices per (appName, deviceModel) and their share of the app's devices."""
    pairs = events.select("appName", "deviceModel", "deviceId").distinct()
    per_model = pairs.groupBy("appName", "deviceModel").agg(F.count(F.lit(1)).alias("devices"))
    per_app = events.groupBy(F.col("appName").alias("_app")).agg(F.count_distinct("deviceId").alias("_app_devices"))
    df = per_model.join(per_app, per_model["appName"].eqNullSafe(per_app["_app"]))
    return df.select(
        "appName", "deviceModel", "devices", (F.col("devices") / F.col("_app_devices")).alias("share")
    )


def position_quality(events: DataFrame) -> DataFrame:
    """Per app: events, events without a position, out-of-range positions, zero times."""
    lat, lng = F.col("lat"), F.col("lng")
    return events.groupBy("appName").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when((lat == 0.0) & (lng == 0.0), 1)).alias("no_position"),
        F.count(F.when(~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0), 1)).alias("out_of_range"),
        F.count(F.when(F.col("time") == 0, 1)).alias("zero_time"),
    )


def geo_grid_density(events: DataFrame) -> DataFrame:
    """Events and distinct devices per (event_date, one-degree cell)."""
    df = events.where(has_position())
    return df.groupBy(
        "event_date",
        F.floor("lat").cast("int").alias("cell_lat"),
        F.floor("lng").cast("int").alias("cell_lng"),
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("deviceId").alias("devices"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def travel_distance(events: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Kilometres moved per (deviceId, event_date) between consecutive positioned events.

    Exact repeat rows count once; rows are ordered by time, then lat, then lng.
    Consecutive rows are paired inside hourly slices in parallel, so a device
    sending a large share of all events is not one task per day.
    """
    df = events.where(has_position() & (F.col("time") != 0)).distinct()
    df = df.select("deviceId", "event_date", "time", "lat", "lng").withColumn("_pos", F.struct("lat", "lng"))
    df = previous_in_session(df, ["deviceId", "event_date"], "time", "_pos", gap=1 << 62, bucket=bucket_ms, order=["lat", "lng"])
    prev = F.col("_prev_value")
    step = F.when(prev.isNotNull(), haversine_km(prev["lat"], prev["lng"], F.col("lat"), F.col("lng")))
    return df.groupBy("deviceId", "event_date").agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km")
    )


def app_sessions(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions per (deviceId, appName): events more than ``gap_ms`` apart start a new one.

    Events are first added up in slices of time no longer than the gap, which no
    session boundary can cut. However many events one device sends, only a row
    per slice is left of them when its slices are put in order.
    """
    df = events.where(F.col("appName").isNotNull() & (F.col("time") != 0))
    # Null stands for the one slice that would begin below the least long.
    begin = F.try_subtract("time", F.pmod("time", F.lit(max(gap_ms, 1))))
    df = df.groupBy("deviceId", "appName", begin.alias("_slice")).agg(
        F.min("time").alias("time"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("events")
    )
    df = assign_sessions(df, ["deviceId", "appName"], "time", gap_ms, until="_last")
    # The last slice of a session has its running count in full; a hash table of sessions would take more memory.
    session = ["deviceId", "appName", "session_start"]
    w = Window.partitionBy(*session).orderBy("time")
    ends = F.lead("time").over(w).isNull().alias("_ends")
    df = df.select(*session, F.col("_last").alias("session_end"), F.sum("events").over(w).alias("events"), ends)
    return df.where("_ends").drop("_ends")


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the devices first seen each day, how many are active each following day."""
    active = events.where(F.col("time") != 0).select("deviceId", "event_date").distinct()
    first = active.groupBy("deviceId").agg(F.min("event_date").alias("cohort_day"))
    df = active.join(first, "deviceId")
    out = df.groupBy("cohort_day", F.datediff("event_date", "cohort_day").cast("int").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    return out.join(sizes, "cohort_day").select("cohort_day", "day_offset", "devices", "cohort_size")


def top_apps_per_day(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` apps with the most events per day, with their distinct devices."""
    counts = events.where(F.col("appName").isNotNull()).groupBy("event_date", "appName").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("deviceId").alias("devices")
    )
    order = [F.col("events").desc(), F.col("appName").asc()]
    ranked = top_n_per_group(counts, ["event_date"], order, n)
    return ranked.select("event_date", "rank", "appName", "events", "devices")


def approx_distinct_devices_per_app(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per app, with exact event counts."""
    return events.groupBy("appName").agg(
        F.approx_count_distinct("deviceId", rsd).alias("devices"), F.count(F.lit(1)).alias("events")
    )


def app_pair_co_usage(events: DataFrame) -> DataFrame:
    """Devices using both apps of each unordered pair of different apps.

    Devices are first reduced to their distinct (device, app) rows, so the
    self-join on deviceId pairs apps, not events.
    """
    apps = events.where(F.col("appName").isNotNull()).select("deviceId", "appName").distinct()
    a = apps.select("deviceId", F.col("appName").alias("app_a"))
    b = apps.select("deviceId", F.col("appName").alias("app_b"))
    pairs = a.join(b, "deviceId").where(F.col("app_a") < F.col("app_b"))
    return pairs.groupBy("app_a", "app_b").agg(F.count(F.lit(1)).alias("devices"))


def events_per_day(decoded: DataFrame) -> DataFrame:
    """Events and distinct devices per ``event_day`` of decoded events."""
    return decoded.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("deviceId").alias("devices")
    )


def events_by_zone_day(decoded: DataFrame) -> DataFrame:
    """Events and zero-time events per ``event_day`` (computed in the chosen zone)."""
    return decoded.groupBy(F.col("event_day").alias("tz_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("time") == 0, 1)).alias("zero_time")
    )


def late_events(decoded: DataFrame) -> DataFrame:
    """Decoded events per (UTC event date, UTC arrival date) with the days between."""
    df = decoded.select(event_date(F.col("time")).alias("event_date"), F.to_date("timestamp").alias("arrival_date"))
    return df.groupBy("event_date", "arrival_date").agg(F.count(F.lit(1)).alias("events")).select(
        "event_date",
        "arrival_date",
        F.datediff("arrival_date", "event_date").cast("int").alias("days_late"),
        "events",
    )
