"""Batch report jobs over the landed tables and the raw bus records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.operators import access_reports as ar
from logtables.operators import bus_reports as br
from logtables.operators import device_reports as dr
from logtables.operators.parsing import access_rejects, device_rejects, parse_access_records, parse_device_records
from logtables.schemas import ACCESS_COLUMNS
from logtables.session import prepare
from logtables.sources.tables import read_table


def _landed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "weblog_landed")


def _landed_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "device_landed")


def _records(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    prepare(spark)
    dfs = [read_table(spark, tables_dir, n) for n in names]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def parsed_access_records(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """All weblog topics parsed as the access-log landing parses them (bad lines dropped)."""
    records = br.select_weblog(_records(spark, tables_dir, "weblog_records"))
    return parse_access_records(records, keep=keep)


def decoded_device_records(spark: SparkSession, tables_dir: str, tz: str = "UTC", keep=()) -> DataFrame:
    """The device topic decoded as the device landing decodes it in drop mode."""
    records = _records(spark, tables_dir, "device_records")
    return parse_device_records(records, on_error="drop", tz=tz, keep=keep)


# Landed access logs.
def access_method_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.method_status_summary(_landed_logs(spark, tables_dir))


def requests_per_hour_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.requests_per_hour_by_status(_landed_logs(spark, tables_dir))


def top_endpoints(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ar.top_endpoints(_landed_logs(spark, tables_dir), n)


def top_clients_by_bytes(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return ar.top_clients_by_bytes(_landed_logs(spark, tables_dir), n)


def error_rate_by_path(spark: SparkSession, tables_dir: str, min_requests: int = 100) -> DataFrame:
    return ar.error_rate_by_path(_landed_logs(spark, tables_dir), min_requests)


def status_class_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.status_class_daily_mix(_landed_logs(spark, tables_dir))


def distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.distinct_clients_per_day(_landed_logs(spark, tables_dir))


def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.approx_distinct_clients_per_day(_landed_logs(spark, tables_dir))


def size_median_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.size_median_by_status(_landed_logs(spark, tables_dir))


def approx_size_quantiles_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.approx_size_quantiles_by_method(_landed_logs(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return ar.client_sessions(_landed_logs(spark, tables_dir), gap_minutes)


def traffic_rollup_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.traffic_rollup_day_hour(_landed_logs(spark, tables_dir))


def traffic_cube_method_status_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.traffic_cube_method_status_protocol(_landed_logs(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.user_activity_summary(_landed_logs(spark, tables_dir))


def new_vs_returning_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.new_vs_returning_clients(_landed_logs(spark, tables_dir))


def rolling_24h_requests_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.rolling_24h_requests_by_path(_landed_logs(spark, tables_dir))


def daily_client_rank(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ar.daily_client_rank(_landed_logs(spark, tables_dir), n)


def bytes_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.bytes_by_extension(_landed_logs(spark, tables_dir))


def subnet_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.subnet_traffic(_landed_logs(spark, tables_dir))


def hourly_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.hourly_traffic_anomalies(_landed_logs(spark, tables_dir))


def typed_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.typed_request_times(_landed_logs(spark, tables_dir))


# Landed device events.
def device_daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.daily_active(_landed_devices(spark, tables_dir))


def device_model_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.model_share(_landed_devices(spark, tables_dir))


def device_position_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.position_quality(_landed_devices(spark, tables_dir))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.geo_grid_density(_landed_devices(spark, tables_dir))


def device_travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.travel_distance(_landed_devices(spark, tables_dir))


def device_app_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    return dr.app_sessions(_landed_devices(spark, tables_dir), gap_ms)


def device_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.retention_cohorts(_landed_devices(spark, tables_dir))


def top_apps_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return dr.top_apps_per_day(_landed_devices(spark, tables_dir), n)


def approx_distinct_devices_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.approx_distinct_devices_per_app(_landed_devices(spark, tables_dir))


def app_pair_co_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.app_pair_co_usage(_landed_devices(spark, tables_dir))


# Decoded device records.
def device_events_per_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return dr.events_per_day(decoded_device_records(spark, tables_dir, tz))


def device_events_by_zone_day(spark: SparkSession, tables_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    return dr.events_by_zone_day(decoded_device_records(spark, tables_dir, tz))


def late_device_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.late_events(decoded_device_records(spark, tables_dir, keep=["timestamp"]))


def days_touched_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.days_touched(decoded_device_records(spark, tables_dir, keep=["timestamp"]))


# Raw bus records and positions.
def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.offset_ranges(_records(spark, tables_dir, "weblog_records", "device_records"))


def envelope_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.envelope_quality(_records(spark, tables_dir, "weblog_records", "device_records"))


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.dedupe_positions(_records(spark, tables_dir, "weblog_records"))


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.duplicate_payloads(_records(spark, tables_dir, "weblog_records", "device_records"))


def hot_key_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return br.hot_keys(_records(spark, tables_dir, "weblog_records", "device_records"), n)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.partition_skew(_records(spark, tables_dir, "weblog_records", "device_records"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir, "weblog_records", "device_records")
    return br.consumer_lag(records, read_table(spark, tables_dir, "consumer_offsets"))


def consumer_time_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between the newest record and the record each landing group resumes at."""
    records = _records(spark, tables_dir, "weblog_records", "device_records")
    return br.consumer_time_lag(records, read_table(spark, tables_dir, "consumer_offsets"))


def latest_committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return br.latest_commits(read_table(spark, tables_dir, "consumer_offsets"))


def committed_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions from which each landing group's live stream would restart, as its source takes them."""
    records = _records(spark, tables_dir, "weblog_records").unionByName(_records(spark, tables_dir, "device_records"))
    return br.committed_start_positions(records, read_table(spark, tables_dir, "consumer_offsets"))


def sample_access_records(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return br.sample_records(_records(spark, tables_dir, "weblog_records"), fraction, seed)


def landing_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    weblog = _records(spark, tables_dir, "weblog_records")
    device = _records(spark, tables_dir, "device_records")
    return br.landing_volume(weblog, device)


def rejected_lines_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected access lines and device messages per day, topic and reason: parser health over time."""
    weblog = br.select_weblog(_records(spark, tables_dir, "weblog_records"))
    device = br.select_device(_records(spark, tables_dir, "device_records"))
    return br.rejects_per_day(access_rejects(weblog, keep=["timestamp"]), device_rejects(device, keep=["timestamp"]))


def late_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.late_lines(parsed_access_records(spark, tables_dir, keep=["topic", "timestamp"]))


def reconcile_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose copy count differs between the parsed bus records and the landed table."""
    bus = parsed_access_records(spark, tables_dir).withColumn("_landed", F.lit(False))
    landed = _landed_logs(spark, tables_dir).select(*ACCESS_COLUMNS, F.lit(True).alias("_landed"))
    is_landed = F.col("_landed")
    df = ar.count_copies(bus.unionByName(landed), bus_copies=~is_landed, landed_copies=is_landed)
    return df.where(F.col("bus_copies") != F.col("landed_copies"))


def device_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of device messages and how often they appear and are null."""
    return br.message_key_report(br.select_device(_records(spark, tables_dir, "device_records")))
