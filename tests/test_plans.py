"""Physical plans: built-in expressions only, pruned scans, partition pruning on landed reads."""
from pyspark.sql import types as T

from logtables.plans import reports
from logtables.schemas import ACCESS_LOG, ENVELOPE


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_stay_in_the_jvm(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (reports.parsed_access_records(spark, tables), reports.decoded_device_records(spark, tables)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "*(" in text


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    df = reports.access_method_status_summary(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<method:string,responseCode:int,contentSize:bigint>" in text


def test_reconcile_landing_counts_both_sides_in_one_shuffle(spark, scratch):
    line = '10.0.0.{} - - [09/Mar/2025:07:08:41 +0000] "GET /{} HTTP/1.1" 200 5'
    lines = [line.format(1, "a")] * 2 + [line.format(1, "b")] * 3 + [line.format(2, "a"), "not a log line", None]
    records = [(None, v and v.encode(), "weblog.api", 0, i, None, 0) for i, v in enumerate(lines)]
    spark.createDataFrame(records, ENVELOPE).write.parquet(f"{scratch}/weblog_records.parquet")

    def row(ip, endpoint):
        return ip, "-", "-", "09/Mar/2025:07:08:41 +0000", "GET", endpoint, "HTTP/1.1", 200, 5

    landed = [row("10.0.0.1", "/a")] * 2 + [row("10.0.0.1", "/b"), row("10.0.0.3", "/a")] + [row(None, "/a")] * 2
    spark.createDataFrame(landed, ACCESS_LOG).write.parquet(f"{scratch}/weblog_landed.parquet")
    df = reports.reconcile_landing(spark, scratch)
    text = plan_text(df)
    assert text.count("Exchange") == 1 and "Join" not in text
    assert {tuple(r) for r in df.collect()} == {
        (*row("10.0.0.1", "/b"), 3, 1), (*row("10.0.0.2", "/a"), 1, 0), (*row("10.0.0.3", "/a"), 0, 1), (*row(None, "/a"), 0, 2)
    }
