"""Fixed record schemas.

Columns keep the names and types of the records the landings write; the order
is the declaration order used everywhere in this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One bus record as a Kafka consumer (or a replay of one) sees it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One parsed access-log line (Common Log Format, nine fields).
ACCESS_LOG = T.StructType(
    [
        T.StructField("ipAddress", T.StringType()),
        T.StructField("clientIdentd", T.StringType()),
        T.StructField("userID", T.StringType()),
        T.StructField("dateTimeString", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("responseCode", T.IntegerType()),
        T.StructField("contentSize", T.LongType()),
    ]
)

# The same with what Combined Log Format adds; both are null in lines without them.
COMBINED_LOG = T.StructType(
    ACCESS_LOG.fields + [T.StructField("referrer", T.StringType()), T.StructField("userAgent", T.StringType())]
)

# One decoded device event; ``time`` is epoch milliseconds.
DEVICE_EVENT = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("deviceId", T.LongType()),
        T.StructField("deviceModel", T.StringType()),
        T.StructField("appName", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

ACCESS_COLUMNS = [f.name for f in ACCESS_LOG.fields]
DEVICE_COLUMNS = [f.name for f in DEVICE_EVENT.fields]
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types, in its order.

    Works on empty and streaming DataFrames alike; columns not in the schema
    are dropped.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
