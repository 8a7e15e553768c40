"""Heavy hitters in one bounded-memory pass.

Each Spark task keeps a Misra-Gries summary of at most ``k`` counters over its
rows, fed one Arrow batch at a time: the batch's counts are added to the
counters and, when more than ``k`` remain, the (k+1)-th largest count is
subtracted from all of them and non-positive counters are dropped. Summaries of
all tasks are then added per key. Each estimate undercounts the true count by at
most N / (k + 1), N being the number of rows, and a task never holds more than
``k`` counters plus one batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the per-task summary code with the job itself, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(values: DataFrame, column: str, k: int) -> DataFrame:
    """Per-task summaries: (item, count) rows, plus one row per task holding its row count.

    The row-count row has a null ``item`` and ``is_total`` set.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            col = pdf[column]
            rows += len(col)
            batch = col.value_counts(dropna=False)
            counters = _reduce(counters.add(batch, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64"), "is_total": False})
        total = pd.DataFrame({"item": [None], "count": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    schema = "item string, count long, is_total boolean"
    return values.select(F.col(column).cast("string").alias(column)).mapInPandas(summarize, schema)


def heavy_hitters(values: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all rows, with estimated counts and shares.

    ``error`` bounds the undercount as a share of all rows (k = ceil(1 / error)
    counters per task). An item is returned when its estimate reaches
    (``support`` - ``error``) N, so no item with ``support`` N rows is missed,
    and none below that threshold can appear. The data is read once; the
    per-task summaries (at most k rows each) are kept for the final sums, and
    only the total row count, one number, comes back to the driver.
    """
    k = int(-(-1 // error))
    summaries = misra_gries(values, column, k).persist()
    n = summaries.where("is_total").agg(F.sum("count")).collect()[0][0] or 0
    est = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("est"))
    df = est.where(F.col("est") >= F.lit((support - error) * n))
    return df.select(
        F.col("item").alias(column),
        F.col("est").alias("est_requests"),
        (F.col("est") / F.lit(float(n) if n else None)).alias("est_share"),
    )
