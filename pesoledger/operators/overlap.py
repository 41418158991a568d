"""Compute the peak number of concurrent intervals per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct

from pesoledger.functions.dates import to_epoch_seconds
from pesoledger.functions.money import truncated_quotient
from pesoledger.operators.skew import find_hot_keys, null_safe_isin


def peak_overlap(
    intervals_df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each key's ``peak`` concurrency and ``peak_at``, the time it was first reached.

    Intervals are half-open, ``[start, end)``, and must end after they start. A null end means the
    interval is open-ended. A running sum of +1 per start and -1 per end avoids a self-join. Events
    for hot keys are split into hourly buckets that are summed from zero in parallel, then offset
    by the net change of the preceding buckets.
    """
    endpoints = stack(lit(2), start_col, lit(1), end_col, lit(-1)).alias(
        "instant", "change"
    )
    events_df = intervals_df.select(key, endpoints).filter(col("instant").isNotNull())
    is_hot = null_safe_isin(key, find_hot_keys(intervals_df, key))
    hour_bucket = truncated_quotient(to_epoch_seconds("instant"), lit(3600))
    hot_events_df = (
        events_df.filter(is_hot)
        .groupBy(key, "instant")
        .agg(F.sum("change").alias("change"), hour_bucket.alias("piece"))
    )
    timelines_df = events_df.filter(~is_hot).unionByName(
        hot_events_df, allowMissingColumns=True
    )

    # Ends sort before starts, so adjacent intervals do not count as overlapping.
    running_window = (
        Window.partitionBy(key, "piece")
        .orderBy("instant", "change")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Depth is the negated concurrency, so the minimum struct is the peak at its earliest timestamp.
    earliest_peak = F.min(struct("depth", "instant")).alias("top")
    buckets_df = (
        timelines_df.withColumn("depth", -F.sum("change").over(running_window))
        .groupBy(key, "piece")
        .agg(F.sum("change").alias("net"), earliest_peak)
    )
    bucket_offset = F.sum("net").over(Window.partitionBy(key).orderBy("piece")) - col(
        "net"
    )
    return (
        buckets_df.select(
            key, (col("top.depth") - bucket_offset).alias("depth"), "top.instant"
        )
        .groupBy(key)
        .agg(earliest_peak)
        .select(
            key, (-col("top.depth")).alias("peak"), col("top.instant").alias("peak_at")
        )
    )
