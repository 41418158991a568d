"""Distinct counts, percentiles and frequent keys, estimated with mergeable sketches.

Each job scans its input once and shuffles only bounded-size sketches. These are merged in two
stages, because on a very large table even one sketch per input partition is too much for one task.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)

from pesoledger.functions.dates import truncate_to_month
from pesoledger.functions.money import sum_or_zero
from pesoledger.operators.stacking import union_with_label
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.schemas import AMOUNT

# Maximum number of buckets that per-partition sketches are merged into in the first stage.
MERGE_BUCKETS = 512

# Distinct counts use 2^14 HyperLogLog buckets, for a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# KLL quantile sketch size, for a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# The frequent-items sketch tracks this many keys, which keeps its error below 0.1% of the rows.
TRACKED_KEYS = 4_096

# Minimum estimated row share to report a key: includes all keys at 1% or more, and none below 0.5%.
FREQUENT_SHARE = 0.0075

SKEW_PRONE_COLUMNS = (
    ("tickets_concierto", "numrut_t"),
    ("prestamo", "libroid"),
    ("asesoria", "cod_empresa"),
)


def approx_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every ticket column."""
    tickets = read_extract(spark, data_dir, "tickets_concierto")
    partial_sketches = _group_by_merge_bucket(tickets).agg(
        count("*").alias("rows"),
        *(count(name).alias(f"{name}_known") for name in tickets.columns),
        *(_distinct_sketch(name).alias(f"{name}_sketch") for name in tickets.columns),
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(col("rows") - col(f"{name}_known")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                "distinct_estimate"
            ),
        )
        for name in tickets.columns
    )
    return partial_sketches.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def approx_ticket_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate ticket amount percentiles per year, for comparison with the bonus tiers.

    Amounts are sketched as integer cents, so every percentile is an amount present in the data.
    """
    tickets = read_extract(spark, data_dir, "tickets_concierto").dropna(
        subset=["fecha_ticket", "monto_ticket"]
    )
    cents = (col("monto_ticket") * 100).cast("long")
    partial_sketches = _group_by_merge_bucket(
        tickets, year("fecha_ticket").alias("sale_year")
    ).agg(
        count("*").alias("tickets"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    ranks = lit([percent / 100 for percent in percents])
    return (
        partial_sketches.groupBy("sale_year")
        .agg(
            F.sum("tickets").alias("tickets"),
            kll_sketch_get_quantile_bigint(merged_sketch, ranks).alias("cents"),
            lit(list(percents)).alias("pct"),
        )
        .select("sale_year", "tickets", inline(arrays_zip("pct", "cents")))
        .withColumn("amount", (col("cents") * Decimal("0.01")).cast(AMOUNT))
        .select("sale_year", "pct", "tickets", "amount")
    )


def approx_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per month and over a rolling twelve-month window.

    The rolling count merges the monthly sketches, so no loan is read or shuffled twelve times.
    """
    loans = read_extract(spark, data_dir, "prestamo").dropna(
        subset=["fecha_inicio", "alumnoid"]
    )
    monthly_sketches = (
        _group_by_merge_bucket(loans, truncate_to_month("fecha_inicio").alias("month"))
        .agg(count("*").alias("loans"), _distinct_sketch("alumnoid").alias("sketch"))
        .groupBy("month")
        .agg(F.sum("loans").alias("loans"), hll_union_agg("sketch").alias("sketch"))
    )
    is_same_month = col("months_on") == 0
    return (
        monthly_sketches.withColumn("months_on", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", col("months_on")).alias("loan_month"))
        .agg(
            F.max(when(is_same_month, col("loans"))).alias("loans"),
            F.max(when(is_same_month, hll_sketch_estimate("sketch"))).alias(
                "month_borrowers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_borrowers"),
        )
        .filter(col("loans").isNotNull())
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: sellers, books and companies with about 1% or more of their table's rows."""
    max_tracked = lit(TRACKED_KEYS)
    partial_sketches = {}
    for table, column in SKEW_PRONE_COLUMNS:
        sketch = call_function("approx_top_k_accumulate", col(column), max_tracked)
        non_null_df = read_extract(spark, data_dir, table).dropna(subset=[column])
        partial_sketches[f"{table}.{column}"] = _group_by_merge_bucket(non_null_df).agg(
            count("*").alias("rows"), sketch.alias("sketch")
        )

    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # Request twice as many keys as could reach the threshold, to allow for overestimates.
    top_keys = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / FREQUENT_SHARE))
    )
    return (
        union_with_label("source_column", partial_sketches)
        .groupBy("source_column")
        .agg(F.sum("rows").alias("rows"), top_keys.alias("top"))
        .select(
            "source_column", "rows", inline("top").alias("key_value", "row_estimate")
        )
        .filter(col("row_estimate") >= col("rows") * FREQUENT_SHARE)
        .drop("rows")
    )


def _group_by_merge_bucket(df: DataFrame, *keys: Column) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        *keys, "lane"
    )


def _distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them to support any column type."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
