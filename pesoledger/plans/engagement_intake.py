"""Incremental ingestion of consulting engagement deliveries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pesoledger.functions.dates import REPORT_DATE, Period, timestamp_ntz_lit
from pesoledger.functions.money import TOTAL_TYPE, null_to_zero
from pesoledger.reports.companies import LOYALTY_VIEW, publish_loyalty
from pesoledger.reports.fees import SUMMARY_MONTH
from pesoledger.sources.arrivals import DeliveryTracker
from pesoledger.sources.catalog import resolve_dependencies
from pesoledger.sources.warehouse import Warehouse


def engagement_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    month: int = SUMMARY_MONTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate new or modified engagement files and return a report of all deliveries.

    Invalid files are rejected and left in place. The first run publishes the loyalty view over the
    accepted files, and the view picks up later files without being republished. The report
    includes each delivery's fees for the given ``month`` of the previous year.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tracker = DeliveryTracker(warehouse, data_dir, "asesoria")
    tracker.take_in()
    if tracker.view not in resolve_dependencies(
        spark, f"{warehouse.public}.{LOYALTY_VIEW}"
    ):
        publish_loyalty(
            warehouse, warehouse.guarded_extract(data_dir, "empresa"), tracker.view
        )
    return delivery_report(tracker, Period.month(as_of.year - 1, month))


def delivery_report(tracker: DeliveryTracker, period: Period) -> DataFrame:
    """Return each delivery's latest validation run, an error if any, and accepted-file metrics.

    The metrics are the row count, the end date range, whether that range overlaps ``period``, and
    the fees for engagements ending in ``period``. All are null if every file was rejected.
    """

    def null_if_rejected(value: Column) -> Column:
        return when(col("problem").isNull(), value)

    end_date_range = col("ranges")["fin_asesoria"]
    deliveries_df = (
        tracker.register()
        .groupBy("delivery")
        .agg(
            F.max("checked_in").alias("intake_run"),
            F.min("problem").alias("problem"),
            F.min("missing_column").alias("missing_column"),
            F.sum(null_if_rejected(col("row_count"))).alias("row_count"),
            F.min(null_if_rejected(end_date_range["least"])).alias("first_end"),
            F.max(null_if_rejected(end_date_range["greatest"])).alias("last_end"),
        )
    )
    fees_df = (
        tracker.read_period("fin_asesoria", period)
        .groupBy("delivery")
        .agg(F.sum("honorario").alias("fees"))
    )
    is_accepted = col("row_count").isNotNull()
    overlaps_period = (col("first_end") < timestamp_ntz_lit(period.end)) & (
        col("last_end") >= timestamp_ntz_lit(period.start)
    )
    return deliveries_df.join(fees_df, "delivery", "left").select(
        *deliveries_df.columns,
        when(is_accepted, coalesce(overlaps_period, lit(False))).alias("meets_month"),
        when(is_accepted, null_to_zero("fees")).cast(TOTAL_TYPE).alias("month_fees"),
    )
