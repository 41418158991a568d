"""Audits for consulting data issues that affect eligibility for raises and loyalty offers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pesoledger.functions.dates import REPORT_DATE
from pesoledger.functions.money import TOTAL_TYPE
from pesoledger.functions.text import empty_to_null
from pesoledger.reports.companies import PREMIUM_THRESHOLD
from pesoledger.reports.fees import read_ended_engagements
from pesoledger.reports.raises import raise_reference_month, raise_percent
from pesoledger.sources.extracts import read_extract


def repeated_engagement_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Compare raises before and after deduplication for professionals with duplicate engagements.

    Engagements have no primary key, so a row recorded twice counts twice toward the raise.
    """
    engagements = read_ended_engagements(spark, data_dir, raise_reference_month(as_of))
    occurrences = col("count")
    return (
        engagements.filter(col("id_profesional").isNotNull())
        .groupBy(*engagements.columns)
        .count()
        .groupBy("id_profesional")
        .agg(
            F.sum(occurrences - 1).alias("repeats"),
            F.sum(col("honorario") * occurrences).cast(TOTAL_TYPE).alias("booked_fees"),
            F.sum("honorario").alias("distinct_fees"),
        )
        .filter(col("repeats") > 0)
        .withColumn("booked_raise_pct", raise_percent("booked_fees"))
        .withColumn("distinct_raise_pct", raise_percent("distinct_fees"))
    )


def company_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple client companies, which the loyalty view groups together.

    ``premium_by_merger`` flags names that reach the premium tier although no single company does.
    """
    engagement_counts = (
        read_extract(spark, data_dir, "asesoria").groupBy("cod_empresa").count()
    )
    total_count = F.sum("count")
    max_count = F.max("count")
    return (
        read_extract(spark, data_dir, "empresa")
        .join(engagement_counts, "cod_empresa")
        .groupBy(empty_to_null("nomempresa").alias("nomempresa"))
        .agg(
            count("*").alias("companies"),
            total_count.alias("engagements"),
            max_count.alias("most_of_one"),
            (
                (total_count > PREMIUM_THRESHOLD) & (max_count <= PREMIUM_THRESHOLD)
            ).alias("premium_by_merger"),
        )
        .filter(col("companies") > 1)
    )
