"""Loyalty tier reports for consulting clients.

Engagements are pre-aggregated per company before joining to the company table, so a high-volume
client contributes only one row and cannot skew the join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from pesoledger.functions.dates import REPORT_DATE, Period
from pesoledger.operators.sorting import ascending
from pesoledger.reports.fees import read_ended_engagements
from pesoledger.sources.catalog import quoted
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse

LOYALTY_VIEW = "company_loyalty"

# Companies with more than this many engagements are premium. Each tier has a label and an offer.
PREMIUM_THRESHOLD = 5
PREMIUM = "CLIENTE PREMIUM"
PREMIUM_OFFER = "1 ASESORIA GRATIS"
ORDINARY = "CLIENTE"
ORDINARY_OFFER = "1 ASESORIA 30% DESCUENTO"

# Groups by company name, so companies with the same name are merged. The mean fee is rounded
# half up using integer division.
LOYALTY_QUERY = f"""
WITH per_company AS (
    SELECT cod_empresa, count(*) AS engagements, count(honorario) AS priced, sum(honorario) AS fees
    FROM {{engagements}}
    GROUP BY cod_empresa
), per_name AS (
    SELECT nullif(nomempresa, '') AS name, sum(engagements) AS engagements,
        sum(fees) * 2 div sum(priced) AS halves
    FROM {{companies}}
    JOIN per_company USING (cod_empresa)
    GROUP BY nullif(nomempresa, '')
)
SELECT name AS nomempresa, engagements, halves - halves div 2 AS mean_fee,
    if(engagements > {PREMIUM_THRESHOLD}, '{PREMIUM}', '{ORDINARY}') AS tier,
    if(engagements > {PREMIUM_THRESHOLD}, '{PREMIUM_OFFER}', '{ORDINARY_OFFER}') AS offer
FROM per_name
"""


def loyalty_tier(count_col: str) -> Column:
    """Return the loyalty tier for an engagement count, or null if there are no engagements."""
    count = col(count_col)
    return when(count > PREMIUM_THRESHOLD, PREMIUM).when(count > 0, ORDINARY)


def publish_loyalty(
    warehouse: Warehouse, companies_table: str, engagements_table: str
) -> str:
    """Create and publish the loyalty view over the given tables and return its public name."""
    view = warehouse.create_view(
        LOYALTY_VIEW,
        LOYALTY_QUERY,
        companies=companies_table,
        engagements=engagements_table,
    )
    return warehouse.publish(LOYALTY_VIEW, view)


def company_loyalty(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view of client tiers and offers and read it sorted by company name."""
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts = (
        warehouse.guarded_extract(data_dir, table) for table in ("empresa", "asesoria")
    )
    view_name = publish_loyalty(warehouse, *extracts)
    return spark.table(quoted(view_name)).orderBy(ascending("nomempresa"))


def company_tier_changes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return companies whose tier, computed per year, changed between the last two full years.

    New and churned clients are included, with a null tier for the year without engagements.
    """
    is_last_year = Period.year(as_of.year - 1).holds("fin_asesoria")
    changes = (
        read_ended_engagements(
            spark, data_dir, Period.years(as_of.year - 2, as_of.year - 1)
        )
        .groupBy("cod_empresa")
        .agg(
            count_if(~is_last_year).alias("earlier_count"),
            count_if(is_last_year).alias("later_count"),
        )
        .withColumn("earlier_tier", loyalty_tier("earlier_count"))
        .withColumn("later_tier", loyalty_tier("later_count"))
        .filter(~col("earlier_tier").eqNullSafe(col("later_tier")))
    )
    company_names = read_extract(spark, data_dir, "empresa").select(
        "cod_empresa", "nomempresa"
    )
    return company_names.join(changes, "cod_empresa")
