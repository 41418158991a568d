"""Aliases for tables and views, so that readers do not need to know who owns them.

An alias is a view that stores no data and resolves its target on every read. A private alias is
scoped to the session that created it. A public alias, created by ``Warehouse.publish``, is stored
in the catalog and lasts as long as the catalog does.
"""

from pyspark.sql import DataFrame, SparkSession

from pesoledger.sources.catalog import quoted, refresh_and_read

PUBLIC = "public"


def publish_private(spark: SparkSession, alias: str, target: str) -> None:
    """Create or replace a session-scoped alias for ``target``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quoted(alias)} AS TABLE {quoted(target)}"
    )


def create_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session with this session's current SQL config but none of its temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def create_cost_based_session(spark: SparkSession) -> SparkSession:
    """Create a reader session with cost-based optimisation and join reordering enabled."""
    session = create_reader_session(spark)
    session.conf.set("spark.sql.cbo.enabled", True)
    session.conf.set("spark.sql.cbo.joinReorder.enabled", True)
    return session


def read_public(spark: SparkSession, alias: str, namespace: str = PUBLIC) -> DataFrame:
    """Refresh a public alias and return its current rows."""
    return refresh_and_read(spark, f"{namespace}.{alias}")
