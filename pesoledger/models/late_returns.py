"""Predict the probability that a loan is returned late.

The log-odds are the sum of an intercept and one weight each for the loan duration, the borrower's
study programme and the borrower. Each factor is fitted to the residuals of the previous factors and
shrunk according to its between-level variance, so an uninformative factor gets no weight. Fitting
scans the loans once and does not need to one-hot encode the borrowers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    try_divide,
)

from pesoledger.functions.dates import truncate_to_day, timestamp_ntz_lit
from pesoledger.functions.money import null_to_zero, sum_or_zero
from pesoledger.operators.skew import join_parent
from pesoledger.operators.stacking import union_with_label
from pesoledger.reports.loans import is_returned_late
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.scratch import materialise
from pesoledger.sources.tables import StoredTable
from pesoledger.sources.warehouse import Warehouse

# Pseudo-count used to smooth each loan duration's late rate towards the overall rate.
PRIOR_LOANS = 2


def late_return_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 7, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on the loans returned before ``cutoff``, store the model, and score later loans."""
    model = (warehouse or Warehouse.scratch(spark)).table("late_return_model")
    customers_df = read_extract(spark, data_dir, "cliente")
    loans_df = read_extract(spark, data_dir, "prestamo").filter(
        col("fecha_termino").isNotNull()
    )
    start_ts = col("fecha_inicio")
    return_ts = col("fecha_entrega")

    train_df = loans_df.filter(
        (start_ts < timestamp_ntz_lit(cutoff)) & (return_ts < timestamp_ntz_lit(cutoff))
    )
    model.replace_parts(fit_risk(train_df, customers_df), col("factor"))
    return score_risk(
        loans_df.filter(start_ts >= timestamp_ntz_lit(cutoff)), customers_df, model
    ).select("prestamoid", is_returned_late().alias("was_late"), "risk")


def fit_risk(returned_loans_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Fit the model and return it as rows of ``factor``, ``level`` and ``weight``."""
    counts_df = returned_loans_df.groupBy(
        "alumnoid", _loan_duration_days().alias("length")
    ).agg(count("*").alias("loans"), count_if(is_returned_late()).alias("late"))
    train_df = materialise(
        counts_df.join(_get_student_programmes(customers_df), "alumnoid", "left")
    )

    (overall_rate,) = train_df.agg(
        (sum_or_zero("late") + 0.5) / (sum_or_zero("loans") + 1)
    ).first()
    intercept = _logit(lit(overall_rate))
    rate = (F.sum("late") + PRIOR_LOANS * overall_rate) / (F.sum("loans") + PRIOR_LOANS)
    length_weights_df = materialise(
        train_df.groupBy(col("length").alias("level")).agg(
            (_logit(rate) - intercept).alias("weight")
        )
    )

    scored_df = _add_weights(
        train_df.withColumn("log_odds", intercept),
        "length",
        length_weights_df,
        "alumnoid",
    )
    programme_weights_df = _fit_shrunk_weights(scored_df, "carreraid")
    scored_df = _add_weights(scored_df, "carreraid", programme_weights_df, "alumnoid")
    weights_by_factor = {
        "base": train_df.sparkSession.range(1)
        .toDF("level")
        .withColumn("weight", intercept),
        "length": length_weights_df,
        "carreraid": programme_weights_df,
        "alumnoid": _fit_shrunk_weights(scored_df, "alumnoid"),
    }
    return union_with_label("factor", weights_by_factor)


def score_risk(
    loans_df: DataFrame, customers_df: DataFrame, model: StoredTable
) -> DataFrame:
    """Add a ``risk`` column to the loans. Levels unseen in training get zero weight."""
    # Pre-aggregate the programme and borrower weights so the loans are shuffled at most once.
    students_df = _get_student_programmes(customers_df).withColumn("log_odds", lit(0.0))
    borrower_weights_df = (
        _add_weights(students_df, "carreraid", model.read(["carreraid"]), "alumnoid")
        .select(col("alumnoid").alias("level"), col("log_odds").alias("weight"))
        .union(model.read(["alumnoid"]).select("level", "weight"))
        .groupBy("level")
        .agg(F.sum("weight").alias("weight"))
    )
    intercept = model.read(["base"]).select("weight").scalar()
    scored_df = loans_df.withColumns(
        {"length": _loan_duration_days(), "log_odds": intercept}
    )
    scored_df = _add_weights(scored_df, "length", model.read(["length"]), "prestamoid")
    scored_df = _add_weights(scored_df, "alumnoid", borrower_weights_df, "prestamoid")
    return scored_df.select(*loans_df.columns, _sigmoid(col("log_odds")).alias("risk"))


def _fit_shrunk_weights(scored_df: DataFrame, factor: str) -> DataFrame:
    """Fit empirical Bayes weights from each level's residual late count and its variance.

    ``prior_var`` is the variance of the true weights, estimated from the overdispersion of the
    residuals.
    """
    probability = _sigmoid(col("log_odds"))
    loan_count = col("loans")
    levels_df = materialise(
        scored_df.filter(col(factor).isNotNull())
        .groupBy(col(factor).alias("level"))
        .agg(
            F.sum(col("late") - loan_count * probability).alias("excess"),
            F.sum(loan_count * probability * (1 - probability)).alias("variance"),
        )
    )
    residual = col("excess")
    variance = col("variance")
    (estimate,) = levels_df.agg(
        try_divide(F.sum(residual**2 - variance), F.sum(variance**2))
    ).first()
    prior_var = max(estimate or 0.0, 0.0)
    return levels_df.select(
        "level", (prior_var * residual / (1 + prior_var * variance)).alias("weight")
    )


def _add_weights(
    df: DataFrame, factor: str, weights_df: DataFrame, id_col: str
) -> DataFrame:
    lookup_df = weights_df.select(col("level").alias(factor), "weight")
    joined_df = join_parent(df, lookup_df, factor, "left", spread_by=[id_col])
    return joined_df.withColumn(
        "log_odds", col("log_odds") + null_to_zero("weight")
    ).drop("weight")


def _get_student_programmes(customers_df: DataFrame) -> DataFrame:
    students_df = customers_df.filter(col("carreraid").isNotNull())
    return students_df.select(col("numrun").alias("alumnoid"), "carreraid")


def _loan_duration_days() -> Column:
    return datediff(truncate_to_day("fecha_termino"), truncate_to_day("fecha_inicio"))


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
