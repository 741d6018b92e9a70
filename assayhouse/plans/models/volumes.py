"""Row count forecasts for dataset loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import null_to_zero
from assayhouse.functions.times import day_of, exact_seconds
from assayhouse.operators.dedup import top_per_key
from assayhouse.operators.joins import salted_join
from assayhouse.plans.models import PARAMETER_DECIMALS
from assayhouse.plans.quality.runs import RUN_ORDER, filter_successful_runs
from assayhouse.storage.scratch import materialize

# Runs further than this from their dataset's median log size are spikes or outages, excluded from training.
_OUTLIER_DISTANCE = 0.7
# Time is scaled to [0, 1] over the training history. The trend is not extrapolated beyond this value.
_MAX_PROGRESS = 1.5
_TREND_PENALTY = 0.1
_WEEKEND_PENALTY = 0.5


def forecast_newest_runs(
    runs: DataFrame, holdout_size: int = 3, min_history: int = 10
) -> DataFrame:
    """Forecast ``expected_rows`` for each dataset's latest runs, training only on the runs before them.

    Fits a ridge regression of log size on a trend and a weekend effect for each dataset. It is solved from
    aggregates, so a long history is never collected on a single node.
    """
    valid_runs = filter_successful_runs(runs).filter(F.col("rows_written") >= 0)
    valid_runs = valid_runs.select("dataset", *RUN_ORDER, "started_at", "rows_written")
    holdout = materialize(
        top_per_key(
            valid_runs,
            ["dataset"],
            [F.desc(name) for name in RUN_ORDER],
            holdout_size,
            "recency",
        )
    )
    cutoffs = holdout.groupBy("dataset").agg(
        F.min(F.struct(*RUN_ORDER)).alias("cutoff")
    )
    history = (
        salted_join(valid_runs, cutoffs, ["dataset"], spread_by=["run_id"])
        .filter(F.struct(*RUN_ORDER) < F.col("cutoff"))
        .withColumn("size", F.log1p("rows_written"))
    )
    # Rounding log size to two decimals leaves a few thousand distinct values, bounding the exact median's memory use.
    history_stats = (
        history.groupBy("dataset")
        .agg(
            F.count("*").alias("runs"),
            F.median(F.round("size", 2)).alias("typical"),
            F.min("finished_at").alias("first_at"),
            F.max("finished_at").alias("last_at"),
        )
        .filter(F.col("runs") >= min_history)
    )
    elapsed, span = (
        exact_seconds(F.col(name) - F.col("first_at"))
        for name in ("finished_at", "last_at")
    )
    progress = F.least(null_to_zero(F.try_divide(elapsed, span)), F.lit(_MAX_PROGRESS))
    is_weekend = (F.weekday(day_of(F.col("started_at"))) >= 5).cast("double")
    deviation = F.col("size") - F.col("typical")
    models = (
        salted_join(history, history_stats, ["dataset"], spread_by=["run_id"])
        .filter(F.abs(deviation) <= _OUTLIER_DISTANCE)
        .select(
            "dataset",
            deviation.alias("deviation"),
            progress.alias("progress"),
            is_weekend.alias("weekend"),
        )
        .groupBy("dataset")
        .agg(*_fit_ridge_regression())
    )
    predicted_deviation = (
        F.col("level")
        + F.col("trend") * progress
        + F.col("weekend_effect") * is_weekend
    )
    expected_log_size = F.col("typical") + null_to_zero(predicted_deviation)
    return (
        holdout.join(history_stats, "dataset")
        .join(models, "dataset", "left")
        .select(
            "run_id",
            "dataset",
            "rows_written",
            F.greatest(F.expm1(expected_log_size), F.lit(0.0)).alias("expected_rows"),
        )
    )


def _fit_ridge_regression() -> list[Column]:
    """Solve the normal equations for two penalized regressors and an unpenalized intercept using Cramer's rule."""
    run_count = F.count("*")
    penalized_trend_var = F.var_pop("progress") + _TREND_PENALTY / run_count
    penalized_weekend_var = F.var_pop("weekend") + _WEEKEND_PENALTY / run_count
    feature_cov = F.covar_pop("progress", "weekend")
    trend_target_cov = F.covar_pop("progress", "deviation")
    weekend_target_cov = F.covar_pop("weekend", "deviation")
    determinant = (
        penalized_trend_var * penalized_weekend_var - feature_cov * feature_cov
    )
    trend = (
        trend_target_cov * penalized_weekend_var - weekend_target_cov * feature_cov
    ) / determinant
    weekend_effect = (
        weekend_target_cov * penalized_trend_var - trend_target_cov * feature_cov
    ) / determinant
    intercept = (
        F.avg("deviation")
        - trend * F.avg("progress")
        - weekend_effect * F.avg("weekend")
    )
    coefficients = {
        "level": intercept,
        "trend": trend,
        "weekend_effect": weekend_effect,
    }
    return [
        F.round(value, PARAMETER_DECIMALS).alias(name)
        for name, value in coefficients.items()
    ]
