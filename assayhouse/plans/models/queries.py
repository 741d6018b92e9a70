"""Queries that train and apply the baseline models on the tables in an input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayhouse.plans import REPORT_TIME
from assayhouse.plans.models import behaviour, peers, volumes
from assayhouse.sources.inputs import read_input, read_inputs

LAST_QUARTER = datetime(2025, 1, 1)


def learned_abuse_score(
    spark: SparkSession, folder: str, scored_from: datetime = LAST_QUARTER
) -> DataFrame:
    """Predict the abuse probability of requests from ``scored_from`` on, training on earlier manual audit verdicts."""
    return behaviour.predict_abuse_scores(
        read_input(spark, folder, "audit_log"), scored_from
    )


def learned_access_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an unsupervised anomaly score per user and day from the audit log."""
    return behaviour.score_daily_anomalies(read_input(spark, folder, "audit_log"))


def learned_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the row counts of each dataset's three latest runs from its earlier runs."""
    return volumes.forecast_newest_runs(read_input(spark, folder, "dataset_runs"))


def learned_peer_groups(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Cluster accounts by dataset usage, propose roles and flag grants that no peer has."""
    return peers.compare_with_peers(
        *read_inputs(spark, folder, "audit_log", "access_grants", "iam_principals"), now
    )
