"""Access behaviour models: supervised abuse scores per request and unsupervised anomaly scores per user and day."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.logic import is_true
from assayhouse.functions.times import day_of, timestamp_literal
from assayhouse.operators.joins import salted_join
from assayhouse.plans.audit.requests import denied, deduplicate_requests
from assayhouse.plans.models import PARAMETER_DECIMALS
from assayhouse.storage.scratch import materialize

OFFICE_NETWORK = "10."
OFFICE_HOURS = (7, 19)

_LOG_COLUMNS = (
    "ts",
    "user_id",
    "role",
    "dataset",
    "action",
    "outcome",
    "source_ip",
    "row_count",
)
_COUNTED_FEATURES = ("denied", "export", "admin", "off_hours", "weekend", "remote")


def predict_abuse_scores(audit_log: DataFrame, scored_from: datetime) -> DataFrame:
    """Predict the abuse probability of requests from ``scored_from`` on, using logistic regression on earlier verdicts.

    Features come from the request and from its visit: all requests with the same user, source IP and day.
    Unless the training data contains both classes, every request gets the Laplace-smoothed abuse rate.
    """
    visits = materialize(_aggregate_visits(audit_log))
    features = {
        **{
            name: feature.cast("double")
            for name, feature in _build_request_features().items()
        },
        "size": _row_count_magnitude().cast("double"),
        **{
            f"visit_{name}": F.col(f"{name}_requests") / F.col("requests")
            for name in ("denied", "export", "admin")
        },
        "visit_requests": F.ln("requests"),
        "visit_size": F.col("magnitude") / F.greatest("sized_requests", F.lit(1)),
        "address_rarity": 1 / F.col("address_days"),
    }

    def add_features(requests: DataFrame, *extra_columns: str) -> DataFrame:
        deduplicated = deduplicate_requests(
            requests, *_LOG_COLUMNS, *extra_columns
        ).withColumn("visit", _visit_key())
        return salted_join(
            deduplicated, visits, ["visit"], spread_by=["request_id"], salts=1
        ).withColumns(features)

    labelled = audit_log.filter(
        (F.col("ts") < timestamp_literal(scored_from))
        & F.col("verdict").isin("abuse", "benign")
    )
    label = (F.col("verdict") == "abuse").cast("double").alias("label")
    probability = _fit_logistic_regression(
        materialize(add_features(labelled, "verdict").select(label, *features)),
        list(features),
    )
    scoring_df = add_features(
        audit_log.filter(F.col("ts") >= timestamp_literal(scored_from))
    )
    return scoring_df.select("request_id", "user_id", "ts", probability.alias("score"))


def score_daily_anomalies(audit_log: DataFrame) -> DataFrame:
    """Compute an anomaly score per user and day against a baseline fitted on the whole log.

    The score is the Euclidean norm of the features' z-scores. Negative z-scores are clipped to zero,
    so below-average activity is not treated as anomalous.
    """
    daily_features = (
        _aggregate_visits(audit_log.filter(F.col("user_id").isNotNull()))
        .groupBy("visit.user_id", "visit.log_date")
        .agg(
            F.sum("requests").alias("requests"),
            *(
                (F.sum(f"{name}_requests") / F.sum("requests")).alias(name)
                for name in _COUNTED_FEATURES
            ),
            (F.sum("magnitude") / F.greatest(F.sum("sized_requests"), F.lit(1))).alias(
                "size"
            ),
            (1 / F.min("address_days")).alias("address_rarity"),
        )
    )
    avg_requests = F.avg("requests").over(Window.partitionBy("user_id"))
    daily_features = materialize(
        daily_features.withColumn("busyness", F.ln(F.col("requests") / avg_requests))
    )
    score = _fit_anomaly_score(
        daily_features, [*_COUNTED_FEATURES, "size", "address_rarity", "busyness"]
    )
    return daily_features.select(
        "user_id", "log_date", "requests", score.alias("score")
    )


def _build_request_features() -> dict[str, Column]:
    action = F.col("action")
    return {
        "denied": is_true(denied()),
        "login": action == "login",
        "export": action == "export",
        "admin": action.isin("admin", "ddl"),
        "off_hours": ~F.hour("ts").between(*OFFICE_HOURS),
        "weekend": F.weekday(day_of(F.col("ts"))) >= 5,
        "remote": is_true(~F.col("source_ip").startswith(OFFICE_NETWORK)),
        "no_role": F.col("role").isNull() & (action != "login"),
    }


def _row_count_magnitude() -> Column:
    """Return the bit length of a request's row count, an integer log scale that sums without rounding error."""
    return F.when(F.col("row_count") > 0, F.length(F.bin("row_count"))).otherwise(0)


def _visit_key() -> Column:
    return F.struct("user_id", "source_ip", day_of(F.col("ts")).alias("log_date"))


def _aggregate_visits(audit_log: DataFrame) -> DataFrame:
    """Aggregate requests per user, source IP and day, and add the number of days the user was seen at that IP."""
    request_features = _build_request_features()
    flags = [request_features[name].alias(name) for name in _COUNTED_FEATURES]
    return (
        deduplicate_requests(
            audit_log,
            _visit_key().alias("visit"),
            *flags,
            _row_count_magnitude().alias("magnitude"),
        )
        .groupBy("visit")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(name).alias(f"{name}_requests") for name in _COUNTED_FEATURES),
            F.count_if(F.col("magnitude") > 0).alias("sized_requests"),
            F.sum("magnitude").alias("magnitude"),
        )
        .withColumn(
            "address_days",
            F.count("*").over(Window.partitionBy("visit.user_id", "visit.source_ip")),
        )
    )


def _fit_logistic_regression(
    training_df: DataFrame, feature_columns: list[str]
) -> Column:
    """Fit the model and return an expression for the probability of label 1. The IRLS solver needs only a few scans."""
    total_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    vectors = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(training_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
        vectors
    )
    margin = F.lit(round(model.intercept, PARAMETER_DECIMALS))
    for name, weight in zip(feature_columns, model.coefficients):
        margin += F.col(name) * round(float(weight), PARAMETER_DECIMALS)
    return 1 / (1 + F.exp(-margin))


def _fit_anomaly_score(df: DataFrame, feature_columns: list[str]) -> Column:
    """Standardize the features and return an expression for the Euclidean norm of a row's positive z-scores."""
    feature_stats = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_columns)
    ).first()
    sum_of_squares = F.lit(0.0)
    for name, stats in zip(feature_columns, feature_stats):
        mean, stddev = (round(value or 0.0, PARAMETER_DECIMALS) for value in stats)
        if stddev:
            sum_of_squares += F.greatest((F.col(name) - mean) / stddev, F.lit(0.0)) ** 2
    return F.sqrt(sum_of_squares)
