"""Data protection impact assessment (DPIA) screening to identify high-risk processing of personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import is_true, null_to_zero
from assayhouse.operators.joins import union_all
from assayhouse.plans.audit.reports import (
    build_consumer_register,
    find_cross_border_transfers,
)


def screen_processing(
    catalog: DataFrame, audit_log: DataFrame, principals: DataFrame
) -> DataFrame:
    """Evaluate four risk indicators for each PII dataset and flag those that meet the assessment threshold.

    The indicators are a missing lawful basis, transfers to regions without an approved transfer mechanism, use by
    unapproved departments, and direct downstream datasets that are not classified as PII.
    """
    is_pii = F.col("classification").eqNullSafe("pii")
    pii_datasets = catalog.filter(is_pii)
    upstream_of_non_pii = catalog.filter(~is_pii).select(
        F.explode(F.array_distinct("upstream")).alias("dataset")
    )
    findings = {
        "uncovered_regions": find_cross_border_transfers(
            audit_log, principals, pii_datasets
        ).filter(~F.col("covered")),
        "unapproved_departments": build_consumer_register(
            audit_log, principals, pii_datasets
        ).filter(~F.col("approved")),
        "unmarked_derivatives": upstream_of_non_pii,
    }
    counts = (
        union_all(
            df.select("dataset", F.lit(indicator).alias("sign"))
            for indicator, df in findings.items()
        )
        .groupBy("dataset")
        .agg(
            *(
                F.count_if(F.col("sign") == indicator).alias(indicator)
                for indicator in findings
            )
        )
    )
    risk_count = sum(
        (F.col(indicator) > 0).cast("int") for indicator in findings
    ) + F.col("no_lawful_basis").cast("int")
    return (
        pii_datasets.join(counts, "dataset", "left")
        .select(
            "dataset",
            "owner_id",
            (~is_true(F.trim("lawful_basis") != "")).alias("no_lawful_basis"),
            *(null_to_zero(indicator).alias(indicator) for indicator in findings),
        )
        .withColumn("needs_assessment", risk_count >= policy.MIN_RISKS_FOR_ASSESSMENT)
    )
