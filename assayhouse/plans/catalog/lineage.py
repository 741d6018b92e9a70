"""Lineage analysis: downstream impact of quality failures, PII propagation and rebuild order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import null_to_zero
from assayhouse.operators.graph import compute_depths, shortest_hops, strong_components
from assayhouse.operators.joins import skew_join
from assayhouse.plans.quality.runs import get_latest_check_results
from assayhouse.storage.scratch import materialize


def find_downstream_datasets(
    catalog: DataFrame, sources: DataFrame, count_column: str
) -> DataFrame:
    """Return each dataset downstream of ``sources``, with its upstream source count and nearest source.

    A dataset does not count as its own source. Upstream names missing from the catalog have no incoming edges and
    are excluded as sources, so they never appear in a path.
    """
    origins = sources.join(catalog, "dataset", "left_semi").select(
        F.col("dataset").alias("origin")
    )
    return (
        shortest_hops(_links(catalog), origins)
        .filter(F.col("origin") != F.col("node"))
        .groupBy(F.col("node").alias("dataset"))
        .agg(
            F.count("*").alias(count_column),
            F.min("hops").alias("hops"),
            F.min(F.struct("hops", "origin"))["origin"].alias("nearest_source"),
        )
    )


def analyze_failure_impact(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return datasets transitively downstream of one whose latest checked run failed, with the owner to notify."""
    affected = find_downstream_datasets(
        catalog, get_latest_check_results(runs).filter("failed"), "failed_sources"
    )
    return catalog.select("dataset", "owner_id").join(affected, "dataset")


def trace_pii_propagation(catalog: DataFrame) -> DataFrame:
    """Return datasets that are transitively downstream of PII but are not classified as PII."""
    is_pii = F.col("classification").eqNullSafe("pii")
    downstream = find_downstream_datasets(
        catalog, catalog.filter(is_pii), "pii_sources"
    )
    return (
        catalog.filter(~is_pii)
        .select("dataset", "classification")
        .join(downstream, "dataset")
    )


def compute_rebuild_order(catalog: DataFrame) -> DataFrame:
    """Assign each dataset a backfill ``wave``, one higher than the highest wave among its upstream datasets.

    Datasets with cyclic dependencies (a strongly connected component) share a wave and form one ``unit``, identified
    by the smallest dataset name.
    """
    known_origins = catalog.select(F.col("dataset").alias("origin"))
    non_self_edges = _links(catalog).filter(F.col("origin") != F.col("node"))
    edges = materialize(
        skew_join(
            non_self_edges, known_origins, ["origin"], "left_semi", spread_by=["node"]
        )
    )
    components = materialize(strong_components(edges))

    def with_unit(df: DataFrame, key: str, output_column: str) -> DataFrame:
        joined = skew_join(
            df,
            components.withColumnRenamed("node", key),
            [key],
            "left",
            spread_by=df.columns,
        )
        return joined.withColumn(output_column, F.coalesce("component", key)).drop(
            "component"
        )

    unit_edges = with_unit(with_unit(edges, "origin", "origin"), "node", "node")
    waves = compute_depths(
        unit_edges.filter(F.col("origin") != F.col("node"))
    ).withColumnRenamed("node", "unit")
    units = waves.join(
        components.groupBy(F.col("component").alias("unit")).count(), "unit", "full"
    )
    datasets = with_unit(catalog.select("dataset", "owner_id"), "dataset", "unit")
    return datasets.join(units, "unit", "left").select(
        *datasets.columns,
        F.coalesce("count", F.lit(1)).alias("unit_size"),
        null_to_zero("depth").alias("wave")
    )


def _links(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.explode("upstream").alias("origin"), F.col("dataset").alias("node")
    ).dropna()
