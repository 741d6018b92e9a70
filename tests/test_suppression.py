"""Tests that no job writes an erased subject back to any table. All personal data is synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from assayhouse import Warehouse
from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.plans.layers.bronze import BRONZE_TABLE
from assayhouse.plans.privacy.casework import erase_open_requests
from assayhouse.queries import discover_queries
from assayhouse.sources.inputs import get_input_path, read_input
from tests.support import collect_rows, write_inputs

QUERIES_STORING_EMAILS = """
    insert_if_absent bronze_load bronze_full_refresh snapshot_disposal silver_incremental silver_validated_load
    silver_upsert customer_files_to_silver silver_load_replay silver_governed_load customer_name_history dq_gate
    subject_request_run stream_bronze_ingest stream_silver_insert
""".split()


@pytest.fixture(scope="module")
def written_after_erasure(spark, tmp_path_factory):
    """Run each query in a warehouse with one erased subject, yielding a future per query of all written rows as text."""
    emails = [" Gone@x.io", "gone@x.io", "kept@x.io"]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        customer_files=[
            (
                1,
                "a.csv",
                NOW,
                "name,email\n" + "".join(f"N,{email}\n" for email in emails),
            )
        ],
        customer_feed=[
            (i, min(i, 1), NOW, "web", "N", email) for i, email in enumerate(emails)
        ],
        customers_raw=[
            (i, "N" if i else None, email, NOW) for i, email in enumerate(emails)
        ],
        subject_requests=[(1, "GONE@x.io", "erase", NOW)],
    )

    def run_after_erasure(name):
        root = Warehouse.temporary(spark).root
        erase_open_requests(
            read_input(spark, input_dir, "subject_requests"), Warehouse(spark, root)
        )
        discover_queries()[name](
            spark, input_dir, warehouse=(warehouse := Warehouse(spark, root))
        )
        return str(
            [
                collect_rows(warehouse.table(table).read_all_written())
                for table in warehouse.table_names()
            ]
        ).lower()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_after_erasure, name)
            for name in QUERIES_STORING_EMAILS
        }


@pytest.mark.parametrize("name", QUERIES_STORING_EMAILS)
def test_query_suppresses_only_erased_subject(written_after_erasure, name):
    written_text = written_after_erasure[name].result()
    assert "kept@x.io" in written_text and "gone@x.io" not in written_text


def test_suppression_applies_to_table_opened_before_erasure(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        customers_raw=[(1, "G", "gone@x.io")],
        subject_requests=[(1, "gone@x.io", "erase")],
    )
    bronze = warehouse.table(BRONZE_TABLE)
    customers_df = spark.read.parquet(get_input_path(input_dir, "customers_raw"))
    assert bronze.admit(customers_df).count() == 1
    erase_open_requests(
        read_input(spark, input_dir, "subject_requests"),
        Warehouse(spark, warehouse.root),
    )
    assert bronze.append(customers_df).count() == 0
