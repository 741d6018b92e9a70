"""End-to-end CLI tests, from landing files to the database."""

import shutil

import pytest

from assayhouse.cli import main
from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.queries import discover_queries
from tests.support import collect_rows, write_files, write_inputs


def test_check_fails_on_low_quality_or_missing_export(spark, tmp_path):
    valid, malformed = "A,a@x.io\n" * 199, "B,nope\n"
    exports = {"fine.csv": valid + malformed, "poor.csv": valid + "Short\n" * 11}
    write_files(
        tmp_path, {name: f"name,email\n{records}" for name, records in exports.items()}
    )
    main(["check", str(tmp_path / "fine.csv")])
    with pytest.raises(
        SystemExit,
        match="P1: email is null in 11 of 210 records\nDQ-failed: only 199 of 210",
    ):
        main(["check", str(tmp_path / "poor.csv")])
    with pytest.raises(SystemExit, match="no records"):
        main(["check", str(tmp_path / "absent.csv")])


def test_erased_subject_is_deleted_from_all_tables_and_not_reingested(
    spark, warehouse, tmp_path
):
    feed_rows = [
        (record_id, 1, NOW, "web", "N", email)
        for record_id, email in enumerate(["gone@x.io", "kept@x.io"])
    ]
    inputs = write_inputs(
        tmp_path / "inputs",
        customer_feed=feed_rows,
        subject_requests=[(1, "Gone@x.io", "erase", NOW)],
    )
    landing_dir = write_files(
        tmp_path / "landing", {"web_1.csv": "name,email\nG,gone@x.io\nK,kept@x.io\n"}
    )
    for query in ("dq_gate", "customer_name_history"):
        main(["query", query, inputs, "--warehouse", warehouse.root])
    main(["ingest", landing_dir, warehouse.root])
    with pytest.raises(SystemExit, match="incomplete"):
        main(["erase", inputs, warehouse.root])
    write_files(landing_dir, {"web_2.csv": "name,email\nG,GONE@x.io\n"})
    main(["ingest", landing_dir, warehouse.root])

    emails_sql = """SELECT email FROM published_customer_feed UNION ALL SELECT email FROM bronze_customers_landed
                    UNION ALL SELECT customer_email FROM silver_customer_name_history"""
    main(["sql", warehouse.root, emails_sql, "--output", str(tmp_path / "found")])
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "found")))
        == [("kept@x.io",)] * 3
    )


def test_purge_deletes_expired_rows_from_central_log(
    spark, warehouse, tmp_path, capsys
):
    # Synthetic log lines.
    lines = [
        (year, "database", NOW, f"{year}-01-01 00:00:00|ann|r|d|READ|10.0.0.1|q")
        for year in (2024, 2025)
    ]
    inputs = write_inputs(tmp_path / "inputs", log_lines=lines)
    main(["query", "audit_centralize", inputs, "--warehouse", warehouse.root])
    main(["purge", inputs, warehouse.root, "--now", NOW.isoformat()])
    assert capsys.readouterr().out.endswith("audit.central_log: 1 rows removed\n")
    assert collect_rows(warehouse.sql("SELECT line_id FROM audit_central_log")) == [
        (2025,)
    ]


def test_search_and_log_exports_are_verifiable(spark, warehouse, tmp_path, capsys):
    log_rows = [
        (request_id, NOW, NOW, 1, None, "d", action)
        for request_id, action in enumerate(["read", "export"])
    ]
    inputs = write_inputs(
        tmp_path / "inputs", audit_log=log_rows, iam_principals=[(1, "ann")]
    )
    hits_dir, export_dir, proofs_dir = (
        str(tmp_path / name) for name in ("case", "files", "proofs")
    )
    main(["query", "audit_central_search", inputs, "--warehouse", warehouse.root])
    main(
        [
            "search",
            warehouse.root,
            hits_dir,
            "--since",
            "2025-01-01",
            "--user-names",
            "ann",
            "--actions",
            "export",
        ]
    )
    main(["export-log", inputs, export_dir, proofs_dir])
    main(["verify-log", export_dir, proofs_dir])
    assert capsys.readouterr().out.endswith("1 hits\nintact\nintact\n")

    write_files(
        tmp_path,
        {"case/hits/more.json": "{}", "files/month=2025-04-01/more.json": "{}"},
    )
    for command, expected_error in (
        (["verify-search", hits_dir], "more.json"),
        (["verify-log", export_dir, proofs_dir], "rows_added"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            main(command)


def test_query_respects_now_option(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "inputs", subject_requests=[(1, "a@x.io", "export", NOW)]
    )
    for now, state in (("2025-05-01", "in_time"), ("2025-05-01T00:00:01", "breached")):
        main(
            [
                "query",
                "subject_request_deadlines",
                inputs,
                "--now",
                now,
                "--output",
                str(tmp_path / state),
            ]
        )
        assert collect_rows(spark.read.parquet(str(tmp_path / state)), "state") == [
            (state,)
        ]


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries()) and all(
        line.endswith(".") for line in lines
    )
