"""Tests for CSV parsing and file-based jobs, using Python's ``csv`` module as the reference."""

import bz2
import gzip
import os
import random
import zlib
from datetime import datetime

import pyarrow as pa
import pytest

from assayhouse.plans import REPORT_TIME
from assayhouse.plans.layers import queries as layers
from assayhouse.plans.layers.bronze import SEED_CUSTOMERS, load_bronze
from assayhouse.plans.privacy.queries import subject_erase_files
from assayhouse.plans.quality.queries import dq_file_layout
from assayhouse.sources import landing
from assayhouse.sources.inputs import prepare_landing_folder
from assayhouse.streaming.queries import stream_bronze_ingest
from tests.support import (
    bag,
    parse_customers,
    read_input_rows,
    parse_csv,
    collect_rows,
    spark_settings,
    write_files,
)

FIELDS = ["name", "email"]
parametrize_read_modes = pytest.mark.parametrize(
    "max_whole_bytes", [landing.MAX_WHOLE_FILE_BYTES, 40, 0]
)
COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "deflate": zlib.compress,
    "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


def files_of(folder, *sort_columns):
    return sorted(
        read_input_rows(folder, "customer_files"),
        key=lambda file: [file[name] for name in (*sort_columns, "file_id")],
    )


def deduplicate_by_email(records):
    """Keep the first record per email (the last field) and all records with a null email."""
    records_by_key = {}
    for i, record in enumerate(records):
        records_by_key.setdefault(i if record[-1] is None else record[-1], record)
    return list(records_by_key.values())


def read_numbered_customers(folder, start_id):
    customers = (
        customer
        for file in files_of(folder)
        for customer in parse_customers(file["content"])
    )
    return [
        (customer_id, *customer)
        for customer_id, customer in enumerate(customers, start_id)
    ]


@parametrize_read_modes
def test_columns_are_mapped_by_header_per_file(spark, tmp_path, max_whole_bytes):
    cases = {
        "name,email\nA,\nB\n": [("A", ""), ("B", None)],
        "email,age,name\na@x.io,3,A,surplus": [("A", "a@x.io")],
        "Name,email \nA,a@x.io\n": [(None, None)],
        '\ufeff"name","email"\r\n\r\n"F, ""Jr""","a\r\n\r\nb"\r\n': [
            ('F, "Jr"', "a\r\n\r\nb")
        ],
        'name,email\n""\n,\n \n': [("", None), ("", ""), (" ", None)],
        "name,email\n#A\\,NULL\n": [("#A\\", "NULL")],
        "email,name,email\nfirst,A,last\nfirst,B\n": [("A", "last"), ("B", None)],
        'name,email\nO"Neil,o@x.io\nB,b@x.io\n': [
            ('O"Neil', "o@x.io"),
            ("B", "b@x.io"),
        ],
        'name,email\r\r"A\rB",a\u2028b\rC\n': [("A\rB", "a\u2028b"), ("C", None)],
        'name,email\nA,"unclosed\n': [("A", "unclosed")],
        'name,email\nA,"unclosed\r\n\n': [("A", "unclosed\r\n")],
        "name,email\n": [],
        "": [],
    }
    folder = write_files(
        tmp_path,
        {
            f"in {file_id}+%/part_{file_id}.csv": text
            for file_id, text in enumerate(cases)
        },
    )
    records_df = landing.read_csv(spark, folder, FIELDS, max_whole_bytes)
    assert bag(collect_rows(records_df, "path", "file_id", "position", *FIELDS)) == bag(
        (f"in {file_id}+%/part_{file_id}.csv", file_id, position, *customer)
        for file_id, customers in enumerate(cases.values())
        for position, customer in enumerate(customers, 1)
    )


@parametrize_read_modes
def test_random_input_matches_python_csv_across_split_boundaries(
    spark, tmp_path, max_whole_bytes
):
    # Fuzz input with randomly placed opening, closing and unbalanced quotes.
    rng = random.Random(5)
    tokens = ["a", "é", ",", ",", '"', '""', ',"', "\n", "\n", "\r\n", "\r", " "]
    contents = [
        f'name,email\n{"".join(rng.choices(tokens, k=250))}x"' for _ in range(12)
    ]
    folder = write_files(
        tmp_path, {f"part_{file_id}.csv": text for file_id, text in enumerate(contents)}
    )
    small_split_settings = {
        "spark.sql.files.openCostInBytes": "48",
        "spark.sql.files.minPartitionNum": "110",
    }
    with spark_settings(
        spark,
        small_split_settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        assert max(
            collect_rows(spark.read.text(folder), "_metadata.file_block_length")
        ) == (48,)
        records = collect_rows(
            landing.read_csv(spark, folder, FIELDS, max_whole_bytes),
            "file_id",
            "position",
            *FIELDS,
        )
    assert bag(records) == bag(
        (file_id, position, *customer)
        for file_id, text in enumerate(contents)
        for position, customer in enumerate(parse_customers(text), 1)
    )


@parametrize_read_modes
def test_long_fields_and_records_are_not_truncated(spark, tmp_path, max_whole_bytes):
    content = 'name,email\n"' + 'x""' * 200_000 + '",a@x.io' + ",more" * 50_000
    records_df = landing.read_csv(
        spark, write_files(tmp_path, {"long.csv": content}), FIELDS, max_whole_bytes
    )
    assert collect_rows(records_df, *FIELDS) == [('x"' * 200_000, "a@x.io")]


@parametrize_read_modes
def test_reads_compressed_files_and_rejects_unreadable_files(
    spark, tmp_path, max_whole_bytes
):
    # The corrupt files are synthetic.
    content = '\ufeffname,email\n"É\nÉ",a@x.io\nB,"unclosed\n'.encode()
    valid_files = {"plain.csv": content} | {
        f"a.csv.{ext}": compress(content) for ext, compress in COMPRESSORS.items()
    }
    invalid_by_reason = {
        "it does not decompress completely": {
            f"cut.{ext}": compress(content)[:-5]
            for ext, compress in COMPRESSORS.items()
        },
        "it is not UTF-8": {
            "latin.csv": content + b"\xe9",
            "latin.csv.gz": gzip.compress(content + b"\xe9"),
        },
        ".snappy compression is not supported": {"a.csv.snappy": content},
    }
    for name, data in (
        file
        for files in (valid_files, *invalid_by_reason.values())
        for file in files.items()
    ):
        (tmp_path / name).write_bytes(data)
    unreadable_df = landing.find_unreadable_files(spark, str(tmp_path))
    assert dict(collect_rows(unreadable_df, "path", "reason")) == {
        name: reason
        for reason in invalid_by_reason
        for name in invalid_by_reason[reason]
    }
    records_df = landing.read_csv(
        spark, str(tmp_path), FIELDS, max_whole_bytes, skipped=unreadable_df
    )
    expected = [(1, "É\nÉ", "a@x.io"), (2, "B", "unclosed")]
    assert bag(collect_rows(records_df, "path", "position", *FIELDS)) == bag(
        (name, *row) for name in valid_files for row in expected
    )


@pytest.mark.parametrize(
    "name, data",
    [("latin.csv", b"name,email\nA,\xe9@x.io"), ("plain.csv.bz2", b"name\nA")],
)
def test_unreadable_file_fails_load_and_leaves_bronze_unchanged(
    spark, warehouse, tmp_path, name, data
):
    bronze_table = warehouse.table("bronze.raw")
    folder = write_files(tmp_path / "landing", {"a.csv": "name\nKept"})
    load_bronze(folder, bronze_table, REPORT_TIME)
    (tmp_path / "landing" / name).write_bytes(data)
    with pytest.raises(Exception, match=f"cannot read .*{name}"):
        load_bronze(folder, bronze_table, REPORT_TIME, SEED_CUSTOMERS)
    with pytest.raises(Exception, match=f"cannot read .*{name}"):
        landing.read_csv(spark, f"{folder}/{name}", FIELDS, max_whole_bytes=0).count()
    assert collect_rows(bronze_table.read(), "name") == [("Kept",)]


def test_chunked_write_preserves_record_order(spark, tmp_path):
    content = "name,email\r\n" + "".join(f'"N\n{i}",{i}@x.io\r\n' for i in range(100))
    records_df = landing.read_records(
        spark, write_files(tmp_path / "landing", {"a.csv": content}), FIELDS
    )
    landing.write_records(
        records_df.repartition(5), str(tmp_path / "copy"), records_per_piece=7
    )
    assert (tmp_path / "copy/a.csv").read_bytes().decode() == content


def test_landing_files_preserve_id_timestamp_and_content(
    spark, warehouse, awkward_inputs
):
    contents_df = landing.read_contents(
        spark, prepare_landing_folder(warehouse, awkward_inputs)
    )
    assert bag(collect_rows(contents_df, "file_id", "landed_at", "content")) == bag(
        (file["file_id"], file["landed_at"], file["content"])
        for file in files_of(awkward_inputs)
        if file["content"]
    )


def test_file_without_id_or_timestamp_falls_back_to_modification_time(spark, tmp_path):
    folder = write_files(tmp_path, {"customers.csv": "name\nA\n"})
    os.utime(tmp_path / "customers.csv", (86_400, 86_400))
    assert collect_rows(landing.read_contents(spark, folder)) == [
        ("customers.csv", None, datetime(1970, 1, 2), "name\nA\n")
    ]


def test_csv_ingest(spark, inputs):
    assert bag(collect_rows(layers.csv_ingest(spark, inputs))) == bag(
        (file["file_id"], position, *customer)
        for file in files_of(inputs)
        for position, customer in enumerate(parse_customers(file["content"]), 1)
    )


def test_seed_fallback(spark, inputs):
    expected = []
    for file in files_of(inputs):
        records = parse_customers(file["content"])
        records_to_load = records or SEED_CUSTOMERS
        expected.append(
            (
                file["file_id"],
                not records,
                len(records_to_load),
                len(deduplicate_by_email(records_to_load)),
                *records_to_load[0],
            )
        )
    assert bag(collect_rows(layers.seed_fallback(spark, inputs))) == bag(expected)


def test_bronze_load(spark, inputs):
    max_id = max(row["id"] for row in read_input_rows(inputs, "customers_raw"))
    expected = [
        (*record, REPORT_TIME)
        for record in deduplicate_by_email(read_numbered_customers(inputs, max_id + 1))
    ]
    assert bag(collect_rows(layers.bronze_load(spark, inputs))) == bag(expected)


def test_customer_files_to_silver(spark, inputs):
    bronze_rows = deduplicate_by_email(read_numbered_customers(inputs, 1))
    normalized_rows = [
        (customer_id, name.lower(), email.lower())
        for customer_id, name, email in bronze_rows
        if None not in (name, email)
    ]
    expected = [
        (key, *customer, REPORT_TIME)
        for key, customer in enumerate(deduplicate_by_email(normalized_rows), 1)
    ]
    assert bag(collect_rows(layers.customer_files_to_silver(spark, inputs))) == bag(
        expected
    )


@pytest.mark.parametrize("files_per_batch", [20, None])
def test_stream_bronze_ingest(spark, inputs, files_per_batch):
    records = [
        (file["landed_at"], file["file_id"], position, *customer)
        for file in files_of(inputs, "landed_at")
        for position, customer in enumerate(parse_customers(file["content"]), 1)
    ]
    bronze_df = stream_bronze_ingest(spark, inputs, files_per_batch=files_per_batch)
    actual = collect_rows(
        bronze_df, "ingestion_timestamp", "file_id", "position", *FIELDS
    )
    assert bag(actual) == bag(deduplicate_by_email(records))


def test_dq_file_layout(spark, inputs):
    expected = []
    for file in files_of(inputs):
        header, *records = parse_csv(file["content"]) or [[]]
        fields_present = [name in header for name in FIELDS]
        short_count = sum(len(record) < len(header) for record in records)
        long_count = sum(len(record) > len(header) for record in records)
        state_conditions = {
            "missing": file["content"] is None,
            "no_records": not records,
            "bad_header": not all(fields_present),
            "ragged": short_count or long_count,
            "ok": True,
        }
        state = next(name for name, applies in state_conditions.items() if applies)
        extra_column_count = sum(name not in FIELDS for name in header)
        expected.append(
            (
                file["file_id"],
                state,
                *fields_present,
                extra_column_count,
                len(records),
                short_count,
                long_count,
            )
        )
    assert bag(collect_rows(dq_file_layout(spark, inputs))) == bag(expected)


def test_subject_erase_files(spark, inputs):
    def normalize_email(email):
        return (email or "").strip(" ").lower()

    requests = read_input_rows(inputs, "subject_requests")
    erased_emails = {
        normalize_email(request["email"])
        for request in requests
        if request["kind"] == "erase"
    } - {""}
    expected = {}
    for file in files_of(inputs):
        header, *records = parse_csv(file["content"]) or [[]]
        customers = parse_customers(file["content"])
        retained = [
            record
            for record, (_, email) in zip(records, customers)
            if normalize_email(email) not in erased_emails
        ]
        if retained != records:
            expected[file["file_id"]] = (
                len(records) - len(retained),
                len(retained),
                [header, *retained],
            )
    actual = collect_rows(subject_erase_files(spark, inputs))
    assert len(actual) == len(expected) > 0
    assert {
        file_id: (erased_count, retained_count, parse_csv(content))
        for file_id, erased_count, retained_count, content in actual
    } == expected
