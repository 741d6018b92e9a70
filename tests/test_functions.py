"""Tests for the column functions."""

import hmac
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from assayhouse.functions import text, times
from assayhouse.functions.hashing import make_hmac_hasher
from tests.support import make_df, collect_rows


def apply_column_function(spark, function, values, data_type="string"):
    return dict(
        collect_rows(
            make_df(spark, f"value {data_type}", zip(values)).withColumn(
                "result", function(F.col("value"))
            )
        )
    )


def test_is_valid_email_uses_prefix_match(spark):
    valid = ["a@b.c", "a b@c d.e f", "a@b.c@d", "a@b..", "é\n@\n.\n"]
    invalid = [
        None,
        "",
        "a@b",
        "@b.c",
        "a@.c",
        "a@b.",
        "a@@b.c",
        "x@a@b.c",
        "x@\na@b.c",
    ]
    assert apply_column_function(spark, text.is_valid_email, valid + invalid) == {
        email: email in valid for email in valid + invalid
    }


@pytest.mark.parametrize(
    "declared_type, fitting, misfits",
    [
        (
            "date",
            ["0001-01-01", "1582-10-10", "2024-02-29"],
            ["0000-01-01", "1900-02-29", "2024-2-9", "2024-02-29\n"],
        ),
        (
            "decimal",
            ["-0", "1234567890.12", "1.5"],
            ["12345678901", "1.", ".5", "1.234", "+1", "٣", " 1"],
        ),
        ("boolean", ["true", "FaLsE"], ["t", "true ", "falſe", "truefalse"]),
        ("text", ["\n"], []),
    ],
)
def test_matches_type_requires_full_match(spark, declared_type, fitting, misfits):
    expected = (
        {None: None, "": False}
        | dict.fromkeys(fitting, True)
        | dict.fromkeys(misfits, False)
    )
    assert (
        apply_column_function(
            spark, lambda value: text.matches_type(value, declared_type), expected
        )
        == expected
    )


def test_masking_only_affects_quoted_emails_and_is_idempotent(spark):
    padding = "'x', " * 20_000
    masked = {
        "'a' b@c 'd@e''@' $1": "'a' b@c '<email>''<email>' $1",
        "cut off at 'a@b": "cut off at '<email>",
        f"{padding}'a@b'": f"{padding}'<email>'",
        "": "",
    }
    assert apply_column_function(spark, text.mask_quoted_emails, masked) == masked
    assert apply_column_function(spark, text.count_quoted_emails, masked) == dict(
        zip(masked, [2, 1, 1, 0])
    )
    assert apply_column_function(spark, text.mask_quoted_emails, masked.values()) == {
        value: value for value in masked.values()
    }


@pytest.mark.parametrize("secret", ["k", "é" * 32, "long" * 40])
def test_hasher_matches_standard_hmac_without_leaking_key_in_query_plan(
    spark, capsys, secret
):
    # The secrets are dummy test values.
    hasher = make_hmac_hasher(spark, secret)
    expected = {
        value: hmac.new(secret.encode(), value.encode(), "sha256").hexdigest()
        for value in ("", "é@x.io")
    }
    assert (
        apply_column_function(spark, hasher, [None, *expected])
        == {None: None} | expected
    )
    spark.range(1).select(hasher(F.col("id").cast("string"))).explain(extended=True)
    assert "0x" not in capsys.readouterr().out


def test_time_buckets_round_down_before_epoch_and_ignore_dst(spark):
    hour = timedelta(hours=1)
    bucket_starts = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(2024, 11, 3, 1): datetime(2024, 11, 3, 1),
    }
    actual = apply_column_function(
        spark,
        lambda ts: times.from_epoch(times.time_bucket(ts, hour), hour),
        bucket_starts,
        "timestamp_ntz",
    )
    assert actual == bucket_starts


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    noon_utc_plus_2 = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert collect_rows(spark.range(1), times.timestamp_literal(noon_utc_plus_2)) == [
        (datetime(2025, 1, 1, 10),)
    ]
