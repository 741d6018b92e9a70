"""Hash expressions for integrity proofs and HMAC tokens."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# HMAC constants for SHA-256 (RFC 2104).
_BLOCK_SIZE_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def sha256(value: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of a binary or string column. Strings are hashed as UTF-8."""
    return F.sha2(value, 256)


def make_hmac_hasher(spark: SparkSession, secret: str) -> Callable[[Column], Column]:
    """Build a function that computes the hex HMAC-SHA-256 of a string column, preserving nulls.

    The key is passed to tasks as a scalar subquery because a literal would expose it in query plans and
    event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_SIZE_BYTES else key).ljust(
        _BLOCK_SIZE_BYTES, b"\0"
    )
    inner_key, outer_key = (
        spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ pad for byte in key)]})
        ).scalar()
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return lambda text: sha256(
        F.concat(outer_key, F.unhex(sha256(F.concat(inner_key, text.cast("binary")))))
    )
