"""Deterministic pseudorandom values and message signatures.

Random values are hashes of a seed and a row key. Unlike ``rand()``, they are independent of
input order and partitioning, and are stable across task retries.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, sha2, shiftright, unhex, xxhash64

_SHA256_BLOCK_BYTES = 64
_DOUBLE_MANTISSA_BITS = 53


def draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash per key. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return (
        shiftright(hash_value, 64 - _DOUBLE_MANTISSA_BITS)
        / float(2**_DOUBLE_MANTISSA_BITS)
        + 0.5
    )


def hmac_sha256(spark: SparkSession, secret: str, message: Column) -> Column:
    """Compute the lowercase hex HMAC-SHA256 (RFC 2104) of a message's UTF-8 bytes.

    The padded keys come from a scalar subquery on a single-row table. As literals they would
    leak the secret in printed and logged query plans.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: bytes(byte ^ mask for byte in key)
        for name, mask in (("inner", 0x36), ("outer", 0x5C))
    }
    pads = spark.createDataFrame(pa.table({"pads": [padded_keys]})).scalar()
    inner_digest = unhex(sha2(concat(pads["inner"], message.cast("binary")), 256))
    return sha2(concat(pads["outer"], inner_digest), 256)
