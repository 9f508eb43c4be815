"""RSA PKCS#1 v1.5 encryption of a column under a supplied public key.

Spark has no RSA built-in, so encryption runs in an Arrow-batched pandas
UDF: each value is padded as RFC 8017 section 7.2.1 describes
(``00 02 || nonzero random bytes || 00 || message``), and the values of a batch
are raised to the public exponent modulo n together (see
``quayside.functions.powers``). Only the public key travels with the task. Padding is random, so the UDF is nondeterministic and equal
values give different ciphertexts. A value longer than ``k - 11`` bytes
(245 for a 2048-bit key) cannot be encrypted and fails the job; NULL stays
NULL.

PKCS#1 v1.5 is kept for compatibility with existing readers of this format;
new data is better protected with Spark's ``aes_encrypt`` in GCM mode.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.functions.powers import PowersModulo

PKCS1_V15_OVERHEAD = 11


@dataclass(frozen=True)
class PublicKey:
    key_id: int | None
    modulus: int
    exponent: int

    @property
    def size_bytes(self) -> int:
        return (self.modulus.bit_length() + 7) // 8

    @property
    def max_message_bytes(self) -> int:
        return self.size_bytes - PKCS1_V15_OVERHEAD


def _nonzero_random(n: int) -> bytes:
    out = b""
    while len(out) < n:
        out += os.urandom(n - len(out) + 8).translate(None, b"\x00")
    return out[:n]


def _padded(message: bytes, key: PublicKey) -> int:
    """``message`` (at most k - 11 bytes) with new random padding, as a number."""
    k = key.size_bytes
    if len(message) > key.max_message_bytes:
        raise ValueError(
            f"value of {len(message)} bytes exceeds the {key.max_message_bytes}-byte "
            f"limit of RSA PKCS#1 v1.5 with a {k * 8}-bit key"
        )
    return int.from_bytes(b"\x00\x02" + _nonzero_random(k - len(message) - 3) + b"\x00" + message, "big")


def encrypt_block(message: bytes, key: PublicKey) -> bytes:
    """One PKCS#1 v1.5 encryption of ``message`` (at most k - 11 bytes)."""
    return pow(_padded(message, key), key.exponent, key.modulus).to_bytes(key.size_bytes, "big")


@lru_cache(maxsize=4)
def _powers(key: PublicKey) -> PowersModulo:
    """Prepared once in each Python worker, not for every batch."""
    return PowersModulo(key.exponent, key.modulus)


def encrypt_blocks(messages: list[bytes], key: PublicKey) -> list[bytes]:
    """``encrypt_block`` of each of ``messages``, in a fraction of the time when there are hundreds."""
    return [x.to_bytes(key.size_bytes, "big") for x in _powers(key)([_padded(m, key) for m in messages])]


def rsa_encrypt(value: Column, key: PublicKey) -> Column:
    """Binary ciphertext of the UTF-8 bytes of ``value`` (string or binary)."""

    @pandas_udf("binary")
    def _encrypt(values: pd.Series) -> pd.Series:
        encrypted = iter(encrypt_blocks([bytes(v) for v in values if v is not None], key))
        return pd.Series([None if v is None else next(encrypted) for v in values], dtype=object)

    return _encrypt.asNondeterministic()(value.cast("binary"))


def random_keys(per: Column, key: PublicKey) -> Column:
    """For each row a new random 256-bit key: ``secret``, and ``key_enc``, the same encrypted under ``key``.

    ``per`` is any small column of the rows; its values don't matter.
    """

    @pandas_udf("secret binary, key_enc binary")
    def _keys(rows: pd.Series) -> pd.DataFrame:
        secrets = [os.urandom(32) for _ in range(len(rows))]
        return pd.DataFrame({"secret": secrets, "key_enc": [encrypt_block(s, key) for s in secrets]})

    return _keys.asNondeterministic()(per)


def public_key_columns(keys: DataFrame, as_of=None) -> DataFrame:
    """Usable keys with their public columns only (the scan never reads the private one)."""
    usable = keys.filter(F.col("retired_at").isNull())
    if as_of is not None:
        usable = usable.filter(F.col("created_at") <= F.lit(as_of))
    return usable.select("key_id", "modulus_hex", "public_exponent", "created_at")


def current_public_key(keys: DataFrame, as_of=None) -> PublicKey:
    """The usable key with the latest ``created_at`` from a key table.

    A key is usable while ``retired_at`` is NULL (and, when ``as_of`` is
    given, once ``created_at`` has passed). Only the public columns are
    selected, so the private exponent is never read. The key table is tiny
    and fixed in size; one row comes back to the driver.
    """
    rows = (
        public_key_columns(keys, as_of)
        .orderBy(F.col("created_at").desc(), F.col("key_id").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError("no usable encryption key: every key is retired")
    row = rows[0]
    return PublicKey(int(row.key_id), int(row.modulus_hex, 16), int(row.public_exponent))
