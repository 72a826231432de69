"""Column encryption and password hashing.

Encryption is Spark's built-in AES in GCM mode (random nonce per value), so
it runs JVM-side inside whole-stage code generation.  The key never appears
as a literal in a plan: it travels in a one-row DataFrame that is broadcast
and joined on a constant, and plans only show its column name.

Password hashing (PBKDF2-HMAC-SHA256) is the one place that needs Python:
the hash is slow by design and has no Spark built-in.  It runs as Arrow-
batched pandas UDFs.  Stored form: ``pbkdf2_sha256$ITERATIONS$SALT$HASH``
with standard base64 (padded) salt and 32-byte hash.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENCRYPTED_FLAG = "tableguard.encrypted"
KEY_COLUMN = "_column_key"


def derive_key(passphrase: str) -> bytes:
    """The 32-byte AES-256 key of a passphrase: its SHA-256 digest.

    The SQL functions ``encrypt_field`` / ``decrypt_field`` and the DataFrame
    operators share it, so they read each other's ciphertexts.  Use a high-entropy passphrase.
    """
    return hashlib.sha256(passphrase.encode("utf-8")).digest()


def key_row(spark: SparkSession, passphrase: str) -> DataFrame:
    """One row with the derived key."""
    return spark.createDataFrame([(0, bytearray(derive_key(passphrase)))],
                                T.StructType([T.StructField("_kj", T.IntegerType()),
                                              T.StructField(KEY_COLUMN, T.BinaryType())]))


def with_key(df: DataFrame, passphrase: str) -> DataFrame:
    """Attach the derived key as a column through a broadcast one-row join."""
    key = key_row(df.sparkSession, passphrase)
    return df.withColumn("_kj", F.lit(0)).join(F.broadcast(key), "_kj").drop("_kj")


def encrypt_text(c: Column) -> Column:
    """Base64 ciphertext of text ``c`` (NULL stays NULL, '' is encrypted)."""
    return F.base64(F.aes_encrypt(c.cast("binary"), F.col(KEY_COLUMN), F.lit("GCM"), F.lit("DEFAULT")))


def decrypt_text(c: Column, lenient: bool = False) -> Column:
    """Plaintext of base64 ciphertext ``c``; a wrong key fails unless ``lenient``."""
    fn = F.try_aes_decrypt if lenient else F.aes_decrypt
    raw = F.try_to_binary(c, F.lit("base64")) if lenient else F.unbase64(c)
    return fn(raw, F.col(KEY_COLUMN), F.lit("GCM"), F.lit("DEFAULT")).cast("string")


def is_marked_encrypted(df: DataFrame, col: str) -> bool:
    return bool(df.schema[col].metadata.get(ENCRYPTED_FLAG))


def marked(c: Column, name: str, encrypted: bool) -> Column:
    return c.alias(name, metadata={ENCRYPTED_FLAG: encrypted} if encrypted else {})


# --- password hashing -----------------------------------------------------------------

HASH_PREFIX = "pbkdf2_sha256"


def _hashing():
    """Hash and verify functions built as closures.

    UDFs capture these by value, so Python workers need only the standard
    library, not this package, to run them.
    """
    import base64 as b64
    import binascii
    import hashlib as hl
    import hmac as hm
    import os as _os

    prefix = HASH_PREFIX

    def make(secret, iterations, salt=None):
        salt = salt if salt is not None else _os.urandom(16)
        digest = hl.pbkdf2_hmac("sha256", secret.encode("utf-8"), salt, iterations, dklen=32)
        return "$".join([prefix, str(iterations), b64.b64encode(salt).decode("ascii"),
                         b64.b64encode(digest).decode("ascii")])

    def check(secret, stored):
        if secret is None or stored is None:
            return False
        parts = stored.split("$")
        if len(parts) != 4 or parts[0] != prefix or not parts[1].isdigit():
            return False
        try:
            salt = b64.b64decode(parts[2], validate=True)
            want = b64.b64decode(parts[3], validate=True)
        except (ValueError, binascii.Error):
            return False
        iterations = int(parts[1])
        if iterations < 1 or len(want) != 32:
            return False
        got = hl.pbkdf2_hmac("sha256", secret.encode("utf-8"), salt, iterations, dklen=32)
        return hm.compare_digest(got, want)

    return make, check


make_hash, check_hash = _hashing()


def hash_udf(iterations: int):
    """Pandas UDF: a fresh random salt per row, so it is marked non-deterministic."""
    make, _ = _hashing()

    def _hash(secrets: pd.Series) -> pd.Series:
        return secrets.map(lambda v: None if v is None else make(v, iterations))

    return F.pandas_udf(_hash, T.StringType()).asNondeterministic()


def verify_udf():
    """Pandas UDF: does each stored hash verify its secret?"""
    _, check = _hashing()

    def _verify(secrets: pd.Series, stored: pd.Series) -> pd.Series:
        return pd.Series([check(v, h) for v, h in zip(secrets, stored)], dtype=bool)

    return F.pandas_udf(_verify, T.BooleanType())
