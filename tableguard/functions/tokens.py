"""Keyed stand-ins for values that must not be read: HMAC-SHA256 as column expressions.

The key reaches the tasks in a one-row DataFrame, as with column encryption, so plans and logs don't show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.crypto import derive_key

INNER, OUTER = "_inner_pad", "_outer_pad"


def with_pads(df: DataFrame, secret: str) -> DataFrame:
    """Attach the two padded keys that ``keyed_digest`` reads."""
    key = derive_key(secret).ljust(64, b"\0")
    pads = [(0, *(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C)))]
    row = df.sparkSession.createDataFrame(pads, f"_pj int, {INNER} binary, {OUTER} binary")
    return df.withColumn("_pj", F.lit(0)).join(F.broadcast(row), "_pj").drop("_pj")


def keyed_digest(value: Column) -> Column:
    """The HMAC of a text as 64 hexadecimal digits; NULL for NULL."""
    inner = F.unhex(F.sha2(F.concat(F.col(INNER), value.cast("binary")), 256))
    return F.sha2(F.concat(F.col(OUTER), inner), 256)
