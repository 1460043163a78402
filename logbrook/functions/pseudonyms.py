"""Keyed pseudonyms from built-in functions.

A pseudonym is the HMAC-SHA256 of a text, so nobody without the secret can
confirm a guess.  The secret reaches the tasks as the result of a subquery,
which keeps it out of query plans and the logs that hold them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes of a SHA-256 block, to which a key is padded.
BLOCK = 64

#: Hex digits of a pseudonym: 128 bits, so different texts get different ones.
DIGITS = 32


def pseudonymizer(spark: SparkSession, secret: bytes) -> Callable[[Column], Column]:
    """A function from a text column to its pseudonyms under ``secret``; null stays null."""
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError(f"a secret has 16 to {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    pads = spark.createDataFrame([(inner, outer)], "inner_pad BINARY, outer_pad BINARY")
    inner_pad, outer_pad = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()

    def pseudonym(text: Column) -> Column:
        digest = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
        return F.substring(F.sha2(F.concat(outer_pad, digest), 256), 1, DIGITS)

    return pseudonym
