"""Strict checks of profile values (RFC 8259 JSON objects keyed by user).

Spark's JSON readers are lenient (single quotes, NaN, comments can be
allowed), so well-formedness is decided by Python's standard JSON decoder
with non-standard constants rejected.  This is a small per-value helper run
as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _decode(text):
    return json.loads(text, parse_constant=_reject_constant, parse_int=len)  # numbers may have any length


def _decode_deep(text):
    """The outermost object or array of a text that nests too deeply for the decoder.

    Containers are decoded from the inside out, each with a number in place of
    those inside it, so every one is checked and none is nested.
    """
    opened, at, value = [[]], 0, None
    for mark in re.finditer(r'"(?:[^"\\]|\\.)*+"|[\[\]{}]', text, re.S):
        if mark[0] in "[{":
            opened[-1].append(text[at:mark.start()])
            opened.append([])
            at = mark.start()
        elif mark[0] in "]}":
            value = _decode("".join(opened.pop()) + text[at:mark.end()])
            if not opened:
                raise ValueError("closed more often than opened")
            opened[-1].append(" 0 ")
            at = mark.end()
    if len(opened) > 1:
        raise ValueError("not closed")
    _decode("".join(opened[0]) + text[at:])
    return value


def profile_problem(text, key):
    """``invalid_json``, ``not_object``, ``key_mismatch`` or None for a good profile."""
    try:
        try:
            doc = _decode(text)
        except RecursionError:
            doc = _decode_deep(text)
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "not_object"
    user = doc.get("user")
    if key is None or not isinstance(user, str) or user != key:
        return "key_mismatch"
    return None


@pandas_udf(StringType())
def profile_check(texts: pd.Series, keys: pd.Series) -> pd.Series:
    out = [profile_problem(t, None if k is None or (isinstance(k, float) and k != k) else k)
           for t, k in zip(texts, keys)]
    return pd.Series(out, dtype="object")
