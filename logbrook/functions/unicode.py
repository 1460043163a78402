"""Unicode helpers that Spark has no built-in for, as Arrow-batched pandas UDFs.

* :func:`fold_text` normalises text for case- and form-insensitive word
  counting: NFC, full case folding, NFC again.
* :func:`first_invalid_utf8` gives the byte position where the first invalid
  UTF-8 sequence starts (strict Unicode definition: overlong forms,
  surrogates, code points above U+10FFFF, stray continuation bytes and
  truncated sequences are invalid).

Both are small per-value helpers; Spark partitions and shuffles the work.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType

# Ship these helpers to the Python workers by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(text):
    if text is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())


@pandas_udf(StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    return texts.map(_fold, na_action="ignore")


def _first_bad(data):
    if data is None:
        return None
    try:
        bytes(data).decode("utf-8", errors="strict")
    except UnicodeDecodeError as err:
        return err.start
    return -1


@pandas_udf(LongType())
def first_invalid_utf8(values: pd.Series) -> pd.Series:
    """Byte position of the first invalid sequence; -1 when valid, null for null."""
    return values.map(_first_bad, na_action="ignore").astype("Int64")
