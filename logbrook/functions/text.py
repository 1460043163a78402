"""Text column expressions: UTF-8 decoding and Java-compatible splitting.

Records travel as bytes.  Decoding replaces every invalid UTF-8 sequence by
U+FFFD (one per maximal invalid subpart, as Java and Python decoders do), and
keeps nulls null.  Splitting follows ``java.lang.String.split``: leading and
inner empty tokens are kept, trailing empty tokens are dropped, an empty text
gives one empty token and a text made only of separators gives none.  Spark's
own ``split`` keeps trailing empty tokens, so the trailing run of separators is
removed first.  Everything here is a built-in expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field separator of the ``web.access`` topic: one tab.
TAB = "\t"
#: Field separator of the ``web.access.legacy`` topic: the three characters //t.
LEGACY_SEPARATOR = "//t"
#: Separator of the words of prose lines: one space.
SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """Text to UTF-8 bytes (the inverse of :func:`decode_utf8` on valid text)."""
    return _col(c).cast("binary")


def java_split(c: Column | str, separator: str) -> Column:
    """Split at every occurrence of the literal ``separator``, Java style.

    The separator must not overlap itself (tab, space and ``//t`` do not).
    """
    text = _col(c)
    quoted = re.escape(separator)
    if separator == SPACE:
        # rtrim removes exactly the trailing U+0020 characters.
        stripped = F.rtrim(text)
    else:
        stripped = F.regexp_replace(text, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return (F.when(text.isNull(), F.lit(None))
            .when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted)))


def words(c: Column | str) -> Column:
    """The words of a prose line: Java split at single spaces."""
    return java_split(c, SPACE)


def field_at(fields: Column | str, index: int) -> Column:
    """Zero-based field of a field list; null when the list is shorter."""
    return F.get(_col(fields), F.lit(index))


def keep_present(df, column: str, on_error: str = "drop"):
    """Rows that have the field in ``column``; ``on_error="fail"`` raises on a record too short for it (null).

    Dropping is the default; failing stops the job on the first short record,
    the behaviour of a program that reads the field without checking.
    """
    present = F.col(column).isNotNull()
    if on_error == "drop":
        return df.where(present)
    if on_error == "fail":
        return df.where(F.when(present, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"record has no field for {column}"))))
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def separator_for_topic(topic: Column | str) -> Column:
    """The field separator an access topic uses (tab, or //t for the legacy topic)."""
    return F.when(_col(topic) == F.lit("web.access.legacy"), F.lit(LEGACY_SEPARATOR)).otherwise(F.lit(TAB))


def split_access_fields(value: Column | str, topic: Column | str) -> Column:
    """Fields of an access line, using the separator of its topic."""
    return (F.when(_col(topic) == F.lit("web.access.legacy"), java_split(value, LEGACY_SEPARATOR))
            .otherwise(java_split(value, TAB)))


#: Characters that are parts of a normalised word: letters, marks and numbers.
WORD_CHARS = r"[\p{L}\p{M}\p{N}]+"


def normalized_words(normalized_text: Column | str) -> Column:
    """Maximal runs of letters, marks and numbers of an already normalised text."""
    return F.regexp_extract_all(_col(normalized_text), F.lit(WORD_CHARS), F.lit(0))
