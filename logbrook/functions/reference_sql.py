"""Building blocks for the reference SQL (DuckDB dialect) that tests compare jobs with.

:func:`utf8_text` decodes a BLOB the way the jobs do: each invalid UTF-8
sequence (one maximal invalid subpart) becomes U+FFFD.  The BLOB's hex form
is cut into tokens, each a whole valid sequence, a truncated prefix of one,
or a single byte; tokens that are not valid sequences are replaced.
"""

from __future__ import annotations

_C = "[89AB][0-9A-F]"
_V1 = "[0-7][0-9A-F]"
_V2 = f"(?:C[2-9A-F]|D[0-9A-F]){_C}"
_V3 = f"(?:E0[AB][0-9A-F]{_C}|(?:E[1-9A-C]|E[EF]){_C}{_C}|ED[89][0-9A-F]{_C})"
_V4 = f"(?:F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}{_C}|F[1-3]{_C}{_C}{_C}|F48[0-9A-F]{_C}{_C})"
_T3 = f"(?:E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF]){_C}|ED[89][0-9A-F])"
_T4 = f"(?:F0(?:9[0-9A-F]|[AB][0-9A-F])(?:{_C})?|F[1-3]{_C}(?:{_C})?|F48[0-9A-F](?:{_C})?)"
VALID_SEQUENCE = f"(?:{_V4}|{_V3}|{_V2}|{_V1})"
TOKEN = f"{_V4}|{_V3}|{_V2}|{_V1}|{_T4}|{_T3}|.."


def utf8_tokens(blob: str) -> str:
    return f"regexp_extract_all(hex({blob}), '{TOKEN}')"


def utf8_text(blob: str) -> str:
    """DuckDB expression: BLOB to VARCHAR with U+FFFD for invalid sequences."""
    fixed = (f"list_transform({utf8_tokens(blob)}, lambda t: CASE WHEN regexp_full_match(t, "
             f"'{VALID_SEQUENCE}') THEN t ELSE 'EFBFBD' END)")
    return f"decode(unhex(array_to_string({fixed}, '')))"


def utc(ts: str) -> str:
    """DuckDB expression: a stored instant as a plain UTC timestamp."""
    return f"timezone('UTC', {ts})"


def java_split(text: str, sep_sql: str, sep_regex: str) -> str:
    """DuckDB expression: Java ``String.split`` of ``text`` at a literal separator."""
    stripped = f"regexp_replace({text}, '(?:{sep_regex})+$', '')"
    return (f"CASE WHEN {text} IS NULL THEN NULL WHEN {text} <> '' AND {stripped} = '' "
            f"THEN []::VARCHAR[] ELSE string_split({stripped}, {sep_sql}) END")


def records_once(where: str = "TRUE") -> str:
    """DuckDB subquery: topic_records rows matching ``where``, one per (topic, partition, offset)."""
    return (f"(SELECT * FROM topic_records WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY topic, \"partition\", \"offset\") = 1)")
