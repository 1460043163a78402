"""Java-compatible splitting, UTF-8 decoding and line splitting on hand-made rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logbrook.functions.text import LEGACY_SEPARATOR, TAB, decode_utf8, field_at, java_split, words
from logbrook.sources.files import file_lines, line_end_style, split_lines


def java_split_model(text, sep):
    """String.split(quoted sep): keep leading/inner empties, drop trailing empties."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


WORD_CASES = [("a  a", ["a", "", "a"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), (" ", []),
              ("a\ta", ["a\ta"]), ("a\r", ["a\r"]), ("  x y  ", ["", "", "x", "y"])]


def test_words_follow_java_split(spark):
    df = spark.createDataFrame([(t,) for t, _ in WORD_CASES] + [(None,)], "t string")
    got = [r.w for r in df.select(words("t").alias("w")).collect()]
    assert got == [w for _, w in WORD_CASES] + [None]


FIELD_CASES = [
    ("a\tb\tc\td\t10.0.0.1", TAB, "10.0.0.1"),
    ("a\tb\tc\td\t10.0.0.1", LEGACY_SEPARATOR, None),
    ("a//tb//tc//td//t10.0.0.1", LEGACY_SEPARATOR, "10.0.0.1"),
    ("a\tb\tc\td\t\tf", TAB, ""),
    ("a\tb\tc\td\t", TAB, None),
    ("a\tb\tc\td\t \t", TAB, " "),
]


@pytest.mark.parametrize("line,sep,ip", FIELD_CASES)
def test_field_four(spark, line, sep, ip):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(field_at(java_split("v", sep), 4)).first()[0] == ip


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="a \t/t", max_size=8))
def test_split_matches_java_model(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(java_split("v", " ").alias("s"), java_split("v", TAB).alias("t"),
                    java_split("v", LEGACY_SEPARATOR).alias("l")).first()
    assert got.s == java_split_model(text, " ")
    assert got.t == java_split_model(text, "\t")
    assert got.l == java_split_model(text, "//t")


def test_decode_replaces_invalid_sequences(spark):
    # Deliberately corrupted byte strings, made up for this test.
    cases = [b"abc", b"\xe2\x82\x41", b"\xc0\xaf", b"\xed\xa0\x80x", b"\xf0\x9f\x98", b"ok\xef\xbf\xbd", b"", None]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == [None if c is None else c.decode("utf-8", "replace") for c in cases]


def test_file_bytes_to_lines(spark):
    # Made-up file content: BOM, mixed line ends, a form feed and a stray byte.
    content = b"\xef\xbb\xbfa\r\nb\rc\n\nd\x0c\xff\ne"
    df = spark.createDataFrame([("f", content), ("empty", b""), ("end", b"x\n\n")], "path string, content binary")
    got = {r.path: r.lines for r in df.select("path", split_lines(F.col("content")).alias("lines")).collect()}
    assert got["f"] == ["a", "b", "c", "", "d\x0c�", "e"]
    assert got["empty"] == []
    assert got["end"] == ["x", ""]
    numbered = file_lines(df).where("path = 'f'").orderBy("line_no").collect()
    assert [r.line_no for r in numbered] == [1, 2, 3, 4, 5, 6]


def test_line_end_styles(spark):
    df = spark.createDataFrame([(b"a\nb\n",), (b"a\r\nb",), (b"a\rb",), (b"a\r\nb\n",), (b"ab",)], "c binary")
    got = [r[0] for r in df.select(line_end_style(F.col("c"))).collect()]
    assert got == ["lf", "crlf", "cr", "mixed", "none"]


def test_short_rows_drop_or_fail(spark):
    from pyspark.errors import PySparkException

    from logbrook.functions.text import keep_present
    df = spark.createDataFrame([("a\tb\tc\td\te",), ("a\tb",)], "v string").select(java_split("v", TAB).alias("f"))
    assert keep_present(df.select(F.get("f", F.lit(4)).alias("ip")), "ip").count() == 1
    with pytest.raises(PySparkException):
        keep_present(df.select(F.get("f", F.lit(4)).alias("ip")), "ip", on_error="fail").collect()
    with pytest.raises(ValueError):
        keep_present(df.select(F.get("f", F.lit(4)).alias("ip")), "ip", on_error="skip")


def test_dropped_records_are_reported(spark, sf_small, capsys):
    from pyspark.sql import Observation

    from logbrook.plans.access import ip_count, ip_count_with_report
    obs = Observation("ip_count")
    counts = ip_count(spark, sf_small, observation=obs).collect()
    assert obs.get["kept"] == sum(r.cnt for r in counts)
    assert obs.get["dropped_short"] > 0
    assert sorted(ip_count_with_report(spark, sf_small).collect()) == sorted(counts)
    assert f"ip_count: {obs.get['dropped_short']} records" in capsys.readouterr().out


def test_split_parallel_numbering_matches_whole_file_lines(spark, tmp_path):
    import random

    from logbrook.sources.files import numbered_text_lines, read_files
    rng = random.Random(11)
    ends = [b"\n", b"\r\n", b"\r"]
    # Made-up files: a large one with mixed line ends, a BOM, blank lines and a stray byte,
    # a small one without a final line end, and an empty one.
    big = b"\xef\xbb\xbf" + b"".join(
        (b"line %d " % i) + b"x" * rng.randint(0, 300) + (b"\xff" if i % 97 == 0 else b"") + rng.choice(ends)
        for i in range(3000)) + b"\n\n"
    (tmp_path / "big.txt").write_bytes(big)
    (tmp_path / "small.txt").write_bytes(b"a\r\nb")
    (tmp_path / "empty.txt").write_bytes(b"")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = sorted((r.path, r.line_no, r.value) for r in numbered_text_lines(spark, str(tmp_path)).collect())
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = sorted((r.path, r.line_no, r.value) for r in file_lines(read_files(spark, str(tmp_path))).collect())
    assert got == expected
    assert len(expected) == 3001 + 2
