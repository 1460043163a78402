"""Rearranged documents against their definition, and the way back.  All texts here are made up."""

import hashlib
import random
import re

import pytest
from logbrook.llm.fill_in_middle import fill_in_middle, original_text, store_in_frames


def rearranged(doc_id, text, moved, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= moved:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes,moved,suffix_first", [(65_536, 100, 50), (1, 60, 30), (9, 100, 0), (40, 100, 100)])
def test_every_text_is_rearranged_and_comes_back(spark, frame_bytes, moved, suffix_first):
    draw = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "one line", "ends\n", "has <S> in it\nand more\n", "<P", "S>\r\n<\n>",
             *("".join(draw.choices(["a", "é", "🙂", "\n", " word", "<", "P>", "\r"], k=draw.randint(1, 80))) for _ in range(80)),
             "long line " * 30_000, "many lines\n" * 30_000]
    texts += texts[9:12]
    docs = spark.createDataFrame([(k or None, t, 1, "x") for k, t in enumerate(texts)],
                                 "doc_id LONG, text STRING, frames INT, form STRING").repartition(3)
    out = fill_in_middle(store_in_frames(docs, frame_bytes), 7, moved, suffix_first)
    rows = {row.doc_id or 0: row for row in out.withColumn("original", original_text(out.output, out.form)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        *found, digest, original = rows[k]
        assert tuple(found[1:]) == rearranged(k or None, text or "", moved, suffix_first)
        assert (digest, original) == (hashlib.sha256(found[-1].encode()).hexdigest(), text or "")
    assert fill_in_middle(store_in_frames(docs.where("false")), 7).count() == 0
