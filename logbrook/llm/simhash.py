"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two fingerprints within the radius agree on enough whole bit blocks to share a
key, so only fingerprints with a common key are compared, with bit planes.
Documents of one fingerprint are compared once.  Keys that very many
fingerprints share are split into tiles, and tiles meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.bit_planes import close_pairs, join_sets
from logbrook.llm.components import connected_components
from logbrook.llm.inputs import id_and_text, stored

SEED = 42

#: Blocks beyond the radius on which close fingerprints must agree: more make rarer, but more, keys.
SPARE_BLOCKS = 3

#: Fingerprints of one key that a task compares with one another at most, times two.
TILE = 16_384


def fingerprint(text: str, words_per_shingle: int) -> int:
    """Bits set in over half of the shingles' 64-bit XXH64 hashes, as an unsigned integer.

    Only A-Z are lower-cased and only ASCII white space separates words.  A text
    shorter than one shingle is one shingle; a text without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):  # whole texts in bounded memory
        part = hashes[start:start + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer, for every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return id_and_text(docs, id_col, text_col).mapInArrow(hashed, "doc_id long, bits long")


def _block_masks(radius: int) -> list[int]:
    """Masks of which close fingerprints agree on at least one: with ``radius`` differing
    bits, at least SPARE_BLOCKS of radius + SPARE_BLOCKS blocks are equal."""
    count = radius + SPARE_BLOCKS
    edges = [64 * k // count for k in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) - (sum(chosen) >> 63 << 64) for chosen in combinations(blocks, SPARE_BLOCKS)]


def _close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join the representatives of fingerprints within the radius.

    Each task sends no more links than it has fingerprints: enough to connect
    what is close, not every pair.
    """
    keys = fingerprints.select("representative", "bits", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("bits").bitwiseAND(F.lit(mask)).alias("part"))
        for k, mask in enumerate(_block_masks(radius))])).alias("key")).select("representative", "bits", "key.*")
    sizes = keys.groupBy("block", "part").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / TILE)
    tile = F.pmod(F.xxhash64("bits"), tiles)
    met = (keys.join(sizes, ["block", "part"]).withColumn("tiles", tiles).withColumn("tile", tile)
           .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
           .select("representative", "bits", F.xxhash64("block", "part", F.least("tile", "other"),
                                                        F.greatest("tile", "other")).alias("run")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            node, bits, run = (rows.column(k).to_numpy() for k in range(3))
            label = np.arange(len(node))
            for i, j in close_pairs(bits.view(np.uint64), run, radius):
                join_sets(label, i, j)
            moved = np.flatnonzero(label != np.arange(len(node)))
            return pa.record_batch([pa.array(node[moved]), pa.array(node[label[moved]])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column(2).to_numpy()
            cut = int(np.searchsorted(last, last[-1]))  # the last run may go on
            if cut or held and held[-1].column(2)[-1].as_py() != last[-1]:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return met.repartition("run").sortWithinPartitions("run").mapInArrow(linked, "a long, b long")


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group, for every row.  A null text
    is an empty one; texts without words have fingerprint zero and link like
    any other.  A row without an id keeps its fingerprint, gets no component
    and links nothing.  Rows of one id belong together.
    """
    hashed = stored(simhash_fingerprints(docs, words_per_shingle, id_col, text_col), "fingerprints")
    with_id = hashed.where("doc_id is not null")
    fingerprints = stored(with_id.groupBy("bits").agg(F.min("doc_id").alias("representative")), "representatives")
    # An id with several texts has several fingerprints, which its rows link.
    several = (with_id.groupBy("doc_id").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
               .where("low <> high").select("doc_id"))
    same_id = (with_id.join(several, "doc_id").join(fingerprints, "bits")
               .select(F.col("doc_id").alias("a"), F.col("representative").alias("b")))
    groups = connected_components(_close_links(fingerprints, radius).union(same_id))
    named = (fingerprints.join(groups, F.col("representative") == F.col("node"), "left")
             .select("bits", F.coalesce("component", "representative").alias("component_id")))
    return hashed.join(named, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
