"""Removal of long passages that occur more than once, by suffix order over the corpus.

Few passages of a corpus repeat, so texts are first thinned without loss: among
the short hashes inside a passage, the smallest is the same wherever the
passage stands.  Only passages whose smallest hash occurs elsewhere can repeat,
and equal ones share it.  So stretches of text are dealt out by that hash, and
each task orders the suffixes of its own (``suffix_order``).  A passage repeats
where two neighbours in that order agree for its whole length.

Every text that holds a common passage adds stretches of its own at the edges,
all under one hash.  The stretches of such crowded hashes are too many for one
task, so all their passages are sorted over all tasks, and neighbours compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.inputs import id_and_text, stored
from logbrook.llm.suffix_order import NONE, suffix_places

#: A passage is this many symbols, each a hash of its bytes; two steps decide by nine.
SYMBOLS, STEPS = 8, 2

#: Passages of a text that are hashed at a time, and starts in a stretch at most.
AT_ONCE, STRETCH = 1 << 20, 2_048

#: A hash whose stretches may have more bytes than this is crowded.
SORTED_BYTES = 2_000_000

#: Bytes of smaller groups whose suffixes a task orders at a time, about.
AT_A_TIME = 500_000

_ODD = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes."""
    global _powers
    top = AT_ONCE + 4096
    if len(_powers) <= top:
        factors = np.full(top + 1, _ODD, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
    n = len(data)
    if n > top:
        return np.concatenate([_hashes(data[k:k + AT_ONCE + width - 1], width) for k in range(0, n - width + 1, AT_ONCE)])
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=total[1:])
    mixed = (total[width:] - total[:-width]) * _powers[top - n + width:top + 1][::-1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    return best(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _passages(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of a text: the first start, the hashes and the smallest hash inside the passage at every start."""
    width = length // 2
    for start in range(0, len(data) - length + 1, AT_ONCE):
        hashes = _hashes(data[start:start + AT_ONCE + length - 1], width)
        yield start, hashes, _sliding(hashes, length - width + 1, np.minimum)


def _chosen(hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest of some passage."""
    reach = len(hashes) - len(least)
    edge = np.zeros(reach, np.uint64)
    return np.flatnonzero(hashes == _sliding(np.concatenate([edge, least, edge]), reach + 1, np.maximum))


def _turns(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and after last start of neighbouring passages with the same smallest hash."""
    turns = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return turns, np.append(turns[1:], len(least))


def anchors(data: np.ndarray, length: int, most: int) -> np.ndarray:
    """The smallest hashes of all passages, each listed for every ``length`` bytes of its stretches, up to ``most`` times.

    One that stands at several places is listed twice at least.
    """
    places, owners, sizes = [], [], []
    for _, hashes, least in _passages(data, length):
        first, end = _turns(least)
        places.append(hashes[_chosen(hashes, least)])
        owners.append(least[first])
        sizes.append((end - first + length - 1) // length)
    if not places:
        return np.empty(0, np.uint64)
    values, counts = np.unique(np.concatenate(places), return_counts=True)
    lengths = np.bincount(np.searchsorted(values, np.concatenate(owners)), np.concatenate(sizes), len(values))
    return np.repeat(values, np.minimum(np.maximum(np.minimum(counts, 2), lengths.astype(np.int64)), most))


def stretches(data: np.ndarray, length: int, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """(hash, first, after last) start of neighbouring passages whose smallest hash is one of ``shared``."""
    found = []
    for start, _, least in _passages(data, length):
        turns, ends = _turns(least)
        own = np.isin(least[turns], shared)
        for anchor, low, high in zip(least[turns[own]].view(np.int64).tolist(), turns[own].tolist(), ends[own].tolist()):
            found += [(anchor, start + x, start + min(x + STRETCH, high)) for x in range(low, high, STRETCH)]
    return found


def repeated_starts(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For distinct texts that each stand at ``counts`` places: the starts of passages that stand at several."""
    width = length // SYMBOLS
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    n = len(data) - length
    place = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    room = np.repeat(sizes, sizes) - place
    symbols = _hashes(data, width)[:n].view(np.int64).copy()
    symbols[room < width] = NONE
    before = suffix_places(symbols, place, room, width, STEPS)
    starts = np.flatnonzero(room >= length)
    passage = _hashes(data, length)[:n][starts]
    order = np.lexsort((passage, before[starts]))
    same = passage[order[1:]] == passage[order[:-1]]
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    twice |= np.array(counts)[text_of[starts[order]]] > 1
    found = np.sort(starts[order[twice]])
    return np.split(place[found].astype(np.int32), np.searchsorted(text_of[found], np.arange(1, len(texts))))


def _sorted_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Decide the stretches of a task, which come ordered by hash."""
    held: dict[tuple[int, int], list] = {}
    same_hash: dict[tuple[int, int], list] = {}
    rows: list[tuple[int, int, np.ndarray]] = []
    size, last = 0, None

    def close() -> None:
        """Take over the stretches of one hash.  Copies that only meet each other need no order."""
        nonlocal same_hash, size
        alone = len(same_hash) == 1
        for key, (text, n) in same_hash.items():
            if alone and n > 1:
                rows.append((*key, np.arange(len(text) - length + 1, dtype=np.int32)))
            else:
                held[key] = [text, n]
                size += len(text)
        same_hash = {}

    def decided() -> pa.RecordBatch:
        nonlocal held, rows, size
        if held:
            found = repeated_starts([text for text, _ in held.values()], [n for _, n in held.values()], length)
            rows += [(*key, starts) for key, starts in zip(held, found) if len(starts)]
        columns, rows, held, size = list(zip(*rows)) if rows else [()] * 3, [], {}, 0
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.list_(pa.int32())))], [*OWN, "repeated"])

    for batch in batches:
        for anchor, own, more, n, text in zip(*(column.to_pylist() for column in batch.columns)):
            if anchor != last:
                close()
                last = anchor
                if size >= AT_A_TIME:
                    yield decided()
            same_hash.setdefault((own, more), [text, 0])[1] += n
    close()
    yield decided()


OWN = ["own_hash", "own_more"]


def _equal_neighbours(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Mark the rows of a sorted partition whose ``columns`` equal those of a row beside them (``twice``).

    The first and the last row also have neighbours in other partitions (``edge``).
    """
    held, held_twice, first = None, False, True

    def marked(rows: pa.RecordBatch, twice: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*rows.columns, pa.array(twice), pa.array(edge)], [*rows.schema.names, "twice", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        values = [batch.column(name).to_numpy() for name in columns]
        same = np.logical_and.reduce([value[1:] == value[:-1] for value in values])
        twice = np.append(held_twice, same) | np.append(same, False)
        edge = np.zeros(len(twice), bool)
        edge[0] = first
        if len(twice) > 1:
            yield marked(batch.slice(0, len(twice) - 1), twice[:-1], edge[:-1])
            first = False
        held, held_twice = batch.slice(len(twice) - 1), bool(twice[-1])
    if held is not None:
        yield marked(held, np.array([held_twice]), np.array([True]))


def cut_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes, strings never cross documents, and all are judged on
    the input, so every occurrence goes, the first one too.  Returns for every
    row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` of the remaining bytes, ``kept``, their text without broken
    characters, which is null where nothing was removed, and ``text_hash``, the
    XXH64 of the input text, for joins.  A null text is an empty one.  Repeated rows are
    copies of each other.  A null id stays.
    """
    if length < 2 * SYMBOLS or length % SYMBOLS or length > 4096:
        raise ValueError(f"a passage has up to 4096 bytes, a multiple of {SYMBOLS}")
    key = ["text_hash", "more_hash"]
    crowd = max(2, SORTED_BYTES // (2 * length))  # what is listed once has less than two passages
    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("more_hash"))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found = [], [], []
            for text in batch.column(1):
                data = text.as_py().encode()
                sizes.append(len(data))
                digests.append(hashlib.sha256(data).hexdigest())
                found.append(anchors(np.frombuffer(data, np.uint8), length, crowd).view(np.int64))
            yield pa.record_batch([batch.column(0), batch.column(2), batch.column(3), pa.array(sizes, pa.int64()),
                                   pa.array(digests), pa.array(found, pa.list_(pa.int64()))],
                                  ["doc_id", *key, "n_bytes", "sha256", "anchors"])

    known = texts.mapInArrow(anchored, "doc_id long, text_hash long, more_hash long, n_bytes long, sha256 string, "
                                       "anchors array<long>")
    known = stored(known.withColumn("row_key", F.monotonically_increasing_id()), "anchors")
    # Whole copies: every byte repeats, and one of them stands for all in what follows.
    copies = (known.where(F.col("n_bytes") >= length).groupBy(key).agg(F.min("row_key").alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    copies = stored(copies, "copies")
    marked = known.join(copies, key, "left").where("n is null or row_key = first")
    places = marked.select("text_hash", F.explode("anchors").alias("anchor"))
    shared = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    crowded = F.col("n") >= crowd
    once_a_text = marked.select("text_hash", F.explode(F.array_distinct("anchors")).alias("anchor"))
    suspects = once_a_text.join(shared, "anchor").groupBy("text_hash").agg(
        F.collect_set(F.when(~crowded, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(crowded, F.col("anchor"))).alias("crowded"))
    # Copies mostly differ in their ids, so joining by id as well spreads them.  Repeated rows
    # do not, and meet where they are joined: one of them stays.
    by_id = [*key, "known_id", "no_id"]
    id_parts = {"known_id": F.coalesce("doc_id", F.lit(0)), "no_id": F.col("doc_id").isNull()}
    wanted = marked.withColumns(id_parts).select(*by_id).join(suspects, "text_hash")
    suspects = stored(texts.withColumns(id_parts).join(wanted, by_id).dropDuplicates(by_id)
                      .select(*key, "text", "shared", "crowded"), "suspects")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], int, int, tuple[int, int], bytes]]:
        """For every batch, an iterator of (text key, start, hash, own hashes, bytes) of its stretches."""
        def of_batch(batch: pa.RecordBatch):
            for *text_key, text, wanted_here in zip(*batch.columns):
                data = text.as_py().encode()
                text_key = [x.as_py() for x in text_key]
                for anchor, a, b in stretches(np.frombuffer(data, np.uint8), length,
                                              wanted_here.values.to_numpy().view(np.uint64)):
                    part = data[a:b + length - 1]
                    digest = xxhash.xxh3_128_intdigest(part)
                    yield text_key, a, anchor, ((digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)), part
        return map(of_batch, batches)

    def table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * len(names)
        return pa.record_batch([pa.array(c, pa.binary() if name == "bytes" else pa.int64())
                                for c, name in zip(columns, names)], names)

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in cut(batches):
            yield table([(*text_key, at, *own) for text_key, at, _, own, _ in found], [*key, "at", *OWN])

    def with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in cut(batches):
            distinct: dict[tuple[int, int], list] = {}
            for _, _, anchor, own, part in found:
                distinct.setdefault(own, [anchor, *own, 0, part])[3] += 1
            yield table(list(distinct.values()), ["anchor", *OWN, "n", "bytes"])

    def with_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of every passage of distinct stretches, once a stretch, at its first start.

        ``n`` counts all its places in the copies of the stretch, so a long run of one character adds one row.
        """
        for batch in (whole.slice(k, 1000) for whole in batches for k in range(0, whole.num_rows, 1000)):
            found = [np.unique(_hashes(np.frombuffer(part.as_py(), np.uint8), length).view(np.int64),
                               return_index=True, return_counts=True) for part in batch.column("bytes")]
            sizes = [len(own) for own, _, _ in found]
            passages, starts, times = (np.concatenate(column) for column in zip(*found))
            anchor, *own, n = (np.repeat(batch.column(name).to_numpy(), sizes) for name in ["anchor", *OWN, "n"])
            yield pa.record_batch([pa.array(c) for c in (anchor, *own, n * times, passages, starts.astype(np.int32))],
                                  ["anchor", *OWN, "n", "passage", "start"])

    def repeated_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The starts that need no comparison: all of a stretch with copies, and passages that stand in one twice."""
        for batch in batches:
            found = []
            for n, part in zip(batch.column("n").to_pylist(), batch.column("bytes")):
                _, passage, times = np.unique(_hashes(np.frombuffer(part.as_py(), np.uint8), length),
                                              return_inverse=True, return_counts=True)
                found.append(np.flatnonzero(n * times[passage] > 1).astype(np.int32))
            yield pa.record_batch([*(batch.column(name) for name in OWN), pa.array(found, pa.list_(pa.int32()))],
                                  [*OWN, "repeated"])

    def distinct_stretches(column: str) -> DataFrame:
        return suspects.where(F.size(column) > 0).select(*key, "text", column).mapInArrow(
            with_bytes, "anchor long, own_hash long, own_more long, n long, bytes binary")

    ordered = (distinct_stretches("shared").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(lambda batches: _sorted_stretches(batches, length),
                           "own_hash long, own_more long, repeated array<int>"))
    crowds = stored(distinct_stretches("crowded").groupBy("anchor", *OWN).agg(
        F.sum("n").alias("n"), F.first("bytes").alias("bytes")), "crowds")
    known_within = crowds.mapInArrow(repeated_within, "own_hash long, own_more long, repeated array<int>").where(
        F.size("repeated") > 0)
    passages = crowds.mapInArrow(
        with_passages, "anchor long, own_hash long, own_more long, n long, passage long, start int")
    beside = stored(passages.repartitionByRange(F.col("anchor"), F.col("passage"), F.col("own_hash"), F.col("start"))
                    .sortWithinPartitions("anchor", "passage")
                    .mapInArrow(lambda batches: _equal_neighbours(batches, ["anchor", "passage"]),
                                "anchor long, own_hash long, own_more long, n long, passage long, start int, "
                                "twice boolean, edge boolean"), "beside")
    # Two rows per task at most, so a passage has few of them however common it is.
    at_edges = (beside.where("edge").groupBy("anchor", "passage")
                .agg(F.count("*").alias("rows"), F.collect_list(F.struct(*OWN, "start", "n", "twice")).alias("row"))
                .where("rows > 1").select(F.inline("row")).where("not twice"))
    counted = (beside.where("twice").select(*OWN, "start", "n").union(at_edges.drop("twice")).where("n = 1")
               .groupBy(OWN).agg(F.collect_list("start").alias("repeated")))
    per_text = (suspects.select(*key, "text", F.concat("shared", "crowded").alias("all"))
                .mapInArrow(places_of, "text_hash long, more_hash long, at long, own_hash long, own_more long")
                .join(ordered.union(known_within).union(counted), OWN).groupBy(key)
                .agg(F.collect_list(F.struct("at", "repeated")).alias("stretches")))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[row].as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                found = batch.column("stretches")[row].values
                starts = found.field("repeated")
                starts = starts.flatten().to_numpy() + np.repeat(
                    found.field("at").to_numpy(), starts.value_lengths().to_numpy())
                edges[starts] += 1  # every start belongs to one stretch
                edges[starts + length] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                rows.append((*(batch.column(name)[row].as_py() for name in key), int(gone.sum()), spans,
                             hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                [*key, "n_removed", "n_spans", "new_sha256", "kept"])

    changed = suspects.select("text", *key).join(per_text, key).mapInArrow(
        removed, "text_hash long, more_hash long, n_removed long, n_spans long, new_sha256 string, kept string")
    copied = F.col("n").isNotNull()
    return (known.drop("anchors", "row_key").join(copies, key, "left").join(changed, key, "left").select(
        "doc_id", "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("new_sha256", "sha256")).alias("kept_sha256"),
        F.when(copied, F.lit("")).otherwise(F.col("kept")).alias("kept"), "text_hash"))
