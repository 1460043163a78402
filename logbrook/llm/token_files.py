"""Token-id files: whole corpora as word-packed ids, in ascending document order.

A corpus is a folder of Parquet files that a Spark job writes and any Spark
reader opens.  A row is a block: some consecutive whole documents, their ids
packed into 64-bit words (``simple8b``), and the word at which each document
begins, so that one document can be decoded without the others.  Each shard
holds one range of document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook.llm import simple8b
from logbrook.llm.chunked_tokenizer import shared_tokenizer
from logbrook.llm.inputs import id_and_text

BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "word_offsets array<long>, words binary")
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

#: Ids after which a block ends; a longer document makes a longer block.
BLOCK_IDS = 65_536


def _table(columns: list, schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)],
                           [name for name, _ in fields])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` and write all ids to the new folder ``path``.

    Documents lie in ascending id order, null ids first and rows of one id in
    the order of their texts.  Null and empty texts hold the end id alone.  An
    empty table gives a folder without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_json)
        end = np.array([end_id], "<u4")
        shard = TaskContext.get().partitionId()
        doc_ids, documents = [], []
        block = first = held = 0

        def packed() -> pa.RecordBatch:
            lengths = np.array([len(ids) for ids in documents])
            words = simple8b.pack(np.concatenate(documents))
            offsets = np.searchsorted(simple8b.layout(words)[2], np.cumsum(lengths) - lengths, side="right") - 1
            return _table([[x] for x in (shard, block, first, held, doc_ids, lengths, offsets,
                                         words.astype("<u8").tobytes())], BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                documents.append(np.concatenate([tokenizer.encode(text.as_py()), end]))
                held += len(documents[-1])
                if held >= BLOCK_IDS:
                    yield packed()
                    block, first, held = block + 1, first + held, 0
                    doc_ids, documents = [], []
        if doc_ids:
            yield packed()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (id_and_text(docs, id_col, text_col).repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token folder: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first_id, doc_ids, lengths, words = (column[row].as_py() for column in batch.columns)
                ids = simple8b.unpack(np.frombuffer(words, "<u8")).astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield _table([doc_ids, first_id + starts, lengths, [ids[a:b].tobytes() for a, b in zip(starts, ends)]],
                             DOCUMENT_SCHEMA)

    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard, that is per task that wrote the files, however many documents there are.
    before = (stored.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
              .select("shard", (F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")).alias("before")))
    return (stored.join(F.broadcast(before), "shard")
            .select((F.col("before") + F.col("first_id")).alias("first_id"), "doc_ids", "lengths", "words")
            .mapInArrow(documents, DOCUMENT_SCHEMA))
