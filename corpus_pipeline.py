"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
works on all that its predecessor kept; all but the last return the columns of
the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.llm import queries, repeats, simhash
from logbrook.llm.inputs import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Rows without an id stay."""
    scores = queries.score_documents(docs, read_table(spark, data_dir, "labels"))
    rejected = scores.groupBy("doc_id").agg(F.max("predicted").alias("best")).where("best = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every SimHash group, that with the smallest id.

    Every row is a member of its own, also a repeated one or one without an id, so
    a text stays once however often it stands there.  An id with several texts
    that are not alike keeps them all.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    groups = simhash.simhash_groups(rows, words_per_shingle=3, radius=3, id_col=key)
    members = rows.select(key, "doc_id").join(groups.select(F.col("doc_id").alias(key), "component_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return rows.join(kept, key, "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes that occur more than once.

    ``n_chars`` follows the text.  A character that loses some of its bytes goes;
    a document that loses all of its text stays, empty.
    """
    cut = (repeats.cut_repeats(docs, length=200).where("kept is not null")
           .dropDuplicates(["doc_id", "text_hash"]).select(F.col("doc_id").alias("cut_id"), "text_hash", "kept"))
    same_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == cut["text_hash"]
    joined = docs.join(cut, docs["doc_id"].eqNullSafe(cut["cut_id"]) & same_text, "left")
    new = {"text": cut["kept"], "n_chars": F.length(cut["kept"]).cast("long")}
    return joined.select(*(F.coalesce(new[name], docs[name]).alias(name) if name in new else docs[name]
                           for name in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every id of the remaining documents lies in training sequences of at most 1024 ids."""
    return queries.pack_corpus(docs)


STAGES = [
    ("quality_classifier", good_quality),
    ("simhash_near_dedup", one_of_each_group),
    ("suffix_array_dedup", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each stage's result for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
