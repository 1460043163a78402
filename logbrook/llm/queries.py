"""The corpus operators over whole tables, with production parameters.

Each function takes (spark, data_dir).  Results that would hold whole texts or
id lists carry digests of them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.llm import (fill_in_middle, licenses, neighbours, packing, periodic_runs, pieces, quality, repeats, simhash,
                          token_counts, token_files, url_filters, vector_links)
from logbrook.llm.inputs import read_bytes, read_table, stored, tokenizer_file
from logbrook.session import new_work_dir

#: A document is kept from this quality score on.
LEAST_QUALITY = 0.3

#: One labelled document in so many, by checksum of its id, is never learnt from.
HELD_OUT = 5

#: Which pages a crawl may keep: host, beginning of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    features = stored(quality.text_features(docs), "features")
    model = quality.learn_quality(features, labels.where(~_held_out()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")))
    return quality.quality_scores(features, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe what the files give back."""
    path = f"{new_work_dir(spark, 'token_files')}/corpus"
    vocabulary = read_bytes(tokenizer_file("word_bpe_49k.json")).decode()
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked within three bits."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), words_per_shingle=3, radius=3)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and what they decode to."""
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents"),
                                   read_bytes(tokenizer_file("piece_bpe_32k.model")))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agreed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every embedding whose id is divisible by 100."""
    table = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(table, table.where("vec_id % 100 = 0"), k=10)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Where every id of the documents lies in sequences of at most 1024."""
    vocabulary = read_bytes(tokenizer_file("byte_bpe_50k.json")).decode()
    return packing.pack_documents(docs, vocabulary, end_id=0, tiers=(128, 256, 512, 1024)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_corpus(read_table(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return repeats.cut_repeats(read_table(spark, data_dir, "documents"), length=200).drop("kept", "text_hash")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the document."""
    vocabulary = read_bytes(tokenizer_file("byte_bpe_50k.json")).decode()
    return token_counts.section_token_counts(read_table(spark, data_dir, "documents"), vocabulary)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label: those with a cosine of at least 0.98."""
    return vector_links.vector_links(read_table(spark, data_dir, "embeddings"), least_cosine=0.98)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, url_filters.RULE_SCHEMA)
    return url_filters.filter_urls(read_table(spark, data_dir, "pages"), rules)


def described_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in every document, that with the most periods, and digests of all runs and of the
    text without repetitions."""
    runs = periodic_runs.periodic_runs(docs, least_length=24, least_exponent=3)
    # Products compare the exponents exactly; of equal ones the first run stays.
    most = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return runs.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and what the result gives back."""
    frames = fill_in_middle.store_in_frames(read_table(spark, data_dir, "documents"))
    original = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return fill_in_middle.fill_in_middle(frames, seed=7).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(original, 256).alias("restored_sha256"))
