"""Approximate nearest neighbours: one small-world graph per shard, results merged.

Equal vectors are one node, which knows as many of its row ids as a result can
hold.  Shards hold a bounded number of nodes and are built side by side; each is
one row of an index table.  Queries travel in blocks to every shard, which is
loaded once and answers one block after the other, and each query's best rows
over all shards are its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbrook.llm import small_world
from logbrook.llm.inputs import stored
from logbrook.llm.vectors import id_and_vector, matrix

#: Nodes in a shard, queries in a block.
SHARD_NODES, BLOCK_QUERIES = 8_192, 4_096

INDEX_SCHEMA = "shard long, size int, vectors array<double>, ids array<array<long>>, links array<array<int>>"


def build_index(table: DataFrame, copies: int, degree: int = 16, width: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """One row per shard: its vectors in graph order, their row ids and a flat neighbour array per level.

    A node lists at most its ``copies`` smallest row ids.  Vectors of different
    lengths lie in different shards.
    """
    rows = id_and_vector(table, id_col, vector_col)
    nodes = stored(rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
                   .where(F.col("copy") <= copies)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = max(1, math.ceil(nodes.count() / SHARD_NODES))

    def graph(group: pa.Table) -> pa.Table:
        vectors = matrix(group.column("vector"))
        order, links = small_world.build(vectors, degree, width)
        ids = group.column("ids").take(pa.array(order)).to_pylist()
        return pa.table([pa.array([x], field.type) for x, field in zip(
            [group.column("shard")[0].as_py(), vectors.shape[1], vectors[order].ravel(), ids,
             [level.ravel() for level in links]], index_type)], schema=index_type)

    index_type = pa.schema([("shard", pa.int64()), ("size", pa.int32()), ("vectors", pa.list_(pa.float64())),
                            ("ids", pa.list_(pa.list_(pa.int64()))), ("links", pa.list_(pa.list_(pa.int32())))])
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)) + F.size("vector") * F.lit(shards)
    return stored(nodes.withColumn("shard", shard).groupBy("shard").applyInArrow(graph, INDEX_SCHEMA), "index")


def nearest(table: DataFrame, queries: DataFrame, k: int = 10, degree: int = 16, width: int = 64,
            search_width: int = 128, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``table`` by Euclidean distance found for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance
    in double precision, nearest first and ties by smaller id.  A row is no
    neighbour of a query with its own id.  Rows without an id, and vectors that
    are null, all zero or hold a null or non-finite component, neither ask nor
    answer; repeated rows count once.  Only vectors of the query's length
    answer.  With fewer than ``k`` candidates, all are returned.
    """
    index = build_index(table, k + 1, degree, width, id_col, vector_col)
    asked = stored(id_and_vector(queries, id_col, vector_col), "queries")
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    shards = index.select("shard", "size")
    sent = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("size", F.size("vector"))
            .groupBy("block", "size").agg(F.collect_list("vec_id").alias("query_ids"),
                                          F.flatten(F.collect_list("vector")).alias("queries"))
            .join(shards, "size").select("shard", "block", "query_ids", "queries"))
    # Each shard, followed by the blocks of queries for it.
    work = (index.withColumn("block", F.lit(-1).cast("long")).unionByName(sent, allowMissingColumns=True)
            .repartition(max(1, shards.count()), "shard").sortWithinPartitions("shard", "block"))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids, links = np.empty((0, 0)), [], []
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("block")[row].as_py() < 0:
                    vectors = np.array(batch.column("vectors")[row].values).reshape(-1, batch.column("size")[row].as_py())
                    ids = batch.column("ids")[row].as_py()
                    links = [np.array(level.values) for level in batch.column("links")[row]]
                    links = [level.reshape(-1, degree * (1 if at else 2)) for at, level in enumerate(links)]
                    continue
                queries = np.array(batch.column("queries")[row].values).reshape(-1, vectors.shape[1])
                found = []
                for query_id, query in zip(batch.column("query_ids")[row].as_py(), queries):
                    near = [(float(np.sqrt(square)), vec_id)
                            for square, node in small_world.search(vectors, links, query, max(search_width, k + 1))
                            for vec_id in ids[node] if vec_id != query_id]
                    found += [(query_id, vec_id, score) for score, vec_id in sorted(near)[:k]]
                query_id, vec_id, score = zip(*found) if found else [()] * 3
                yield pa.record_batch([pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()),
                                       pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (work.mapInArrow(answered, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
