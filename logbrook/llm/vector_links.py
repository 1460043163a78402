"""Near-duplicate vectors by an exact range join around pivots.

A cosine bound is a distance bound between unit vectors.  Every vector belongs
to the cell of its nearest pivot.  Where the triangle inequality lets a vector
lie within the radius of one in another cell, it also visits that cell.  So a
cell sees every partner of its own members, and cells are joined
independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.bit_planes import join_sets
from logbrook.llm.components import connected_components
from logbrook.llm.inputs import stored
from logbrook.llm.vectors import id_and_vector, matrix

#: Vectors for each pivot, and pivots at most: the pivots go to every task.
CELL, MOST_PIVOTS = 2_048, 4_096

#: Members of a cell that one comparison takes from either side.
TILE = 4_096


def _pivots(nodes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots by label and vector length: vectors picked by hash, in proportion to their number."""
    share = min(1.0, MOST_PIVOTS / 2 / max(nodes.count(), 1), 1 / CELL)
    by_chance = F.pmod(F.xxhash64("vector"), F.lit(1 << 40)) < int(share * (1 << 40))
    rows = nodes.where(by_chance).orderBy(F.xxhash64("vector")).limit(MOST_PIVOTS).select("label", "vector").toArrow()
    found: dict[tuple[int, int], list] = {}
    for label, vector in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
        found.setdefault((label, len(vector)), []).append(vector)
    return {key: _unit(np.array(vectors)) for key, vectors in found.items()}


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vector_links(table: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (true for that smallest one).  Vectors that are null,
    all zero or hold null or non-finite components, and rows without a label,
    link with nothing; neither do vectors of different lengths.  Without an id a
    row has no component and is not kept.  Repeated rows count once as partners.
    """
    rows = id_and_vector(table, id_col, vector_col, F.col(label_col).cast("long").alias("label")).where("label is not null")
    nodes = stored(rows.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                   "vectors")
    pivots = _pivots(nodes)
    radius = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-6  # beyond any rounding

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, length = (np.array(x) for x in (batch.column("label"), pc.list_value_length(batch.column("vector"))))
            for key in set(zip(label.tolist(), length.tolist())):
                own = pa.array(np.flatnonzero((label == key[0]) & (length == key[1])))
                part = batch.take(own)
                unit = _unit(matrix(part.column("vector")))
                centres = pivots.get(key, np.zeros((1, key[1])))
                apart = np.sqrt(np.maximum(0, 1 + (centres ** 2).sum(1) - 2 * unit @ centres.T))
                home = apart.argmin(1)
                # A partner at home in a cell is no farther from that pivot than from this vector's.
                visits = apart <= apart.min(1, keepdims=True) + 2 * radius
                row, cell = np.nonzero(visits)
                taken = part.take(pa.array(row))
                yield pa.record_batch([taken.column("label"), pa.array(cell, pa.int64()), pa.array(cell == home[row]),
                                       taken.column("node"), taken.column("copies"), taken.column("vector")],
                                      ["label", "cell", "at_home", "node", "copies", "vector"])

    cells = stored(nodes.mapInArrow(
        celled, "label long, cell long, at_home boolean, node long, copies long, vector array<double>")
        .withColumn("size", F.size("vector")), "cells")
    key = ["label", "size", "cell"]
    tiles = cells.groupBy(key).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiled = (cells.join(tiles, key).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
             .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)"))))
    # A tile's members at home meet all members of each tile of their cell.
    home = tiled.where("at_home").select(*key, F.col("tile").alias("left"), F.col("other").alias("right"),
                                         F.lit(True).alias("asks"), "node", "copies", "vector")
    visiting = tiled.select(*key, F.col("other").alias("left"), F.col("tile").alias("right"),
                            F.lit(False).alias("asks"), "node", "copies", "vector")

    def linked(group: pa.Table) -> pa.Table:
        asks = np.array(group.column("asks"))
        node, copies = (np.array(group.column(name)) for name in ("node", "copies"))
        unit = _unit(matrix(group.column("vector")))
        mine, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        out = []
        label = np.arange(len(node))
        for start in range(0, len(mine), 512):
            block = mine[start:start + 512]
            near = (unit[block] @ unit[others].T >= least_cosine) & (node[block][:, None] != node[others])
            out.append(near @ copies[others])
            i, j = np.nonzero(near)
            join_sets(label, block[i], others[j])
        reached = node.copy()
        np.minimum.at(reached, label, node)
        reached = reached[label]
        links = np.concatenate(out) if out else np.empty(0, np.int64)
        tell = np.flatnonzero(reached != node)
        return pa.table({"a": np.concatenate([node[mine], node[tell]]),
                         "b": np.concatenate([node[mine], reached[tell]]),
                         "links": np.concatenate([links, np.zeros(len(tell), np.int64)])})

    found = stored(home.union(visiting).groupBy(*key, "left", "right").applyInArrow(linked, "a long, b long, links long"),
                   "near")
    groups = connected_components(found.select("a", "b"))
    known = (nodes.join(found.groupBy("a").agg(F.sum("links").alias("links")), F.col("node") == F.col("a"), "left")
             .select("node", "label", "vector", "links", "copies")
             .join(groups, "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    members = rows.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    per_id = members.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    vec_id = F.col(id_col).cast("long").alias("vec_id")
    return (table.select(vec_id).join(per_id, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
