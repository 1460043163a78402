"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.inputs import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``, both long) with its component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then links its smaller neighbours
    to the smallest one.  The graph stays no larger than it was and becomes a
    set of stars in a number of steps that grows with the logarithm of its
    size.  Each step is a pair of joins, so no component is ever gathered in
    one place.  Self links and rows with a null are ignored; returns ``node``
    and ``component`` for the linked nodes only.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = stored(links, "links"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.join(least, "a").where(b > a)
                  .select(b.alias("a"), F.least("a", "least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = stored(smaller.where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
                       .union(least).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
