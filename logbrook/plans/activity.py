"""The client activity table: one row per client IP, merged batch by batch.

State is kept in two places:

* ``state/v=<n>``  committed snapshots of ``totals`` (per client: first and
  last seen, requests and client errors) and ``sets`` (the distinct
  (client, kind, item) pairs for hosts and agents, so distinct counts stay
  exact across merges); both grow with the number of clients, not records;
* ``seen``  an append-only table of merged record ids, partitioned by topic
  and partition and tagged with the snapshot they went into.  Ids tagged
  with a snapshot that was never committed are ignored, so a merge that
  failed half way is simply redone.

Merging the same batch twice changes nothing, and merging the input in
several batches gives the same table as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.operators.merge import latest_version, read_latest, snapshot_part, versions, write_snapshot
from logbrook.plans.access import ACCESS_LOG_PARSE_SQL, requests
from logbrook.session import new_work_dir
from logbrook.sinks.attempts import committed_path
from logbrook.sources.topics import RECORD_ID

TABLE_COLUMNS = ["client_ip", "first_seen", "last_seen", "requests", "vhosts", "agents", "client_errors"]


def merge_requests(table_dir: str, batch: DataFrame) -> int:
    """Merge parsed requests into the client table; returns the new snapshot number.

    The ids of a merge's records are committed together with its totals, so a
    merge that died half way has merged nothing.
    """
    spark = batch.sparkSession
    state_dir = f"{table_dir}/state"
    current = latest_version(spark, state_dir)
    version = (current or 0) + 1
    fresh = batch.dropDuplicates(RECORD_ID)
    if current is not None:
        merged = [committed_path(spark, f"{state_dir}/v={v}", "seen") for v in versions(spark, state_dir)]
        seen = spark.read.schema(fresh.select(*RECORD_ID).schema).parquet(*merged)
        fresh = fresh.join(seen, RECORD_ID, "left_anti")
    fresh = fresh.persist()
    add = fresh.groupBy("client_ip").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"))
    new_sets = (fresh.select("client_ip", F.explode(F.array(
        F.struct(F.lit("vhost").alias("kind"), F.col("vhost").alias("item")),
        F.struct(F.lit("agent").alias("kind"), F.col("user_agent").alias("item")))).alias("s"))
        .select("client_ip", "s.kind", "s.item").where(F.col("item").isNotNull()))
    if current is not None:
        totals = snapshot_part(spark, state_dir, current, "totals")
        sets = snapshot_part(spark, state_dir, current, "sets")
        add = totals.unionByName(add).groupBy("client_ip").agg(
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
            F.sum("requests").cast("long").alias("requests"),
            F.sum("client_errors").cast("long").alias("client_errors"))
        new_sets = sets.unionByName(new_sets)
    v = write_snapshot(state_dir, {"totals": add, "sets": new_sets.distinct(),
                                   "seen": fresh.select(*RECORD_ID)}, version=version)
    fresh.unpersist()
    return v


def client_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current client table (hosts and agents counted from the distinct pairs)."""
    totals = read_latest(spark, f"{table_dir}/state", "totals")
    sets = read_latest(spark, f"{table_dir}/state", "sets")
    counts = sets.groupBy("client_ip").agg(
        F.count(F.when(F.col("kind") == "vhost", 1)).alias("vhosts"),
        F.count(F.when(F.col("kind") == "agent", 1)).alias("agents"))
    return (totals.join(counts, "client_ip", "left")
            .select("client_ip", "first_seen", "last_seen", "requests",
                    F.coalesce("vhosts", F.lit(0)).cast("long").alias("vhosts"),
                    F.coalesce("agents", F.lit(0)).cast("long").alias("agents"),
                    "client_errors"))


def client_activity_summary(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all well-formed requests into a new client table and return it."""
    table = table_dir or new_work_dir(spark, "client_activity")
    merge_requests(table, requests(spark, data_dir))
    return client_table(spark, table)


# Reference SQL (DuckDB) of the client table after merging every request.
CLIENT_ACTIVITY_SUMMARY_SQL = (
    "SELECT client_ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS requests, "
    "count(DISTINCT vhost) AS vhosts, count(DISTINCT user_agent) AS agents, "
    f"count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors FROM ({ACCESS_LOG_PARSE_SQL}) "
    "WHERE reason IS NULL GROUP BY client_ip")
