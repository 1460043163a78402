"""Bot scoring and behaviour clusters from per-client request features.

Features are aggregated per client IP from its well-formed requests only
(volume, diversity of paths, hosts and agents, error shares, timing, methods
and agent wording); labels never enter the features.  Models are Spark ML
pipelines, fitted and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.plans.access import requests
from logbrook.plans.clients import resolve_labels
from logbrook.session import new_work_dir

#: Words that automated clients put in their user agent.
AGENT_WORDS = r"(?i)(bot|spider|crawl|curl|wget|python|scan|http-client|fetch|sweep)"

FEATURES = ["log_requests", "path_ratio", "log_vhosts", "log_agents", "share_4xx", "share_5xx",
            "log_mean_duration", "share_no_referer", "share_head", "share_post", "share_agent_words",
            "hour_spread", "share_static", "share_search"]

#: What the features are made from.
REQUEST_COLUMNS = ["client_ip", "event_time", "vhost", "method", "path", "status", "referer", "user_agent", "duration_ms"]


def client_features(req: DataFrame) -> DataFrame:
    """One row per client IP with numeric behaviour features.

    Distinct values are counted exactly: a sketch per client, some kilobytes in
    every group that a task holds, takes far more memory than the few numbers
    that are kept here.
    """
    n = F.count(F.lit(1))

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    agg = req.groupBy("client_ip").agg(
        n.alias("requests"),
        F.count_distinct("path").alias("paths"),
        F.count_distinct("vhost").alias("vhosts"),
        F.count_distinct("user_agent").alias("agents"),
        share(F.col("status").between(400, 499)).alias("share_4xx"),
        share(F.col("status").between(500, 599)).alias("share_5xx"),
        F.avg("duration_ms").alias("mean_duration"),
        share(F.col("referer").isNull()).alias("share_no_referer"),
        share(F.col("method") == "HEAD").alias("share_head"),
        share(F.col("method") == "POST").alias("share_post"),
        share(F.col("user_agent").rlike(AGENT_WORDS)).alias("share_agent_words"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("event_time")))).alias("hours"),
        share(F.col("path").startswith("/static/")).alias("share_static"),
        share(F.col("path").startswith("/search")).alias("share_search"))
    return agg.select(
        "client_ip", "requests",
        F.log1p("requests").alias("log_requests"),
        (F.col("paths") / F.col("requests")).alias("path_ratio"),
        F.log1p("vhosts").alias("log_vhosts"),
        F.log1p("agents").alias("log_agents"),
        "share_4xx", "share_5xx",
        F.log1p(F.coalesce("mean_duration", F.lit(0.0))).alias("log_mean_duration"),
        "share_no_referer", "share_head", "share_post", "share_agent_words",
        (F.col("hours") / 24.0).alias("hour_spread"), "share_static", "share_search")


def stable_layout(df: DataFrame, key: str = "client_ip") -> DataFrame:
    """Hash-partition by ``key`` into a fixed number of partitions, sorted inside each.

    Model fitting samples and sums partition by partition, so a fixed layout
    makes the fitted model, and every score, independent of input row order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = client_features(requests(spark, data_dir, *REQUEST_COLUMNS))
    labels = resolve_labels(tables.client_verdicts(spark, data_dir)).select(
        F.col("ip").alias("client_ip"), F.col("is_bot").cast("double").alias("label"))
    return stable_layout(feats.join(labels, "client_ip", "left"))


def bot_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           elasticNetParam=0.0, maxIter=200)])


def fit_bot_model(train: DataFrame) -> PipelineModel:
    return bot_pipeline().fit(train.where(F.col("label").isNotNull()))


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats)
    p = vector_to_array("probability")[1]
    return scored.select("client_ip", p.alias("bot_score"),
                         (p >= 0.5).cast("int").alias("is_bot"))


def bot_client_classifier(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fit on the resolved labels, save the model, and score every client IP seen.

    Without any labeled client there is no model, and scores are null.
    """
    work = work_dir or new_work_dir(spark, "bot_client_classifier")
    feats = labeled_features(spark, data_dir).persist()
    if feats.where(F.col("label").isNotNull()).isEmpty():
        return feats.select("client_ip", F.lit(None).cast("double").alias("bot_score"), F.lit(None).cast("int").alias("is_bot"))
    model = fit_bot_model(feats)
    model.write().save(f"{work}/model")
    score(model, feats).write.parquet(f"{work}/scores")
    feats.unpersist()
    return spark.read.parquet(f"{work}/scores")


def client_behavior_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Group client IPs into ``k`` behaviour clusters (k-means on standardised features)."""
    feats = stable_layout(client_features(requests(spark, data_dir, *REQUEST_COLUMNS))).persist()
    shown = ["requests", *[c for c in FEATURES if c != "log_requests"]]
    if feats.isEmpty():
        return feats.select("client_ip", F.lit(None).cast("int").alias("cluster"), *shown)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)]).fit(feats)
    out = model.transform(feats)
    return out.select("client_ip", F.col("cluster").cast("int").alias("cluster"), *shown)
