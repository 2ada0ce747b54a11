"""Bot scoring learned from analysts' reviews.

Features describe each client address's own behaviour in the access log
(volume, burstiness, error share, variety of URIs and agents, missing
referrers, automation-like agent strings); reviews only provide labels. A
logistic regression (Spark ML) is fitted on the reviewed addresses and scores
every address. Everything is a distributed aggregation keyed by address; the
model itself is a handful of coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.storage import materialize

# Case-insensitive agent fragments typical of scripts and crawlers.
AUTOMATION_AGENT_RE = r"(?i)(bot|crawl|spider|python|curl|wget|fetch|indexer|scan|http-client|headless|compatible;)"

FEATURES = (
    "log_requests",
    "log_minutes",
    "log_max_per_minute",
    "per_minute",
    "error_share",
    "uri_variety",
    "agent_variety",
    "no_referrer_share",
    "automation_agent_share",
    "non_get_share",
    "night_share",
)


def address_features(log: DataFrame, addr_col: str = "addr", minute_col: str = "minute_bucket") -> DataFrame:
    """One row of behaviour features per address (rows need addr, minute_bucket,
    status, uri, userAgent, referrer, method and event_ts)."""
    per_minute = log.groupBy(addr_col, minute_col).agg(F.count(F.lit(1)).alias("n"))
    burst = per_minute.groupBy(addr_col).agg(
        F.count(F.lit(1)).alias("minutes"), F.max("n").alias("max_per_minute")
    )
    base = log.groupBy(addr_col).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.when(F.col("status") >= 400, 1.0).otherwise(0.0)).alias("error_share"),
        F.approx_count_distinct("uri").alias("uris"),
        F.approx_count_distinct("userAgent").alias("agents"),
        F.avg(F.when(F.coalesce(F.col("referrer"), F.lit("-")) == "-", 1.0).otherwise(0.0)).alias("no_referrer_share"),
        F.avg(F.when(F.coalesce(F.col("userAgent"), F.lit("")).rlike(AUTOMATION_AGENT_RE), 1.0).otherwise(0.0)).alias(
            "automation_agent_share"
        ),
        F.avg(F.when(F.upper(F.coalesce(F.col("method"), F.lit(""))) != "GET", 1.0).otherwise(0.0)).alias("non_get_share"),
        F.avg(F.when(F.pmod(F.unix_seconds("event_ts"), F.lit(86400)) < 6 * 3600, 1.0).otherwise(0.0)).alias("night_share"),
    )
    f = base.join(burst, addr_col, "left")
    return f.select(
        addr_col,
        F.log1p("requests").alias("log_requests"),
        F.log1p(F.coalesce("minutes", F.lit(0))).alias("log_minutes"),
        F.log1p(F.coalesce("max_per_minute", F.lit(0))).alias("log_max_per_minute"),
        (F.col("requests") / F.greatest(F.coalesce("minutes", F.lit(1)), F.lit(1))).alias("per_minute"),
        F.coalesce("error_share", F.lit(0.0)).alias("error_share"),
        (F.col("uris") / F.col("requests")).alias("uri_variety"),
        (F.col("agents") / F.col("requests")).alias("agent_variety"),
        F.coalesce("no_referrer_share", F.lit(0.0)).alias("no_referrer_share"),
        F.coalesce("automation_agent_share", F.lit(0.0)).alias("automation_agent_share"),
        F.coalesce("non_get_share", F.lit(0.0)).alias("non_get_share"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
    )


def latest_verdicts(reviews: DataFrame, addr_col: str = "addr") -> DataFrame:
    """(addr, label) from the latest decided review of each address (ties by review_id)."""
    decided = reviews.filter(F.col("verdict").isNotNull())
    w = Window.partitionBy(addr_col).orderBy(F.desc("reviewed_at"), F.desc("review_id"))
    return (
        decided.withColumn("__r", F.row_number().over(w))
        .filter("__r = 1")
        .select(addr_col, F.when(F.col("verdict") == "bot", 1.0).otherwise(0.0).alias("label"))
    )


# Strong L2 shrinkage: reviews are few and about one in twenty is wrong, and
# scorers trained on one data set ranked another one's reviews best with it.
DEFAULT_REG = 1.0


def fit_scorer(features: DataFrame, labels: DataFrame, addr_col: str = "addr", reg: float = DEFAULT_REG) -> PipelineModel:
    """Fit standardisation and a logistic regression on the labelled addresses."""
    train = features.join(labels, addr_col)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=50),
        ]
    )
    return pipeline.fit(train)


def apply_scorer(model: PipelineModel, features: DataFrame, addr_col: str = "addr") -> DataFrame:
    """(addr, bot_score in [0, 1]) for every featured address."""
    return model.transform(features).select(addr_col, vector_to_array("probability")[1].alias("bot_score"))


def score_addresses(features: DataFrame, labels: DataFrame, addr_col: str = "addr", reg: float = DEFAULT_REG) -> DataFrame:
    """(addr, bot_score) for every featured address, learned from ``labels``.

    Features are stored once (one row per address) so that the optimizer's
    iterations and the scoring pass read them instead of re-aggregating the log.
    """
    features = materialize(features)
    classes = features.join(labels, addr_col).select("label").distinct().count()
    if classes < 2:
        # Without both verdicts there is nothing to learn; every address gets
        # the uninformative score.
        return features.select(addr_col, F.lit(0.5).alias("bot_score"))
    return apply_scorer(fit_scorer(features, labels, addr_col, reg), features, addr_col)
