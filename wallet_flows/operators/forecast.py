"""Forecasts which addresses go on accumulating, learned from what the same figures were followed by earlier.

An address is described by its recent ledger: what it bought and netted over the last week, two and four weeks, on how many
days, and how long ago it was last active. A logistic regression learns from these figures at a past instant and from
the net flow since then; its score at the present instant uses the same figures now.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.operators.ledger import A_KEYS
from wallet_flows.specs import TokenSpec, spec_param, to_utc

SPANS = (7, 14, 28)
# One address in so many is kept from the learning, to measure the ranking on it.
HELD_OUT = 5


def _signed_log(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def describe_addresses(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Per token and address, the figures that the forecast uses; ledger holds the days up to as_of."""
    today = to_utc(as_of).date()
    figures = [F.log1p(F.datediff(F.lit(today), F.max("d"))).alias("idle")]
    for days in SPANS:
        recent = F.col("d") > F.lit(today - timedelta(days=days))
        total = lambda c: F.coalesce(F.sum(F.when(recent, F.col(c))), F.lit(0.0))
        figures += [
            _signed_log(total("net_usd_day")).alias(f"net_{days}"), _signed_log(total("buy_usd_day")).alias(f"bought_{days}"),
            F.count_if(recent & (F.col("buy_usd_day") > 0)).alias(f"buying_days_{days}"), F.count_if(recent).alias(f"active_days_{days}"),
        ]
    described = ledger.groupBy(*A_KEYS).agg(*figures)
    columns = [c for c in described.columns if c not in A_KEYS]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(described).select(*A_KEYS, "features")


def with_success(described: DataFrame, later: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Adds success: 1 if the address's net USD flow in a later ledger reaches the token's floor."""
    net = later.groupBy(*A_KEYS).agg(F.sum("net_usd_day").alias("_net"))
    reached = F.coalesce(F.col("_net"), F.lit(0.0)) >= spec_param(specs, "min_net_flow_usd")
    return described.join(net, A_KEYS, "left").withColumn("success", reached.cast("double")).drop("_net")


def forecast(known: DataFrame, now: DataFrame) -> tuple[DataFrame, float | None]:
    """A score from 0 to 1 for every address of now, and the part of held-out pairs that the score ranks rightly.

    Without both successes and failures to learn from, all scores are equal and the quality is None.
    """
    held_out = F.pmod(F.xxhash64(*A_KEYS), F.lit(HELD_OUT)) == 0
    learned = known.filter(~held_out)
    outcomes = {r["success"] for r in learned.select("success").distinct().collect()}
    if len(outcomes) < 2:
        return now.select(*A_KEYS, F.lit(0.5).alias("score")), None
    model = LogisticRegression(featuresCol="features", labelCol="success", regParam=0.01).fit(learned)
    kept = model.transform(known.filter(held_out))
    quality = None
    if kept.select("success").distinct().count() == 2:
        quality = BinaryClassificationEvaluator(labelCol="success", rawPredictionCol="rawPrediction").evaluate(kept)
    return model.transform(now).select(*A_KEYS, vector_to_array("probability")[1].alias("score")), quality
