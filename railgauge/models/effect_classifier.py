"""Predict a specific effect for alerts with a catch-all effect, using only their header text."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, isnull, lit, lower, when

from railgauge.functions.alert_rules import effect_in
from railgauge.functions.clock import midnight
from railgauge.models.training import HOLDOUT_FROM
from railgauge.models.wording import words
from railgauge.operators.alerts import OCCURRENCE_KEY
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings

_NUM_HASH_FEATURES = 2**14
# Most hash buckets are empty but still smoothed, so add-one smoothing would swamp real counts.
_SMOOTHING = 0.05


def classify_effects(
    alerts: DataFrame, holdout_from: date = HOLDOUT_FROM, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict effects for holdout alerts (``test``) and catch-all or null ones (``unlabelled``).

    The model is naive Bayes over header tokens. Training rows are deduplicated by header and
    effect, so an alert that recurs every night has no more weight than any other.
    """
    specific_effects = [
        e for e in settings.effect_precedence if e not in settings.catch_all_effects
    ]
    role = (
        when(effect_in(settings.catch_all_effects) | isnull("effect"), "unlabelled")
        .when(
            effect_in(specific_effects) & (col("start") < midnight(holdout_from)),
            "train",
        )
        .when(effect_in(specific_effects), "test")
    )
    dataset = checkpoint(
        alerts.filter(col("header") != "")
        .select(
            *OCCURRENCE_KEY,
            role.alias("role"),
            "effect",
            lower("header").alias("header"),
        )
        .filter(col("role").isNotNull())
    )
    train_df = (
        dataset.filter(col("role") == "train").select("header", "effect").distinct()
    )
    inference_df = dataset.filter(col("role") != "train")

    effects = sorted(
        row.effect for row in train_df.select("effect").distinct().collect()
    )
    predicted = lit(None).cast("string")
    if effects:
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        stages = [hashing_tf.setBinary(True), NaiveBayes(smoothing=_SMOOTHING)]
        tokens = words(col("header"))
        label = array_position(lit(effects), col("effect")) - 1
        model = Pipeline(stages=stages).fit(
            train_df.withColumns({"words": tokens, "label": label})
        )
        inference_df = model.transform(inference_df.withColumn("words", tokens))
        predicted = get(lit(effects), col("prediction").cast("int"))
    return inference_df.select(
        *OCCURRENCE_KEY, "role", "effect", predicted.alias("predicted_effect")
    )
