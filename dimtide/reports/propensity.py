"""Predict which keys are likely to get a new version soon.

The model is a logistic regression on a key's version count and age. It is trained one horizon
before the cutoff, where the label is already known, and scored at the cutoff. It uses only start
times, so later events cannot leak into it.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.times import timestamp
from dimtide.plans.scratch import materialize

_FEATURES = ["log_versions", "log_age"]
_AGE_OFFSET_DAYS = 180


def predict_change_probabilities(
    history: DataFrame, key: str, cutoff: datetime, horizon_months: int
) -> DataFrame:
    """Predict the ``probability`` of a new version within the horizon per key known at ``cutoff``.

    ``past_versions`` counts distinct start times so far, and ``changed`` is the actual outcome.
    """
    horizon = F.make_ym_interval(months=F.lit(horizon_months))
    as_of = timestamp(cutoff)
    features = materialize(
        history.select(key, "start_time")
        .dropna()
        .distinct()
        .groupBy(key)
        .agg(
            _features_and_label(as_of - horizon, as_of).alias("then"),
            _features_and_label(as_of, as_of + horizon).alias("now"),
        )
        .where(F.col("now.past_versions") > 0)
    )
    log_odds = _fit_log_odds(
        features.select("then.*").where(F.col("past_versions") > 0)
    )
    return features.select(key, "now.*").select(
        key,
        "past_versions",
        "changed",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _features_and_label(as_of: Column, horizon_end: Column) -> Column:
    """Aggregate a key's start times into features at ``as_of`` and a label up to ``horizon_end``."""
    start = F.col("start_time")
    version_count = F.count_if(start < as_of)
    age_days = F.date_diff(as_of, F.min(start))
    return F.struct(
        version_count.alias("past_versions"),
        F.log(version_count).alias("log_versions"),
        F.log(age_days + _AGE_OFFSET_DAYS).alias("log_age"),
        F.bool_or((start >= as_of) & (start < horizon_end)).alias("changed"),
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return the log odds of ``changed`` as an expression over the features.

    Examples are binned by rounded feature values. Log scaling leaves under 100,000 bins for any
    input, and fitting them in a fixed order makes the model deterministic.
    """
    rounded = (F.round(name, 1).alias(name) for name in _FEATURES)
    bins = examples.groupBy(
        *rounded, F.col("changed").cast("long").alias("label")
    ).count()
    # One example per class keeps the fit defined when the training data is empty or single-class.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit(0.0), F.log(F.lit(_AGE_OFFSET_DAYS)), "id", F.lit(1)
    )
    bins = materialize(
        bins.union(prior).repartition(1).sortWithinPartitions(*bins.columns)
    )
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(bins)
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(vectors)
    weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
