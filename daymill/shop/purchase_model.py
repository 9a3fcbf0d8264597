"""Purchase propensity model that scores each session from its first event.

A logistic regression uses the event's price and type, plus target encodings of its user and category based on
their historical purchase rates.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.functions.numbers import clamp
from daymill.functions.times import timestamp_ntz_literal
from daymill.operators.joins import skew_safe_join
from daymill.operators.regression import fit_linear_term
from daymill.shop.events import is_purchase
from daymill.workspace import checkpoint

REGULARISATION = 1e-3

# Smoothing strength: above this many sessions, a user's or category's purchase rate outweighs the shop-wide prior.
PRIOR_SESSIONS = 15

# Predicted probabilities are clipped to stay at least this far from 0 and 1.
MIN_PROBABILITY = 1e-4

_TARGET_ENCODED_COLUMNS = ("user_id", "category_id")


def get_session_starts(events: DataFrame) -> DataFrame:
    """Return each session's start time, first event (lowest price on ties) and first purchase time, ``purchased_at``."""
    event_struct = F.struct(
        "event_time",
        F.col("price").isNull().alias("unpriced"),
        "price",
        "event_type",
        *_TARGET_ENCODED_COLUMNS,
    )
    return (
        events.filter(
            F.col("user_session").isNotNull() & F.col("event_time").isNotNull()
        )
        .groupBy("user_session")
        .agg(
            F.min(event_struct).alias("opening"),
            F.min(F.when(is_purchase(), F.col("event_time"))).alias("purchased_at"),
        )
        .select("user_session", "opening.*", "purchased_at")
        .withColumnRenamed("event_time", "started_at")
    )


def _with_lifts(sessions: DataFrame) -> DataFrame:
    """Add smoothed leave-one-out target encodings of user and category, as lift over the training purchase rate."""
    label, encoded = F.col("label"), sessions
    residual = label - (sessions.agg(F.avg(label)).first()[0] or 0.0)
    for key in _TARGET_ENCODED_COLUMNS:
        key_stats = sessions.groupBy(key).agg(
            F.sum(residual).alias("surprises"), F.count(label).alias("sessions")
        )
        other_session_count = F.col("sessions") - label.isNotNull().cast("int")
        lift = (F.col("surprises") - F.zeroifnull(residual)) / (
            other_session_count + PRIOR_SESSIONS
        )
        encoded = skew_safe_join(encoded, key_stats, key, "left").select(
            *encoded.columns, lift.alias(f"{key}_lift")
        )
    return encoded


def _features() -> dict[str, Column]:
    def quantize(value: Column, step: float) -> Column:
        # Fine quantization loses negligible precision and lets identical sessions be aggregated into weighted rows.
        return F.rint(value / step) * step

    features = {
        "log_price": quantize(F.log("price"), 0.1),
        "free": F.col("price") <= 0,
        "unpriced": F.col("unpriced"),
        "opens_with_cart": F.col("event_type") == "cart",
        "opens_with_purchase": is_purchase(),
        **{
            f"{key}_lift": quantize(F.col(f"{key}_lift"), 0.02)
            for key in _TARGET_ENCODED_COLUMNS
        },
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _fit_log_odds(training_df: DataFrame, feature_columns: list[str]) -> Column:
    weighted_samples = training_df.groupBy(*feature_columns, "label").agg(
        F.count("*").cast("double").alias("weight")
    )
    # One pseudo-observation per class keeps the fit well-defined when there is little or no training data.
    prior = create_literal_df(
        training_df.sparkSession,
        [(0.0, 1.0), (1.0, 1.0)],
        "label double, weight double",
    )
    weighted_samples = checkpoint(
        weighted_samples.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    )
    return fit_linear_term(
        LogisticRegression(weightCol="weight", regParam=REGULARISATION),
        weighted_samples,
        feature_columns,
    )


def score_sessions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before ``cutoff`` and predict a purchase ``probability`` for sessions starting at or after it.

    ``purchased`` is the ground-truth label, for model evaluation.
    """
    in_training = F.col("started_at") < timestamp_ntz_literal(cutoff)
    label = F.when(
        in_training,
        F.when(F.col("purchased_at") < timestamp_ntz_literal(cutoff), 1.0).otherwise(
            0.0
        ),
    )
    features = _features()
    sessions = _with_lifts(
        checkpoint(get_session_starts(events).withColumn("label", label))
    ).withColumns(features)
    probability = 1 / (
        1 + F.exp(-_fit_log_odds(sessions.filter(in_training), list(features)))
    )
    return sessions.filter(~in_training).select(
        "user_session",
        "started_at",
        F.col("purchased_at").isNotNull().alias("purchased"),
        clamp(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY).alias("probability"),
    )
