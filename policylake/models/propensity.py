"""Predict a session's purchase probability from features available at session start."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, some, struct

from policylake.functions.money import sum_amount
from policylake.functions.times import timestamp_lit
from policylake.plans.events import current_events, is_purchase, with_user_attributes
from policylake.schemas import SESSION_KEY
from policylake.storage import snapshot

EVENT_FEATURES = ["channel", "event_type", "device_type"]
# Feature hashing bounds the model size regardless of cardinality and handles unseen values.
NUM_HASHED_FEATURES = 4096
# Precision (inverse variance, in log-odds) of the zero-mean prior on each feature's coefficient.
PRIOR_PRECISION = 5.0


def build_session_features(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per session with first-event features, user features and a purchase label."""
    first_event = F.min(struct("event_time", "event_type", "channel"))
    sessions = (
        current_events(user_events)
        .groupBy(*SESSION_KEY)
        .agg(
            first_event["event_time"].alias("started_at"),
            first_event["event_type"].alias("event_type"),
            first_event["channel"].alias("channel"),
            some(is_purchase()).alias("purchased"),
        )
    )
    return with_user_attributes(sessions, users, "device_type")


def score_sessions(
    user_events: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a logistic regression on sessions that started before the cutoff and score the rest.

    Sessions are pre-aggregated by features and label, so each training iteration scans a few
    weighted rows instead of the full event log.
    """
    sessions = snapshot(build_session_features(user_events, users))
    is_train = col("started_at") < timestamp_lit(cutoff)
    label = col("purchased").cast("double").alias("label")
    train_df = snapshot(
        sessions.filter(is_train).groupBy(*EVENT_FEATURES, label).count()
    )
    num_sessions, num_converted = train_df.agg(
        sum_amount("count"), sum_amount("count", col("label") == 1)
    ).first()
    scoring_df = sessions.filter(~is_train)
    if 0 < num_converted < num_sessions:
        regression = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_PRECISION / num_sessions,
            standardization=False,
            maxIter=30,
        )
        hasher = FeatureHasher(
            inputCols=EVENT_FEATURES,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        scoring_df = (
            Pipeline(stages=[hasher, regression]).fit(train_df).transform(scoring_df)
        )
        score = vector_to_array(col("probability"))[1]
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed conversion rate.
        score = lit((num_converted + 1) / (num_sessions + 2))
    return scoring_df.select(
        *SESSION_KEY, "started_at", "purchased", score.alias("score")
    )
