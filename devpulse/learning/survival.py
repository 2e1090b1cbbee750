"""Predict from first-week activity whether a new repository will still be active months later."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count_distinct,
    expr,
    log1p,
    when,
)

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_day,
)
from devpulse.learning.logistic import LogisticModel
from devpulse.operators.events import get_repo_creation_times
from devpulse.operators.joins import skew_join
from devpulse.sources.schemas import PUSH_EVENT
from devpulse.sources.workspace import materialize

# Repository ages in days. A repository survived if it has a push in OUTCOME_SPAN (end exclusive).
OBSERVED_DAYS = 7
OUTCOME_SPAN = (30, 90)

FEATURES = (
    "log_events",
    "log_actors",
    "active_days",
    "last_event_age",
    "last_push_age",
    "in_org",
)


def build_first_week_features(
    events: DataFrame, repo_creations: DataFrame
) -> DataFrame:
    """Return the first-week `FEATURES` and the `survived` label for each new repository."""
    age = micros_between("born_at", "created_at") / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    repo_events = skew_join(events, repo_creations, "repo_id").withColumn("age", age)
    age = col("age")
    is_push = col("type").eqNullSafe(PUSH_EVENT)
    in_first_week = (age >= 0) & (age < OBSERVED_DAYS)
    is_outcome_push = is_push & (age >= OUTCOME_SPAN[0]) & (age < OUTCOME_SPAN[1])

    def when_first_week(value: Column) -> Column:
        return when(in_first_week, value)

    return (
        repo_events.filter(in_first_week | is_outcome_push)
        .groupBy("repo_id", "born_at")
        .agg(
            bool_or(is_outcome_push).alias("survived"),
            log1p(count_distinct(when_first_week(col("created_at")))).alias(
                "log_events"
            ),
            log1p(count_distinct(when_first_week(col("actor_id")))).alias("log_actors"),
            bit_count(bit_or(when_first_week(expr("shiftleft(1, int(age))")))).alias(
                "active_days"
            ),
            F.max(when_first_week(age)).alias("last_event_age"),
            zero_if_null(F.max(when_first_week(when(is_push, age)))).alias(
                "last_push_age"
            ),
            F.max(when_first_week(all_not_null("org_id").cast("int"))).alias("in_org"),
        )
    )


def predict_survival(
    events: DataFrame,
    training_cutoff: date,
    first_day: date,
    last_day: date,
    model_path: str,
) -> DataFrame:
    """Train and save a model, then score the repositories created from `first_day` to `last_day`.

    Training uses the repositories created before `training_cutoff`.
    """
    creation_date = utc_day("born_at")
    for_training = creation_date < training_cutoff
    for_scoring = creation_date.between(first_day, last_day)
    repo_creations = materialize(
        get_repo_creation_times(events).filter(for_training | for_scoring)
    )
    features = materialize(build_first_week_features(events, repo_creations))
    train(features.filter(for_training), model_path)
    return score(features.filter(for_scoring), model_path)


def train(features: DataFrame, model_path: str) -> None:
    """Fit the model on the output of `build_first_week_features` and save it."""
    model = LogisticModel.fit(features, FEATURES, "survived", penalty=0.01)
    model.save(features.sparkSession, model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to the output of `build_first_week_features`.

    Returns each repository's `score` alongside the outcome observed so far.
    """
    probability = LogisticModel.load(features.sparkSession, model_path).probability()
    return features.select("repo_id", "born_at", "survived", probability.alias("score"))
