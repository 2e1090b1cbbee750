"""Detect automated accounts from behavioural features, using known bots as training labels."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    cos,
    count,
    count_distinct,
    get,
    hypot,
    lit,
    log,
    log1p,
    pmod,
    sin,
    sqrt,
    unix_seconds,
    xxhash64,
)

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import SECONDS_PER_DAY, is_weekend, utc_day
from devpulse.learning.logistic import LogisticModel
from devpulse.operators.bots import has_bot_login
from devpulse.session import map_concurrently
from devpulse.sources.schemas import CREATE_EVENT, INTEREST_TYPES
from devpulse.sources.workspace import materialize

FEATURES = (
    "daily_rhythm",
    "weekend_share",
    "interest_share",
    "create_share",
    "log_actions",
    "log_repos",
)


def build_actor_features(events: DataFrame, min_events: int) -> DataFrame:
    """Compute n_events, is_marked, first_at and `FEATURES` for actors with enough distinct events.

    Unlike bots, humans tend to be less active at night and on weekends, and to engage with other
    projects. `daily_rhythm` is the mean resultant length of the time of day: 1 if all actions
    occur at the same time and 0 if they are evenly distributed.
    """
    actor_events = events.filter(all_not_null("actor_id"))
    actor_stats = actor_events.groupBy("actor_id").agg(
        count_distinct("id").alias("n_events"),
        bool_or(has_bot_login()).alias("is_marked"),
        log1p(count_distinct("repo_id")).alias("log_repos"),
    )

    def fixed_point_mean(value: Column) -> Column:
        """Compute the mean from integer millionths so that it is independent of row order."""
        return F.sum((value.cast("double") * 1e6).cast("long")) / count(value) / 1e6

    second_of_day = pmod(unix_seconds("created_at"), lit(SECONDS_PER_DAY))
    angle = second_of_day * (2 * math.pi / SECONDS_PER_DAY)
    actions = actor_events.select(
        "actor_id", "created_at", "type", "repo_id"
    ).distinct()
    action_features = actions.groupBy("actor_id").agg(
        F.min("created_at").alias("first_at"),
        hypot(fixed_point_mean(cos(angle)), fixed_point_mean(sin(angle))).alias(
            "daily_rhythm"
        ),
        fixed_point_mean(is_weekend(utc_day("created_at"))).alias("weekend_share"),
        sqrt(fixed_point_mean(col("type").isin(*INTEREST_TYPES))).alias(
            "interest_share"
        ),
        fixed_point_mean(col("type") == CREATE_EVENT).alias("create_share"),
        log(count("*")).alias("log_actions"),
    )
    active_actors = actor_stats.filter(col("n_events") >= min_events)
    return active_actors.join(action_features, "actor_id").fillna(0.0, subset=FEATURES)


def compute_automation_scores(
    events: DataFrame, min_events: int = 10, num_folds: int = 4
) -> DataFrame:
    """Compute an out-of-fold automation score from 0 to 1 for each actor.

    Bots are rare, so class weights are balanced: a score of 0.5 is equally consistent with a bot
    and a human. Folds are hashed from activity, so fold assignment is also independent of actor id.
    """
    if num_folds < 2:
        raise ValueError(
            "Scoring actors with models of others needs at least two folds"
        )
    fold = pmod(xxhash64("first_at", "n_events"), lit(num_folds))
    actors = materialize(
        build_actor_features(events, min_events).withColumn("fold", fold)
    )

    def fit_fold(holdout_fold: int) -> LogisticModel:
        train_df = actors.filter(col("fold") != holdout_fold)
        return LogisticModel.fit(
            train_df, FEATURES, "is_marked", penalty=0.1, balanced=True
        )

    models = map_concurrently(events.sparkSession, fit_fold, range(num_folds))
    scores = array(*(model.probability() for model in models))
    out_of_fold_score = get(scores, col("fold").cast("int"))
    return actors.select(
        "actor_id", "n_events", "is_marked", out_of_fold_score.alias("score")
    )
