"""Bot detection and filtering.

An actor id is a bot if its login ends in `[bot]` in any event, regardless of its other logins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from devpulse.functions.columns import all_not_null
from devpulse.operators.events import filter_by_event_types
from devpulse.operators.joins import skew_join
from devpulse.sources.schemas import CONTRIBUTION_TYPES
from devpulse.sources.workspace import materialize


def has_bot_login() -> Column:
    """Return whether the event's own `actor_login` ends in `[bot]`."""
    return coalesce(col("actor_login").endswith("[bot]"), lit(False))


def get_bot_ids(events: DataFrame) -> DataFrame:
    """Return the `actor_id` of every bot.

    The result is materialized so that Spark knows its size before deciding to shuffle the events.
    """
    bot_events = events.filter(all_not_null("actor_id") & has_bot_login())
    return materialize(bot_events.select("actor_id").distinct())


def filter_human_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null, non-bot `actor_id`. Pass all events and filter afterwards."""
    candidates = events.filter(all_not_null("actor_id") & ~has_bot_login())
    return skew_join(candidates, get_bot_ids(events), "actor_id", "left_anti")


def filter_contributions(events: DataFrame) -> DataFrame:
    """Keep human create and push events with a non-null `repo_id`. Pass all events."""
    return filter_by_event_types(
        filter_human_events(events), *CONTRIBUTION_TYPES
    ).filter(all_not_null("repo_id"))


def with_actor_kind(events: DataFrame) -> DataFrame:
    """Add `actor_kind`: `bot`, `person` or `unknown`. Pass all events and filter afterwards."""
    bots = get_bot_ids(events).withColumn("actor_kind", lit("bot"))
    default_kind = when(all_not_null("actor_id"), "person").otherwise("unknown")
    joined = skew_join(events, bots, "actor_id", "left")
    return joined.withColumn("actor_kind", coalesce("actor_kind", default_kind))
