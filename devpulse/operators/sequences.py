"""Skew-resistant operators for per-key time series.

A plain window sends all rows of a key to one task. These operators bucket rows into time slots
instead: rows are processed within their slot, and only one summary row per slot goes through the
per-key window. The number of slots is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, row_number, when

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    time_slot,
)
from devpulse.operators.joins import skew_join
from devpulse.sources.workspace import materialize


def with_session_start(
    df: DataFrame, key: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Add `session_start`, starting a new session for a key after each gap longer than `max_gap`.

    Slots are no longer than `max_gap`, so only the first row of a slot can start a session.
    """
    if max_gap < timedelta(seconds=1):
        raise ValueError("The gap between sessions must be at least a second")
    slotted = df.withColumn("slot", time_slot(time_col, int(max_gap.total_seconds())))
    slots = sessionize_spans(
        _slot_bounds(slotted, key, time_col), key, "first_at", "last_at", max_gap
    )
    sessions = slots.select(key, "slot", "session_start")
    return skew_join(slotted, sessions, [key, "slot"]).drop("slot")


def sessionize_spans(
    spans: DataFrame, key: str, start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add `session_start` to timestamps or non-overlapping spans from `start_col` to `end_col`.

    Uses a plain window, so the caller must ensure that each key has few rows.
    """
    key_window = Window.partitionBy(key).orderBy(start_col)
    gap_micros = micros_between(lag(end_col).over(key_window), start_col)
    is_new_session = gap_micros.isNull() | (
        gap_micros > max_gap // timedelta(microseconds=1)
    )
    marked = spans.withColumn("session_start", when(is_new_session, col(start_col)))
    return marked.withColumn("session_start", F.max("session_start").over(key_window))


def compute_time_gaps(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each key's distinct timestamps with `gap_seconds` since the previous one.

    The first timestamp of each key is omitted.
    """
    timestamps = (
        df.select(key, time_col)
        .distinct()
        .withColumn("slot", time_slot(time_col, SECONDS_PER_HOUR))
    )
    previous_time = lag(time_col).over(
        Window.partitionBy(key, "slot").orderBy(time_col)
    )
    within_slots = timestamps.select(key, time_col, previous_time.alias("before"))
    previous_time = lag("last_at").over(Window.partitionBy(key).orderBy("slot"))
    slotted = df.withColumn("slot", time_slot(time_col, SECONDS_PER_HOUR))
    across_slots = _slot_bounds(slotted, key, time_col).select(
        key, col("first_at").alias(time_col), previous_time.alias("before")
    )
    gap = (micros_between("before", time_col) / MICROS_PER_SECOND).alias("gap_seconds")
    return (
        within_slots.unionByName(across_slots)
        .filter(all_not_null("before"))
        .select(key, time_col, gap)
    )


def build_value_history(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with key, version, value, valid_from and valid_to.

    If a key has several values at one timestamp, the minimum is used. The key, time and value
    columns must not contain nulls.
    """
    slot_window = Window.partitionBy(key, "slot").orderBy(time_col)
    df = _collapse_unchanged_keys(
        df.select(key, value_col, time_col), key, time_col, value_col
    )
    observations = df.groupBy(key, time_col).agg(F.min(value_col).alias(value_col))
    runs = materialize(
        observations.withColumn("slot", time_slot(time_col, SECONDS_PER_HOUR))
        .withColumn(
            "differs", ~col(value_col).eqNullSafe(lag(value_col).over(slot_window))
        )
        .filter("differs")
        .withColumn("run", row_number().over(slot_window))
        .withColumn("next_run_at", lead(time_col).over(slot_window))
    )

    # A slot's first run is not a new version if it repeats the previous slot's last value.
    is_first_run = col("run") == 1
    is_last_run = isnull("next_run_at")
    key_window = Window.partitionBy(key).orderBy("slot")
    continues_previous = col("first_value").eqNullSafe(
        lag("last_value").over(key_window)
    )
    n_new_versions = col("n_runs") - col("carried")
    first_change_at = when(col("carried") == 1, col("second_at")).otherwise(
        col("first_at")
    )
    slots = (
        runs.groupBy(key, "slot")
        .agg(
            F.max("run").alias("n_runs"),
            F.min(time_col).alias("first_at"),
            F.min("next_run_at").alias("second_at"),
            F.min(when(is_first_run, col(value_col))).alias("first_value"),
            F.min(when(is_last_run, col(value_col))).alias("last_value"),
        )
        .withColumn("carried", continues_previous.cast("int"))
        .filter(n_new_versions > 0)
        .select(
            key,
            "slot",
            "carried",
            (F.sum(n_new_versions).over(key_window) - col("n_runs")).alias("offset"),
            lead(first_change_at).over(key_window).alias("next_change_at"),
        )
    )
    versions = skew_join(runs, slots, [key, "slot"]).filter(col("run") > col("carried"))
    return versions.select(
        key,
        (col("offset") + col("run")).cast("int").alias("version"),
        value_col,
        col(time_col).alias("valid_from"),
        coalesce("next_run_at", "next_change_at").alias("valid_to"),
    )


def _collapse_unchanged_keys(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Keep only the earliest row for keys whose value never changes, which is the common case."""
    first_seen = materialize(
        df.groupBy(key, value_col).agg(F.min(time_col).alias(time_col))
    )
    changed_keys = materialize(first_seen.groupBy(key).count().filter(col("count") > 1))
    return first_seen.unionByName(skew_join(df, changed_keys, key, "left_semi"))


def _slot_bounds(slotted: DataFrame, key: str, time_col: str) -> DataFrame:
    return slotted.groupBy(key, "slot").agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
    )
