"""Entry points that run each model on a dataset directory using the study's dates."""

from pyspark.sql import DataFrame, SparkSession

from devpulse import study
from devpulse.inputs import read_events, read_events_and_languages
from devpulse.learning import automation, language_series, rhythms, survival
from devpulse.operators.facts import daily_activity, daily_language_activity
from devpulse.sources.workspace import Workspace


def forecast_language_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each language's counterfactual activity, assuming no change at the split date."""
    return language_series.forecast_baseline(
        daily_language_activity(*read_events_and_languages(spark, data_dir)),
        study.FIRST_DAY,
        study.FORECAST_FIRST_DAY,
        study.FORECAST_LAST_DAY,
        study.SPLIT_DATE,
    )


def language_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's level shift at the split date, adjusted for trend and weekends."""
    return language_series.fit_level_shifts(
        _load_series(spark, data_dir), study.FIRST_DAY, study.SPLIT_DATE
    )


def language_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the day each language's activity level changed, without assuming a split date."""
    return language_series.detect_change_points(_load_series(spark, data_dir))


def cluster_actor_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regularly active actors into six clusters by hourly activity profile."""
    centroid_table = rhythms.get_centroid_table(
        spark, Workspace(spark, "rhythms") / "centres"
    )
    return rhythms.cluster_rhythms(read_events(spark, data_dir), centroid_table)


def predict_repo_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival for repositories created in the winter before the split date."""
    return survival.predict_survival(
        read_events(spark, data_dir),
        study.SURVIVAL_TRAINING_CUTOFF,
        study.SURVIVAL_FIRST_DAY,
        study.SURVIVAL_LAST_DAY,
        Workspace(spark, "survival") / "model.json",
    )


def score_automated_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score actors for bot-like behaviour, whether or not they are labelled as bots."""
    return automation.compute_automation_scores(read_events(spark, data_dir))


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    events, languages = read_events_and_languages(spark, data_dir)
    facts = daily_language_activity(events, languages), daily_activity(events)
    return language_series.build_observed_series(*facts)
