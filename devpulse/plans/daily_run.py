"""End-to-end pipeline from hourly files to daily fact tables."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from devpulse.plans.build import NodeResult, build_models
from devpulse.plans.landing import LandingPaths, land_days
from devpulse.plans.loading import LoadReport, publish_source, get_source_table
from devpulse.plans.models import Namespace
from devpulse.sources.dataset import Source
from devpulse.sources.schemas import CREATE_EVENT


def land_and_build(
    days: Sequence[date],
    paths: LandingPaths,
    language_source: Source,
    target: Namespace,
    event_types: Iterable[str] = (CREATE_EVENT,),
    since: date | None = None,
    loaded_at: datetime | None = None,
    source_name: str | None = None,
) -> tuple[LoadReport, list[NodeResult]]:
    """Load the given days and update the models and fact tables. Reruns produce the same facts.

    Models are rebuilt from the earliest event date that the load wrote or replaced, so days can be
    run in any order. Pass an earlier `since` to include data that was loaded without a build. If
    `source_name` is given, the source table is published under that name, which the build then
    uses to read it.
    """
    report = land_days(target.spark, days, event_types, paths, loaded_at=loaded_at)
    table = get_source_table(target.spark, paths.table)
    if source_name:
        publish_source(table, source_name)
    since = min(filter(None, [report.first_day, since]), default=None)
    return report, build_models(
        source_name or table.read(), language_source, target, since=since
    )
