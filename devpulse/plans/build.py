"""Build DAG of two models, two fact tables and two uniqueness tests, run in dependency order."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from devpulse.errors import NotUniqueError
from devpulse.functions.columns import all_not_null
from devpulse.operators.events import flatten_events, filter_by_date_range
from devpulse.operators.joins import filter_by_batch_keys, not_yet_in
from devpulse.operators.languages import unnest_languages
from devpulse.operators.uniqueness import (
    deduplicate_by_id,
    resolve_known_duplicates,
    find_duplicate_values,
)
from devpulse.plans import incremental
from devpulse.plans.models import Namespace
from devpulse.session import map_concurrently
from devpulse.sources import storage
from devpulse.sources.dataset import Source, read_source

log = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"
REUSED = "reused"

# Each step maps nodes to their dependencies. Nodes in the same step run concurrently.
STEPS = (
    {"source_test": (), "language_model": ()},
    {"event_model": ("source_test",)},
    {"model_test": ("event_model",)},
    {
        "activity_fact": ("model_test",),
        "language_fact": ("model_test", "language_model"),
    },
)
NODES = tuple(node for step in STEPS for node in step)

# This many ids take a few megabytes, small enough for Spark to broadcast.
_DUPLICATE_IDS_THRESHOLD = 500_000


@dataclass(frozen=True)
class NodeResult:
    """Result of a node. `n_rows` counts rows written (models) or duplicate ids found (tests)."""

    attempt: int
    node: str
    status: str
    n_rows: int | None


def build_models(
    event_source: Source,
    language_source: Source,
    target: Namespace,
    *,
    full_refresh: bool = False,
    since: date | None = None,
    strict: bool = False,
    resume: bool = False,
    stop_after: str | None = None,
) -> list[NodeResult]:
    """Build missing models in full and update existing ones incrementally from their latest day.

    Duplicate source ids are reported and deduplicated; with `strict` they fail the source test
    instead. Nodes downstream of a failed test are skipped, and `NotUniqueError` is raised once the
    other nodes finish. `stop_after` ends the build after the named node's step. `resume` continues
    the previous attempt, covering its date range and reusing its successful nodes. `since` also
    rebuilds from that date onward, which is required after backfilling older days.

    If the previous build's model test passed, the tests check only ids in the rebuilt days for
    duplicates, which limits a daily build's shuffle to those ids. `strict` always tests all ids.
    """
    if stop_after not in (None, *NODES):
        raise ValueError(f"Unknown node {stop_after!r}; choose from {', '.join(NODES)}")
    last_attempt = _Attempt.last_of(target)
    if resume:
        full_refresh |= last_attempt.full_refresh
        since = min(filter(None, [since, last_attempt.since]), default=None)
    attempt = last_attempt.number + 1
    _Attempt(attempt, full_refresh, since).begin(target)
    ledger_entries = target.build_ledger.read().filter(
        col("attempt") == last_attempt.number
    )
    previous_results = [
        NodeResult(*row) for row in ledger_entries.drop("entry_no").collect()
    ]
    previous_test_passed = any(
        r.node == "model_test" and r.status in (OK, REUSED) for r in previous_results
    )
    test_all_ids = full_refresh or strict or not previous_test_passed
    runner = _NodeRunner(
        flatten_events(read_source(target.spark, event_source)),
        read_source(target.spark, language_source),
        target,
        full_refresh,
        since,
        untested_from=incremental.get_incremental_start(
            target.event_model, test_all_ids, since
        ),
    )
    can_reuse = resume and (full_refresh, since) == (
        last_attempt.full_refresh,
        last_attempt.since,
    )
    reusable = {
        r.node: r.n_rows
        for r in previous_results
        if can_reuse and r.status in (OK, REUSED)
    }
    blocking_tests = {"model_test", "source_test"} if strict else {"model_test"}
    results: dict[str, NodeResult] = {}

    def run_node(node: str, dependencies: Sequence[str]) -> NodeResult:
        upstream_statuses = {results[dependency].status for dependency in dependencies}
        if upstream_statuses & {FAILED, SKIPPED}:
            return NodeResult(attempt, node, SKIPPED, None)
        if node in reusable and OK not in upstream_statuses:
            return NodeResult(attempt, node, REUSED, reusable[node])
        n_rows = getattr(runner, node)()
        failed = n_rows > 0 and node in blocking_tests
        return NodeResult(attempt, node, FAILED if failed else OK, n_rows)

    for step in STEPS:
        step_results = map_concurrently(
            target.spark, lambda entry: run_node(*entry), list(step.items())
        )
        target.build_ledger.add(step_results)
        log.info("%s", step_results)
        results.update(zip(step, step_results, strict=True))
        if stop_after in step:
            break

    target.publish()
    for result in results.values():
        if result.status == FAILED:
            raise NotUniqueError(f"{result.node} failed: {result.n_rows} ids repeat")
    return list(results.values())


@dataclass(frozen=True)
class _Attempt:
    """Parameters of a build attempt, persisted up front because a build can crash at any time."""

    number: int
    full_refresh: bool = False
    since: date | None = None

    @classmethod
    def last_of(cls, target: Namespace) -> "_Attempt":
        metadata = storage.read_metadata(target.spark, f"{target.root}/_attempt.json")
        if metadata:
            since = metadata["since"] and date.fromisoformat(metadata["since"])
            return cls(metadata["number"], metadata["full_refresh"], since)
        # Ledger entries without metadata mean the following attempt crashed while writing it.
        (max_attempt,) = target.build_ledger.read().agg(F.max("attempt")).first()
        return cls(max_attempt + 1 if max_attempt else 0)

    def begin(self, target: Namespace) -> None:
        storage.write_note(target.spark, f"{target.root}/_attempt.json", asdict(self))


@dataclass
class _NodeRunner:
    """Implements each node as a method of the same name that returns the node's `n_rows`."""

    source: DataFrame
    snapshot: DataFrame
    target: Namespace
    full_refresh: bool
    since: date | None
    untested_from: date | None
    # None if the source test was reused, as the source may have changed since it ran.
    n_repeated_ids: int | None = None

    @property
    def usable(self) -> DataFrame:
        columns = self.target.event_model.schema.names
        return self.source.filter(all_not_null("id", "created_at")).select(columns)

    def source_test(self) -> int:
        duplicate_ids = self._repeated_ids(self.source)
        self.n_repeated_ids = self.target.repeated_source_ids.overwrite(duplicate_ids)
        return self.n_repeated_ids

    def event_model(self) -> int:
        return incremental.overwrite_incremental(
            self.target.event_model, self._events_since, self.full_refresh, self.since
        )

    def model_test(self) -> int:
        return self._repeated_ids(self.target.event_model.read()).count()

    def language_model(self) -> int:
        return self.target.language_model.overwrite(unnest_languages(self.snapshot))

    def activity_fact(self) -> int:
        return incremental.update_activity_fact(
            self.target.activity_fact,
            self.target.event_model,
            self.full_refresh,
            self.since,
        )

    def language_fact(self) -> int:
        events = self.target.event_model
        languages = self.target.language_model.read()
        return incremental.update_language_fact(
            self.target.language_fact, events, languages, self.full_refresh, self.since
        )

    def _repeated_ids(self, events: DataFrame) -> DataFrame:
        if self.untested_from:
            untested_ids = (
                filter_by_date_range(events, self.untested_from).select("id").distinct()
            )
            events = filter_by_batch_keys(events, untested_ids, "id")
        return find_duplicate_values(events)

    def _events_since(self, watermark: date | None) -> DataFrame:
        """Return deduplicated events from `watermark` onward and quarantine invalid rows.

        An id is assigned to the date of its earliest version, even if that precedes the watermark.
        """
        self._quarantine_since(watermark)
        recent_events = filter_by_date_range(self.usable, watermark)
        if watermark is None:
            return self._all_events()
        earlier_events = self.usable.filter(col("event_date") < watermark)
        return not_yet_in(deduplicate_by_id(recent_events), earlier_events, "id")

    def _all_events(self) -> DataFrame:
        """Deduplicate all valid events, shuffling only duplicates if the source test found few."""
        if (
            self.n_repeated_ids is None
            or self.n_repeated_ids > _DUPLICATE_IDS_THRESHOLD
        ):
            return deduplicate_by_id(self.usable)
        return resolve_known_duplicates(
            self.usable, self.target.repeated_source_ids.read()
        )

    def _quarantine_since(self, watermark: date | None) -> None:
        """Refresh the quarantine for the event model's rebuilt days and the null-date partition."""
        table = self.target.quarantine
        invalid_events = self.source.filter(~all_not_null("id", "created_at"))
        if watermark is None or not table.is_built():
            table.overwrite(invalid_events)
            return
        stale_partitions = [
            (day,) for (day,) in table.partitions() if day is None or day >= watermark
        ]
        needs_refresh = isnull("event_date") | (col("event_date") >= watermark)
        table.replace_partitions(invalid_events.filter(needs_refresh), stale_partitions)
