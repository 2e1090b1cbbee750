"""Tests for reports and models that parse event payloads. The malformed payloads are synthetic."""

from datetime import datetime

from devpulse.analytics.repositories import compute_branch_lifetimes
from devpulse.plans.payload_models import PayloadModels
from tests.builders import make_event, make_flattened_events_df
from tests.comparing import collect_sorted_rows


def test_build_extracts_columns_per_event_type_and_explodes_commits(spark, tmp_path):
    commits = [{"sha": "a", "message": "é"}, 7, {"sha": 1}]
    push_event = make_event(
        1, "2020-01-01", "PushEvent", payload={"size": "3", "commits": commits}
    )
    rows = [
        push_event,
        push_event,
        make_event(1, "2019-01-01", "PushEvent", payload='{"size": 9'),
        make_event(
            2,
            "2020-01-01",
            "IssuesEvent",
            payload='{"issue": {"number": 1, "number": 4}}',
        ),
        make_event(
            3, "2020-01-01", "ReleaseEvent", payload={"action": "made", "release": "v1"}
        ),
        make_event(None, "2020-01-01", "WatchEvent"),
    ]
    models = PayloadModels(spark, str(tmp_path))
    models.build(
        make_flattened_events_df(
            spark, [make_event(9, "2020-01-01", payload={"ref": "of an earlier build"})]
        )
    )
    models.build(make_flattened_events_df(spark, rows))
    stored_df = models.read().select(
        "id", "ref", "push_size", "n_commits", "action", "number"
    )
    assert collect_sorted_rows(stored_df) == [
        ("1", None, None, 3, None, None),
        ("2", None, None, None, None, 4),
        ("3", None, None, None, "made", None),
    ]
    assert models.table("ForkEvent").read().columns[4:] == ["forkee_id"]
    malformed_commits = [("1", position, None, None) for position in (1, 2)]
    assert collect_sorted_rows(models.commits.read()) == [
        ("1", 0, "a", "é"),
        *malformed_commits,
    ]
    assert models.quarantine.read().count() == 1


def test_all_invalid_duplicates_are_quarantined_without_displacing_valid_rows(
    spark, tmp_path
):
    invalid_rows = [
        make_event(None, "2020-01-01", payload={"ref": "no id"}),
        make_event(1, None, payload={"ref": "no time"}),
        make_event(1, "2019-01-01", payload='{"ref": "cut off'),
        make_event(2, "2020-01-01", "ForkEvent", repo=None),
        make_event(3, "2020-01-01", payload=""),
        make_event(None, None, "PushEvent", payload={"commits": [{"sha": "a"}]}),
    ] * 3
    valid_rows = [make_event(1, "2020-01-01", payload={"ref": ref}) for ref in "baa"]
    models = PayloadModels(spark, str(tmp_path))
    models.build(
        make_flattened_events_df(
            spark, [*invalid_rows, *valid_rows, make_event(None, None, None)]
        ).coalesce(2)
    )
    assert collect_sorted_rows(models.read().select("id", "ref")) == [("1", "a")]
    assert models.commits.read().isEmpty()
    quarantined_df = models.quarantine.read()
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        make_flattened_events_df(spark, invalid_rows).select(quarantined_df.columns)
    )

    models.build(make_flattened_events_df(spark, []))
    assert models.read().isEmpty() and models.quarantine.read().isEmpty()


def test_branch_lifetime_spans_creation_to_next_deletion(spark):
    timeline = (
        "Delete 1, Create 2, Create 3, Delete 4, Delete 5, Delete 6, Create 6, Create 7"
    )
    payload = {"ref": "main", "ref_type": "branch"}
    rows = [
        make_event(0, f"1969-01-0{day}", f"{action}Event", payload=payload)
        for action, day in map(str.split, timeline.split(","))
    ]
    payload_overrides = {"ref": 5}, {"ref_type": "tag"}
    ignored_rows = [
        make_event(0, "2020-01-01", payload=payload | override)
        for override in payload_overrides
    ]
    jan_2, jan_4, jan_6, jan_7 = (datetime(1969, 1, day) for day in (2, 4, 6, 7))
    assert collect_sorted_rows(
        compute_branch_lifetimes(
            make_flattened_events_df(spark, rows * 2 + ignored_rows)
        )
    ) == [
        (1, "main", 1, jan_2, jan_4, 2 * 86_400),
        (1, "main", 2, jan_6, jan_6, 0),
        (1, "main", 3, jan_7, None, None),
    ]
