"""Test raw line validation. All lines are synthetic, and many are intentionally malformed."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from devpulse.audits.raw_lines import compute_schema_drift
from devpulse.errors import InvalidLineError
from devpulse.operators.lines import (
    parse_and_validate_lines,
    require_valid,
    parse_valid_lines_of_types,
    require_valid_lazily,
)
from tests.builders import archive, make_archive_line
from tests.comparing import collect_sorted_rows

VALID_LINE = make_archive_line(1)

LINES_BY_REASON = {
    None: [
        VALID_LINE,
        f" \t{VALID_LINE} ",
        make_archive_line(1, kind="NeverSeenBefore"),
        make_archive_line(1, kind=""),
        make_archive_line(1, id=10**25),
        make_archive_line(1, org=None, actor={}),
        make_archive_line(1, payload={"type": 5, "repo": "x"}, Type=7),
        make_archive_line(1, at="2020-02-29T23:59:59.999999-08:00"),
        make_archive_line(1, note="x" * 200_000),
        make_archive_line(1, __end_of_text="x"),
    ],
    "blank": ["", "  ", "\t "],
    "not_object": [
        VALID_LINE[:-1],
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE} and more",
        f"{VALID_LINE}]}}",
        VALID_LINE + ',{"__end_of_text":true}]} junk',
        f"[{VALID_LINE}]",
        VALID_LINE.replace('"', "'"),
        VALID_LINE[:-1] + ",}",
        make_archive_line(1, size=float("nan")),
        make_archive_line(1, note="a b").replace("a b", "a\tb"),
        make_archive_line(1, note="ab").replace("ab", r"\q"),
        make_archive_line(1, size=7).replace(": 7", ": 07"),
        "null",
        '"text"',
        " ",
    ],
    "bad_field": [
        make_archive_line(1, id=1.0),
        make_archive_line(1, id={"value": 1}),
        make_archive_line(1, kind=["CreateEvent"]),
        make_archive_line(1, kind=None, org="someone"),
        make_archive_line(1, org=""),
        make_archive_line(1, org={"login": True}),
        make_archive_line(1, actor={"id": "7"}),
        make_archive_line(1, actor={"id": 7.0}),
        make_archive_line(1, actor={"id": 2**63}),
        make_archive_line(1, at="2019-02-29T10:00:00Z"),
        make_archive_line(1, at="2020-06-07T24:00:00Z"),
        make_archive_line(1, at="2020-06-07T10:00:60Z"),
        make_archive_line(1, at="2020-06-07T10:00:00.1234567Z"),
        make_archive_line(1, at="2020-06-07T10:00:00+05:60"),
        make_archive_line(1, at="2020-06-07T10:00:00Z\n"),
        make_archive_line(1, at="2020-06-07"),
        make_archive_line(1, at=""),
    ],
    "no_type": [
        "{}",
        make_archive_line(1, kind=None, id=None),
        VALID_LINE.replace('"type"', '"TYPE"'),
    ],
    "no_id": [make_archive_line(1, id=None, at=None)],
    "no_created_at": [make_archive_line(1, at=None)],
}


def run_line_checks(spark, *lines):
    return parse_and_validate_lines(
        archive(spark, {"2020-06-07-5": list(lines)}), with_payload=True
    )


@pytest.mark.parametrize("reason", LINES_BY_REASON)
def test_assigns_first_matching_rejection_reason(spark, reason):
    lines = LINES_BY_REASON[reason]
    reason_by_line = dict(
        collect_sorted_rows(run_line_checks(spark, *lines).select("raw_line", "reason"))
    )
    assert reason_by_line == dict.fromkeys(lines, reason)


def test_decodes_values_and_derives_event_date_in_utc(spark):
    line = make_archive_line(
        0, "2020-06-07T01:30:00.25+05:30", id=12, actor={"login": 'é"', "id": 2**40}
    )
    columns = (
        "id",
        "created_at",
        "event_date",
        "file_date",
        "actor.login",
        "actor.id",
        "org",
    )
    created_at = datetime(2020, 6, 6, 20, 0, 0, 250_000)
    expected = ("12", created_at, date(2020, 6, 6), date(2020, 6, 7), 'é"', 2**40, None)
    assert collect_sorted_rows(run_line_checks(spark, line).select(*columns)) == [
        expected
    ]


def test_type_filter_decodes_escapes_and_ignores_nested_keys(spark):
    escaped_line = make_archive_line(2).replace("CreateEvent", r"CreateEvent")
    nested_type_line = make_archive_line(
        3, kind="MemberEvent", payload={"type": "CreateEvent"}
    )
    lines = [
        VALID_LINE,
        escaped_line,
        nested_type_line,
        make_archive_line(4, kind="CreateEvent "),
        make_archive_line(5)[:-1],
    ]
    filtered_df = parse_valid_lines_of_types(
        archive(spark, {"2020-06-07-5": lines}), ["CreateEvent"]
    )
    assert collect_sorted_rows(filtered_df.select("id")) == [("1",), ("2",)]


def test_strict_validation_errors_include_source_file_name(spark):
    require_valid(run_line_checks(spark, VALID_LINE))
    with pytest.raises(InvalidLineError, match="2020-06-07-5.json.gz"):
        require_valid(run_line_checks(spark, VALID_LINE, ""))
    with pytest.raises(PySparkException, match="2020-06-07-5.json.gz"):
        require_valid_lazily(run_line_checks(spark, VALID_LINE, "")).count()


def test_schema_drift_decodes_keys_and_uses_last_value_of_duplicate_key(spark):
    line = r'{"id": "1", "id": 2, "repo": {"id": "{", "id": null, "a\"b": [1]}, "org": "{"}'
    drift_df = compute_schema_drift(
        archive(spark, {"2020-06-07-5": [line, line, line[:-1]]})
    )
    assert collect_sorted_rows(drift_df.drop("file_date")) == [
        ("id", "number", 2, True),
        ("org", "string", 2, True),
        ("repo", "object", 2, True),
        ('repo.a"b', "array", 2, False),
        ("repo.id", "null", 2, True),
    ]
