"""Generate a small synthetic dataset with a high rate of edge cases.

Low-cardinality ids and timestamps make ties and conflicts frequent. Timestamps cluster around the
study's date boundaries, and many lines and payloads are deliberately malformed.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.builders import to_utc, write_dataset

DAYS = (
    "2018-12-31 2019-01-01 2019-01-07 2019-03-12 2019-06-09 2019-12-17 2019-12-18 2019-12-30 "
    "2019-12-31 2020-01-01 2020-01-02 2020-01-06 2020-02-29 2020-03-09 2020-03-10 2020-03-11 "
    "2020-03-12 2020-03-31 2020-04-01 2020-05-15 2020-06-02 2020-06-03 2020-06-07 2020-06-13 "
    "2020-06-14"
).split()
OFFSET_SECONDS = (
    0,
    0,
    0.000001,
    600,
    1800,
    1800.000001,
    3599.5,
    3600,
    5400,
    43200,
    86399.999999,
)
LOAD_DELAY_HOURS = (0, 24, 24, 24, 24, 48, 168, 192, 1500, -24)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = ("a", "A", "a ", "", "é", "É", "～", "\U0001f331")
REPO_NAMES = (*TEXTS, *(f"team/tool{n}" for n in range(22)))
LANGUAGES = ("C", "c", "C ", "C++", "Go", "Élan", "～", "\U0001f331")
EVENT_TYPES = ("CreateEvent", "PushEvent") * 4 + (
    "ForkEvent",
    "WatchEvent",
    "PullRequestEvent",
) * 2
EDGE_CASE_EVENT_TYPES = ("createevent", "PushEvent ", "")
IDS = (0, -1, 2**63 - 1, -(2**63), 2**32, *range(1, 26))

MALFORMED_LINES = (
    "",
    " \t",
    "null",
    "[]",
    "12",
    "not json",
    '{"id":"1","type":"CreateEvent"',
    '{"id":"1"} trailing',
    '{"id":"1"}{"id":"2"}',
    "{}",
)
INVALID_FIELDS = (
    {"id": 1.5},
    {"id": True},
    {"id": None},
    {"type": 7},
    {"type": None},
    {"created_at": "2020-02-30T00:00:00Z"},
    {"created_at": "2020-06-07 10:00:00Z"},
    {"created_at": "2020-06-07T10:00:00"},
    {"created_at": 1591524000},
    {"created_at": None},
    {"repo": "unknown"},
    {"repo": {"id": "12"}},
    {"org": []},
    {"org": {"login": 3}},
    {"actor": {"id": 2**63}},
)


def write_edge_case_dataset(data_dir: Path, seed: int = 0, n_events: int = 600) -> str:
    rng = Random(seed)
    return write_dataset(
        data_dir,
        repo_events=_inject_duplicates(
            rng, [_generate_event(rng, n_events) for _ in range(n_events)]
        ),
        repo_languages=_inject_duplicates(
            rng, [_generate_language_record(rng) for _ in range(16)]
        ),
        repo_languages_next=_inject_duplicates(
            rng, [_generate_language_record(rng) for _ in range(16)]
        ),
        archive_lines=_generate_archive_lines(rng, n_events),
        hour_files=_inject_duplicates(rng, _generate_downloads(rng)),
        bucket_objects=_generate_bucket_objects(rng),
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _choose_nullable(rng: Random, values):
    return _maybe_null(rng, rng.choice(values))


def _inject_nulls(rng: Random, **fields) -> dict | None:
    return _maybe_null(
        rng, {name: _maybe_null(rng, value) for name, value in fields.items()}
    )


def _inject_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 6)


def _generate_timestamp(rng: Random):
    return to_utc(rng.choice(DAYS)) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _generate_event(rng: Random, n_events: int) -> dict:
    created_at = _generate_timestamp(rng)
    repo_index = rng.randrange(len(IDS))
    repo_name = (
        REPO_NAMES[repo_index] if rng.random() < 0.96 else rng.choice(REPO_NAMES)
    )
    actor_id = IDS[(repo_index + rng.randrange(4)) % len(IDS)]
    login = rng.choices(("someone", "x[bot]", "x[BOT]", "[bot]x"), (150, 1, 5, 5))[0]
    base_load_time = rng.choice(
        (created_at, created_at.replace(hour=0, minute=0, second=0, microsecond=0))
    )
    return {
        "id": _maybe_null(rng, str(rng.randrange(n_events))),
        "created_at": _maybe_null(rng, created_at),
        "type": _choose_nullable(rng, EVENT_TYPES + EDGE_CASE_EVENT_TYPES),
        "repo": _inject_nulls(rng, name=repo_name, id=IDS[repo_index]),
        "org": rng.choice(
            (
                None,
                {
                    "login": _choose_nullable(rng, TEXTS),
                    "id": _choose_nullable(rng, IDS),
                },
            )
        ),
        "actor": _inject_nulls(rng, login=login, id=actor_id),
        "payload": _generate_payload(rng),
        "loaded_at": base_load_time + timedelta(hours=rng.choice(LOAD_DELAY_HOURS)),
    }


def _generate_payload(rng: Random) -> str | None:
    commit_variants = (
        *({"sha": sha} for sha in ("a", "b", "c", "A", None, 5)),
        {},
        None,
        7,
    )
    fields = {
        "ref_type": _choose_nullable(
            rng, ("repository", "repository", "branch", "tag", "Tag", 1)
        ),
        "commits": _choose_nullable(
            rng, [rng.choices(commit_variants, k=3)] * 6 + [[], "a", {"sha": "a"}]
        ),
        "forkee": _choose_nullable(
            rng, [{"id": rng.choice(IDS)}] * 9 + [{"id": "3"}, {"id": 1.5}, 3]
        ),
        "action": _choose_nullable(
            rng, ("opened", "opened", "closed", "closed", "reopened")
        ),
        "number": _choose_nullable(rng, (1, 1, 1, 2, 2, "1")),
        "pull_request": _choose_nullable(
            rng, ({"merged": True}, {"merged": False}, {"merged": "true"}, 1)
        ),
    }
    text = json.dumps(fields)
    return rng.choices(
        (text, text[:-1], text + "}", f"[{text}]", "{}", None), (30, *[1] * 5)
    )[0]


def _generate_language_record(rng: Random) -> dict:
    def generate_entry():
        size_bytes = _choose_nullable(rng, (0, -4, 10, 10, 500, 2**62, 2**63 - 1))
        return _maybe_null(
            rng, {"name": _choose_nullable(rng, LANGUAGES), "bytes": size_bytes}
        )

    entries = [generate_entry() for _ in range(rng.randrange(6))]
    return {
        "repo_name": _choose_nullable(rng, REPO_NAMES),
        "language": _maybe_null(rng, entries),
    }


def _generate_archive_lines(rng: Random, n_events: int) -> list[dict]:
    """Generate four days: valid, complete with invalid lines, missing hours, and all invalid."""

    def generate_line(**overrides) -> str:
        event = _generate_event(rng, n_events)
        tz_offset = rng.choice(("Z", "Z", "+05:30", "-08:00"))
        fields = {
            "id": rng.choice((str, int))(rng.randrange(n_events - 40, n_events + 40)),
            "type": rng.choice(EVENT_TYPES + EDGE_CASE_EVENT_TYPES),
            "created_at": f"{rng.choice(DAYS[-5:])}T{rng.choice(('00:00:00', '23:59:59.5'))}",
            **{
                key: event[key]
                for key in ("repo", "org", "actor")
                if rng.random() < 0.9
            },
            "payload": {
                "type": "CreateEvent",
                "ref": _choose_nullable(rng, TEXTS),
                "commits": [{}, {}],
            },
            rng.choice(("public", "Type", 'q"x')): _choose_nullable(
                rng, (True, -1.5e30, "1", [], {})
            ),
        }
        fields["created_at"] += tz_offset
        shuffled = rng.sample(
            list({**fields, **overrides}.items()), len({**fields, **overrides})
        )
        return rng.choice(("", " ")) + json.dumps(
            dict(shuffled), ensure_ascii=tz_offset == "Z"
        )

    lines = [
        (f"2020-06-{day}-{hour}", generate_line())
        for day in ("07", "08")
        for hour in range(24)
    ]
    lines += [
        (f"2020-06-10-{rng.choice((2, 10, 23))}", generate_line())
        for _ in range(n_events // 6)
    ]
    lines += [
        (f"2020-06-08-{rng.randrange(24)}", generate_line(**overrides))
        for overrides in INVALID_FIELDS
    ]
    lines += [
        (rng.choice(("2020-06-08-3", "2020-06-11-0")), line) for line in MALFORMED_LINES
    ]
    return [
        {"line_id": 3 * index, "file_name": f"{hour}.json.gz", "raw_line": raw_line}
        for index, (hour, raw_line) in enumerate(_inject_duplicates(rng, lines))
    ]


def _generate_downloads(rng: Random) -> list[dict]:
    def generate_download(file_name: str, sizes: tuple[int, ...]) -> dict:
        fetched_at = to_utc(rng.choice(DAYS[-2:]))
        return {
            "file_name": file_name,
            "fetched_at": fetched_at,
            "size_bytes": rng.choice(sizes),
        }

    complete_day = [
        generate_download(f"2019-05-05-{hour}.json.gz", (9,)) for hour in range(24)
    ]
    file_names = [
        f"2019-05-06-{hour}.json.gz" for hour in (*range(12), "07", "24", "3.tmp")
    ]
    return complete_day + [
        generate_download(rng.choice(file_names), (0, -1, 5, 8)) for _ in range(40)
    ]


def _generate_bucket_objects(rng: Random) -> list[dict]:
    return [
        {
            "object_name": f"CreateEvent_201905{day:02d}.json.gz",
            "uploaded_at": to_utc("2020-05-15")
            + timedelta(microseconds=rng.choice((-1, 0, 1, 1))),
            "size_bytes": rng.choice((0, 7, 7)),
        }
        for day in range(6, 20)
    ]
