"""Small synthetic input tables with many ties, nulls, duplicates and boundary values.

Values are sampled from short lists to force collisions. The malformed bodies are intentional.
"""

import json
import random
from datetime import timedelta

from snapmart.operators.skew import HOT_KEY_ROWS
from tests.support import (
    parse_timestamp,
    make_batch_rows,
    item,
    language,
    make_language_response,
    make_repo_row,
    make_search_response,
)

REPO_IDS = [*range(1, 58), 2**31 + 7, 2**40, 2**62 + 1]
# The last two values in each list sort differently by code point than by UTF-16 code unit.
LANGUAGES = ["Go", "go", "Go ", "C, Classic", 'Q"s', "", "Élan", "ｚ", "𝔸"]
TAGS = ["data-engineering", "etl", "ETL", " etl", "lake", "sql", "a'b", "", "ｚ", "𝔸"]
TOPICS = ["data-engineering", "data-engineering", "etl", "Etl", "ｚ", "𝔸"]
STARS = [0, 0, 1, 8, 99, 100, 200, 500, 501, 999, 1000, 1100, 1210, 9999, 10_000, 2**33]
SHARES = [0.0, 0.01, 1.0, 1.01, 33.33, 49.5, 49.49, 50.0, 50.5, 100.0]
SIZES = [None, 0, 1, 7, 200, 3_000_000_000]
RUN_TIMESTAMPS = [
    parse_timestamp(stamp)
    for stamp in (
        "2025-02-08 08:00",
        "2025-02-09 08:00",
        "2025-02-09 23:59:59.999999",
        "2025-02-10 00:00",
        "2025-02-13 00:00",
        "2025-02-16 00:00:00.000001",
        "2025-03-02 08:00",
        "2025-03-03 08:00",
        "2025-03-03 08:30",
        "2025-03-09 01:45",
        "2025-03-09 02:30",
        "2025-03-09 03:10",
        "2025-03-15 08:00",
        "2025-03-16 08:00",
        "2025-03-17 23:30",
    )
]
FETCH_DELAYS = [
    timedelta(minutes=minutes) for minutes in (0, 5, 5, 60, 60.001, -1, 3000)
]
CREATED_TIMESTAMPS = [
    None,
    parse_timestamp("2017-01-01"),
    parse_timestamp("2025-03-08"),
    parse_timestamp("2025-03-15 23:59"),
    *RUN_TIMESTAMPS[-2:],
]
LANDED_RUNS = [
    "2025-03-09 02:30",
    "2025-03-16 14:00",
    "2025-03-17 08:00",
    "2025-03-17 09:00",
    "2025-03-18 08:00",
    "2025-03-18 23:59:59",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '{"items": [',
    "{} {}",
    "{}x",
    "<html>",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    searches = _generate_search_responses(rng)
    return {
        "raw_repos": _add_duplicates(rng, _generate_repo_history(rng)),
        "raw_repo_languages": _add_duplicates(rng, _generate_language_history(rng)),
        "incoming_repos": _generate_incoming_batches(
            rng, _generate_repo_row, [3, 5, 20, 100]
        ),
        "incoming_languages": _generate_incoming_batches(
            rng, _generate_language_row, [3, 4, 20, 100]
        ),
        "search_responses": _add_duplicates(rng, searches),
        "language_responses": _add_duplicates(rng, _generate_language_responses(rng)),
        "repo_catalog": _add_duplicates(
            rng, [_generate_api_record(rng, repo_id) for repo_id in range(1, 400)]
        ),
        "tracked_topics": [
            {"topic_pos": position * 3, "topic": topic}
            for position, topic in enumerate(
                [" sql ", "etl", "lake\t", "sql", "", "none", "𝔸"]
            )
        ],
    }


def generate_skewed_history(seed):
    """Generate a history with two hot keys: a duplicated repo and one snapshotted every 20 seconds."""
    rng = random.Random(seed)
    timestamps = [
        RUN_TIMESTAMPS[2] + timedelta(seconds=20 * i)
        for i in range(-HOT_KEY_ROWS, HOT_KEY_ROWS)
    ]
    repos = _generate_repo_history(rng)
    languages = _generate_language_history(rng)
    repos += repos[:1] * len(timestamps) + [
        _generate_repo_row(rng, 99, stamp) for stamp in timestamps
    ]
    languages += languages[:1] * len(timestamps)
    languages += [_generate_language_row(rng, 99, stamp) for stamp in timestamps[::500]]
    return {"raw_repos": repos, "raw_repo_languages": languages}


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_repo_row(rng, repo_id, stamp):
    chained_tags = [f"link{repo_id % 6}", f"link{repo_id % 6 + 1}"]
    tags = (
        rng.choices([*TAGS, "link0"], k=rng.randrange(7))
        if repo_id > 30
        else chained_tags
    )
    return make_repo_row(
        repo_id,
        stamp,
        full_name=f"owner/repo{repo_id + (rng.random() < 0.1)}",
        owner_login=rng.choice(
            [None, "", "big", "big", "big", "Big", f"solo{repo_id}"]
        ),
        description=rng.choice(
            [None, "", "line one\nline two", "数据 工具", "long " * 900]
        ),
        primary_language=rng.choice([None, "Go", "Go", "Go", "go"]),
        stars=rng.choice(STARS),
        forks=rng.choice([None, 0, 1, 1, 1, 25]),
        is_archived=rng.choice([False] * 8 + [True, None]),
        created_at=rng.choice(CREATED_TIMESTAMPS),
        pushed_at=rng.choice(CREATED_TIMESTAMPS),
        topics=rng.choice([",".join(tags)] * 18 + [f"lone{repo_id}", None]),
        source_topic=rng.choice(TOPICS),
    )


def _generate_language_row(rng, repo_id, stamp):
    values = {"bytes": rng.choice(SIZES), "pct": rng.choice(SHARES)}
    if rng.random() < 0.1:
        return language(
            repo_id, "Unsized", stamp, bytes=None, pct=values["pct"], full_name=None
        )
    return language(repo_id, rng.choice(LANGUAGES), stamp, **values)


def _generate_repo_history(rng):
    rows = []
    for repo_id in REPO_IDS[3:]:
        for stamp in sorted(
            rng.sample(RUN_TIMESTAMPS, rng.randrange(1, len(RUN_TIMESTAMPS)))
        ):
            is_unchanged = (
                rows and rows[-1]["repo_id"] == repo_id and rng.random() < 0.3
            )
            new_row = _generate_repo_row(rng, repo_id, stamp)
            rows.append(rows[-1] | {"snapshot_at": stamp} if is_unchanged else new_row)
    return rows


def _generate_language_history(rng):
    rows_by_key = {}
    for repo_id in REPO_IDS[1:]:
        for run_at in rng.sample(RUN_TIMESTAMPS, rng.randrange(8)):
            stamp = run_at + rng.choice(FETCH_DELAYS)
            for _ in range(rng.randrange(1, 6)):
                row = _generate_language_row(rng, repo_id, stamp)
                rows_by_key[repo_id, row["language"], stamp] = row
    return list(rows_by_key.values())


def _generate_incoming_batches(rng, make_row, batch_ids):
    def generate_unvalidated_row(timestamps):
        row = make_row(rng, rng.choice(REPO_IDS), rng.choice(timestamps))
        null_column = rng.choice([name for name in row if name != "source_topic"])
        return row | {null_column: None} if rng.random() < 0.4 else row

    candidate_timestamps = [
        RUN_TIMESTAMPS[1],
        *RUN_TIMESTAMPS[-2:],
        parse_timestamp("2025-03-17 06:00"),
        parse_timestamp("2025-03-19 00:00"),
    ]
    rows_by_batch = {}
    for batch_id in rng.sample(batch_ids, len(batch_ids)):
        timestamps = rng.sample(candidate_timestamps, 2)
        rows_by_batch[batch_id] = [
            generate_unvalidated_row(timestamps) for _ in range(60)
        ]
    return make_batch_rows(rows_by_batch | {7: [make_row(rng, 9, None)]})


def _generate_api_record(rng, repo_id):
    return item(
        repo_id,
        stargazers_count=rng.choice([None, *STARS]),
        owner=rng.choice([None, {"login": "big", "type": "User"}]),
        topics=rng.choice(
            [None, rng.choices([None, *TAGS], k=6), rng.choices(TAGS, k=6)]
        ),
        license=rng.choice([None, {"spdx_id": None}, {"spdx_id": "OPN-1.0"}]),
    )


def _generate_search_item(rng, may_be_incomplete):
    repo_id = rng.choice(REPO_IDS)
    search_item = _generate_api_record(rng, repo_id) | {
        "full_name": f"owner/repo{repo_id - repo_id % 2}",
        "owner": {"login": "big", "type": "User", "extra": [1]},
        "stargazers_count": rng.choice(STARS),
        "description": rng.choice([None, 'a "quoted"\\ text\n', "🚀"]),
        "archived": rng.random() < 0.1,
        "created_at": rng.choice(["2025-03-18T01:00:00+02:00", "2025-03-18T00:00:00Z"]),
        "pushed_at": rng.choice(["2025-03-09T02:30:00Z", "2024-12-31T23:30:00-05:30"]),
    }
    if may_be_incomplete and rng.random() < 0.5:
        search_item.pop(rng.choice(list(search_item)))
        search_item[rng.choice(list(search_item))] = None
        timestamps = ["2025-02-30T00:00:00Z", "2025-03-01", "2025-03-01T00:00:00Z"]
        search_item["pushed_at"] = rng.choice(timestamps)
    return search_item


def _generate_attempt(rng, run_at):
    return {
        "attempt": rng.randrange(1, 4),
        "retry_after": rng.choice([None, 0, 30]),
        "fetched_at": parse_timestamp(run_at)
        + timedelta(minutes=rng.choice([0, 9.999, 10, 70])),
    }


def _generate_failure(rng):
    status = rng.choice([None, 200, 200, 200, 403, 404, 429, 502])
    return {
        "status": status,
        "body": rng.choice(MALFORMED_BODIES) if status == 200 else "{}",
    }


def _generate_search_responses(rng):
    response_ids = iter(rng.sample(range(1000), 1000))
    unanswered_run, incomplete_run = rng.sample(LANDED_RUNS, 2)
    rows = []
    for run_at in LANDED_RUNS:
        for request_id in range(6):
            position = rng.randrange(len(TOPICS))
            request = {
                "request_id": request_id,
                "topic": TOPICS[position],
                "topic_pos": position,
            }
            rows.append(
                make_search_response(
                    next(response_ids),
                    [],
                    run_at,
                    **request,
                    **_generate_attempt(rng, run_at),
                    **_generate_failure(rng),
                )
            )
            for _ in range(
                0
                if (run_at, request_id) == (unanswered_run, 0)
                else rng.choice([1, 1, 2])
            ):
                items = [
                    _generate_search_item(rng, run_at == incomplete_run)
                    for _ in range(rng.randrange(9))
                ]
                rows.append(
                    make_search_response(
                        next(response_ids),
                        items,
                        run_at,
                        **request,
                        **_generate_attempt(rng, run_at),
                    )
                )
        rows.append(
            make_search_response(
                next(response_ids),
                [],
                run_at,
                body=rng.choice([" {} ", '{"items": null}']),
            )
        )
    return rows


def _generate_language_responses(rng):
    failed_run = rng.choice(LANDED_RUNS)
    invalid_payloads = [
        {"message": "later"},
        {"Go": 1.5},
        {"Go": None},
        {"Go": "12"},
        {"Go": 1, "C": [2]},
    ]
    rows = []
    for response_id in range(500):
        run_at = rng.choice(LANDED_RUNS)
        sizes = {
            name: rng.choice(SIZES[1:])
            for name in rng.sample(LANGUAGES, rng.randrange(4))
        }
        row = make_language_response(
            response_id,
            rng.choice(REPO_IDS),
            sizes,
            run_at,
            **_generate_attempt(rng, run_at),
        )
        if run_at == failed_run or rng.random() < 0.3:
            row |= _generate_failure(rng)
        elif rng.random() < 0.15:
            row["body"] = json.dumps(rng.choice(invalid_payloads))
        elif rng.random() < 0.1:
            row["full_name"] = row["full_name"].upper()
        rows.append(row)
    return rows
