"""Small synthetic input tables with a high proportion of edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_IDS = [
    "",
    " ",
    " a",
    "a ",
    "A",
    "2",
    "10",
    "002",
    "Aa",
    "BB",
    "a,b",
    'a"b',
    '"q"',
    "back\\slash",
    "#hash",
    "null",
    "two\nlines",
    "cr\r\nlf",
    "é",
    "é",
    "\U0001f600",
    "～",
    "x" * 700,
]
USERS = EDGE_CASE_IDS + [f"user{number}" for number in range(45)]
ITEMS = ["popular"] + [f"item{number}" for number in range(12)] + EDGE_CASE_IDS

# Deliberately malformed uploads.
CSV_TEXTS = [
    None,
    "",
    "user,item,stars",
    "user,item,stars\nu1,i1,5\nu1,i1,4\n007,i2,+3\n",
    "user,item,stars\nu1,i1,5\nu1,i1,4\n007,i2,+3\n",
    '﻿U,I,S\r\n"u,2",i1,"4",note\r\n\r\n   \r\n u3 ,i1,10\r\nu4,i1,-1',
    '\n  \nheader\n,i1,3\nu5,,3\nu5,i1\nu5\nu5,i1,four\nu5,i1, 4\nu5,i1,3.5\n"",i1,2\nu5,i1,1234567890\n\t\n',
    'a,b,c\nu6,i1,2,"long, long comment"\nuser,item,stars\nu6,\U0001f600,"4,5"\nu6,i2,٤\nu1,i1,05\n',
]

_START = datetime(2025, 1, 1, tzinfo=UTC)
_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_COLUMN_TYPES = {
    "rating": pa.int32(),
    "prediction": pa.float64(),
    "features": pa.list_(pa.float32()),
    **dict.fromkeys(
        ["user_id", "item_id", "kind", "model_name", "csv_text"], pa.string()
    ),
    **dict.fromkeys(
        ["line_no", "event_id", "request_id", "log_id", "file_id"], pa.int64()
    ),
    **dict.fromkeys(
        ["rated_at", "event_time", "received_at", "requested_at", "uploaded_at"],
        _TIMESTAMP_TYPE,
    ),
}


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Generate all input tables and write them to a folder as Parquet files."""
    rng = random.Random(seed)
    test_ratings = _make_rating_lines(rng, 260, ["newcomer", "stranger"])
    tables = {
        "train_ratings": _make_rating_lines(rng, 520, []),
        "test_ratings": test_ratings,
        "rating_files": [
            {
                "file_id": i - 2,
                "uploaded_at": _START + timedelta(hours=i),
                "csv_text": text,
            }
            for i, text in enumerate(CSV_TEXTS)
        ],
        "rating_feed": _with_duplicates(
            rng, [_make_event(rng, event_id) for event_id in range(400)]
        ),
        "score_requests": _with_duplicates(
            rng,
            [
                {
                    "request_id": i,
                    **_random_pair(rng, ["visitor"]),
                    "requested_at": _random_timestamp(rng),
                }
                for i in range(200)
            ],
        ),
        "prediction_log": _make_prediction_log(rng, test_ratings),
        "user_factors": _make_factors(rng, "user_id", USERS[:50] + ["unrated"]),
        "item_factors": _make_factors(rng, "item_id", ITEMS[:30] + ["unrated"]),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pa.schema([(column, _COLUMN_TYPES[column]) for column in rows[0]])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.03 else value


def _random_pair(rng: random.Random, cold_start_ids: list[str]) -> dict:
    def sample_skewed_id(ids: list[str]) -> str | None:
        if cold_start_ids and rng.random() < 0.15:
            return rng.choice(cold_start_ids)
        return _maybe_null(rng, ids[int(len(ids) * rng.random() ** 2.5)])

    return {"user_id": sample_skewed_id(USERS), "item_id": sample_skewed_id(ITEMS)}


def _random_rating(rng: random.Random) -> int | None:
    return _maybe_null(rng, rng.choice([1, 2, 3, 3, 4, 4, 5, 5, 5, 0, 0, -1, 6, 10]))


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick from a few timestamps around a year boundary to produce ties, midnights and gaps of exactly one day."""
    return _START + timedelta(hours=12 * rng.randrange(-4, 8))


def _make_rating_lines(
    rng: random.Random, count: int, cold_start_ids: list[str]
) -> list[dict]:
    rows = [
        {**_random_pair(rng, cold_start_ids), "rating": _random_rating(rng)}
        for _ in range(count)
    ]
    # Add an isolated user with a mean training rating of 0, which makes every neighbour weight 0.
    isolated_ratings = (
        [("hermit", "popular", 3)]
        if cold_start_ids
        else [("hermit", "cave", 1), ("hermit", "hut", -1)]
    )
    rows += [
        dict(zip(("user_id", "item_id", "rating"), row)) for row in isolated_ratings
    ]
    return [
        {
            "line_no": 3 * i - 20,
            **row,
            "rated_at": _maybe_null(rng, _random_timestamp(rng)),
        }
        for i, row in enumerate(rows)
    ]


def _make_event(rng: random.Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        **_random_pair(rng, ["joiner", "opening"]),
        "kind": rng.choice(["rate"] * 12 + ["delete"] * 3 + ["flag", "RATE", None]),
        "rating": _random_rating(rng),
        "event_time": _maybe_null(rng, _random_timestamp(rng)),
        "received_at": _START + timedelta(minutes=event_id),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _make_prediction_log(rng: random.Random, test_ratings: list[dict]) -> list[dict]:
    edge_cases = [None, math.nan, math.inf, -math.inf, -4.0, -0.0, 0.0, 1.0, 5.0, 7.5]
    entries = [("silent", test_ratings[0], math.nan)]
    for model in ("007", "a/b=c", ""):
        for row in rng.choices(test_ratings, k=330):
            entries.append(
                (
                    model,
                    row,
                    rng.choice(edge_cases) if rng.random() < 0.3 else rng.uniform(0, 6),
                )
            )
    return [
        {
            "log_id": i,
            "model_name": model,
            "user_id": row["user_id"],
            "item_id": row["item_id"],
            "prediction": value,
        }
        for i, (model, row, value) in enumerate(entries)
    ]


def _make_factors(rng: random.Random, id_column: str, ids: list[str]) -> list[dict]:
    ones = [1.0] * 10
    edge_cases = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 11,
        [math.nan] * 10,
        [math.inf] + ones[1:],
        [None] + ones[1:],
    ]
    edge_cases += [[0.0] * 10, ones, ones, ones, [2.0] * 10]
    vectors = [
        [rng.gauss(0.4, 0.6) for _ in range(10)] for _ in ids[len(edge_cases) :]
    ] + edge_cases
    return [
        {id_column: entity_id, "features": vector}
        for entity_id, vector in zip(ids, vectors)
    ]
