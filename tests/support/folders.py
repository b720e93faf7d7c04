"""Synthetic test data folders: one fuzzed with nulls, ties and duplicates, and an empty one."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchyard.schemas import (
    EVENTS_SCHEMA,
    INPUT_SCHEMAS,
    RAW_TABLES,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
)
from matchyard.sources.tables import table_path
from tests.support.rows import make_response

# Timestamps at, just before and just after the cutoffs and gap thresholds used by the queries.
TIMES = [
    datetime(*day) + timedelta(minutes=minutes, microseconds=micros)
    for day in ((2024, 12, 31), (2025, 1, 1), (2025, 6, 1), (2025, 6, 30), (2025, 7, 1))
    for minutes, micros in ((0, -1), (0, 0), (30, 0), (60, 1))
]
TEXTS = [
    "",
    " ",
    "Ant",
    "ant",
    " ANT\t",
    "Bee  Two",
    "bee\ntwo",
    "Émile",
    "Ａ",
    "\U0001f41d",
]
STATUSES = [
    *["finished"] * 8,
    "not_started",
    "not_started",
    "canceled",
    "Finished",
    "finished ",
]
ID_RANGES = {"match_id": 400, "tournament_id": 24, "league_id": 6, "number_of_games": 4}
ROW_COUNTS = {
    "raw_leagues": 8,
    "raw_tournaments": 45,
    "raw_teams": 40,
    "raw_matches": 900,
}


def write_data_folder(folder, tables):
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(str(folder), name))
    return str(folder)


def generate_fuzz_tables(seed=7):
    rng = random.Random(seed)
    tables = {
        name: generate_fuzz_history(rng, table.schema, ROW_COUNTS.get(name, 400))
        for name, table in RAW_TABLES.items()
    }
    return {
        **tables,
        "events": generate_fuzz_history(rng, EVENTS_SCHEMA, 60),
        "api_responses": [
            _generate_fuzz_response(rng, response_id) for response_id in range(120)
        ],
        "flat_team_batches": [_generate_fuzz_flat_team(rng) for _ in range(60)],
    }


def generate_fuzz_history(rng, schema, row_count):
    """Generate rows with a skewed key (about a third have id 0) and many exact or near duplicates."""
    rows = []
    while len(rows) < row_count:
        row = {field.name: _generate_fuzz_value(rng, field) for field in schema}
        if rng.random() < 1 / 3:
            row[schema.names[0]] = 0
        if rows and rng.random() < 0.5:
            changed_cols = rng.sample(schema.names, rng.randrange(3))
            changed_cols += rng.choice([[], schema.names[-1:]])
            row = {**rng.choice(rows), **{name: row[name] for name in changed_cols}}
        rows.append(row)
    return rows


def _generate_fuzz_value(rng, field):
    if rng.random() < 0.1:
        return None
    if field.dataType == LONG:
        return rng.randrange(-1, ID_RANGES.get(field.name, 9))
    if field.dataType == STRING:
        return rng.choice(STATUSES if field.name == "match_status" else TEXTS)
    return rng.choice(TIMES if field.dataType == TIMESTAMP_NTZ else [0.5, -2.0])


def _generate_fuzz_response(rng, response_id):
    def random_nested_object():
        return rng.choice(
            [None, {}, *[{"id": rng.randrange(30), "name": rng.choice(TEXTS)}] * 6]
        )

    def random_record():
        all_fields = {
            "id": rng.choice([int, str])(rng.randrange(30)),
            "name": rng.choice([*TEXTS, None, "[AB] c", 12]),
            "status": rng.choice(STATUSES),
            "modified_at": rng.choice(TIMES).isoformat() + rng.choice(["Z", "+00:00"]),
            "league": random_nested_object(),
            "videogame": rng.choice([random_nested_object(), {"name": None}]),
            "tournament": random_nested_object(),
            "winner": random_nested_object(),
            "teams": [random_nested_object() or {} for _ in range(rng.randrange(4))],
            "opponents": [
                {"opponent": random_nested_object()} for _ in range(rng.randrange(4))
            ],
            "extra": rng.choice([True, 1.5, "1", [], {"id": 1}]),
        }
        return {key: value for key, value in all_fields.items() if rng.random() < 0.9}

    valid_records = [random_record() for _ in range(rng.randrange(5))]
    invalid_records = [
        None,
        3,
        {"id": "n/a"},
        {"league": "x"},
        {"teams": [None]},
        {"modified_at": "soon"},
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        '{"error": 1}',
        "[{",
        *([*valid_records, record] for record in invalid_records),
    ]
    entity = rng.choice(["leagues", "teams", *["tournaments", "matches"] * 2, "Teams"])
    body = rng.choice(invalid_bodies) if rng.random() < 0.3 else valid_records
    return make_response(response_id, entity, body, rng.choice([*[200] * 8, 399, 400]))


def _generate_fuzz_flat_team(rng):
    timestamp = rng.choice(TIMES).isoformat() + "+00:00"
    return {
        "batch_id": rng.randrange(25),
        "team_id": rng.choice([*["7", "12"] * 12, None, "", "n/a", "9" * 20]),
        "team_name": rng.choice(TEXTS),
        "modified_at": rng.choice(
            [*[timestamp] * 20, None, "soon", "2025-02-30T00:00:00Z"]
        ),
        "ingested_at": timestamp,
        "source_note": "by hand",
    }
