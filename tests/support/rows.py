"""Builders for test rows and DataFrames. Unspecified columns default to null."""

import json
from datetime import datetime, timedelta

from matchyard.runtime import create_local_df
from matchyard.schemas import MATCHES, RESPONSES_SCHEMA

START = datetime(2025, 1, 1)


def day(days=0, **timedelta_kwargs):
    return START + timedelta(days=days, **timedelta_kwargs)


def make_df(spark, schema, records):
    """Create a DataFrame from dicts. `schema` is a StructType or a raw table definition."""
    schema = getattr(schema, "schema", schema)
    assert all(record.keys() <= set(schema.names) for record in records)
    return create_local_df(
        spark, [[r.get(name) for name in schema.names] for r in records], schema
    )


def played(first_team_id, second_team_id, winner=None, **overrides):
    """Build a record for a finished match."""
    opponents = {"opponent_1_id": first_team_id, "opponent_2_id": second_team_id}
    return {"match_status": "finished", **opponents, "winner_id": winner, **overrides}


def matches(spark, records):
    """Create a matches DataFrame. `match_id` defaults to the record's 1-based position."""
    return make_df(
        spark, MATCHES, [{"match_id": n, **r} for n, r in enumerate(records, start=1)]
    )


def make_response(response_id, entity, body, status=200):
    """Build an API response record, serializing `body` as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "entity": entity,
        "page": 1,
        "per_page": 50,
        "fetched_at": day(300, minutes=response_id),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def responses(spark, *records):
    return make_df(spark, RESPONSES_SCHEMA, records)
