"""The five feeds, each mapping an API entity to a raw table and its records to rows.

Each response is parsed and validated as a single row, so it can be accepted or rejected as a
whole without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchyard.functions.times import add_microseconds
from matchyard.operators.conform import conform_to_schema
from matchyard.operators.reshape import fan_out
from matchyard.schemas import (
    LEAGUES,
    MATCHES,
    ROSTERS,
    TEAMS,
    STRING,
    TIMESTAMP_NTZ,
    TOURNAMENTS,
    LONG,
    RawTable,
    fields,
)
from matchyard.sources.records import OK
from matchyard.sources.responses import ENTITIES, validate_responses

LOADED = "loaded"
EMPTY = "empty"
REJECTED = "rejected"


@dataclass(frozen=True)
class Feed:
    """Mapping from one entity's responses to one raw table.

    `record` is the read schema; all other fields are ignored. `renamed` maps columns to SQL
    expressions over its fields. Remaining columns use the field of the same name, or null.
    `leading_entries` limits an array to its first N elements. If `row_per` is set, that array is
    exploded into one row per element, exposed as `entry`; otherwise each record yields one row.
    """

    entity: str
    table: RawTable
    record: StructType
    renamed: Mapping[str, str]
    leading_entries: Mapping[str, int] = field(default_factory=dict)
    row_per: str | None = None


_ID_NAME_SCHEMA = fields(id=LONG, name=STRING)

# Field names match the API payload.
_FEEDS = (
    Feed(
        "leagues",
        LEAGUES,
        fields(
            id=LONG, name=STRING, slug=STRING, url=STRING, modified_at=TIMESTAMP_NTZ
        ),
        {
            "league_id": "id",
            "league_name": "name",
            "league_slug": "slug",
            "league_url": "url",
        },
    ),
    Feed(
        "tournaments",
        TOURNAMENTS,
        fields(
            id=LONG,
            name=STRING,
            slug=STRING,
            status=STRING,
            begin_at=TIMESTAMP_NTZ,
            end_at=TIMESTAMP_NTZ,
            league=_ID_NAME_SCHEMA,
            videogame=fields(name=STRING),
            modified_at=TIMESTAMP_NTZ,
        ),
        {
            "tournament_id": "id",
            "tournament_name": "name",
            "tournament_slug": "slug",
            "tournament_status": "status",
            "league_id": "league.id",
            "league_name": "league.name",
            "videogame_name": "videogame.name",
        },
    ),
    Feed(
        "teams",
        TEAMS,
        fields(
            id=LONG,
            name=STRING,
            acronym=STRING,
            slug=STRING,
            location=STRING,
            modified_at=TIMESTAMP_NTZ,
        ),
        {
            "team_id": "id",
            "team_name": "name",
            "team_acronym": "acronym",
            "team_slug": "slug",
            "team_location": "location",
        },
    ),
    Feed(
        "matches",
        MATCHES,
        fields(
            id=LONG,
            name=STRING,
            status=STRING,
            scheduled_at=TIMESTAMP_NTZ,
            begin_at=TIMESTAMP_NTZ,
            end_at=TIMESTAMP_NTZ,
            tournament=_ID_NAME_SCHEMA,
            league=_ID_NAME_SCHEMA,
            videogame=fields(name=STRING),
            number_of_games=LONG,
            winner=fields(id=LONG),
            winner_type=STRING,
            opponents=ArrayType(fields(opponent=_ID_NAME_SCHEMA)),
            modified_at=TIMESTAMP_NTZ,
        ),
        {
            "match_id": "id",
            "match_name": "name",
            "match_status": "status",
            "tournament_id": "tournament.id",
            "tournament_name": "tournament.name",
            "league_id": "league.id",
            "league_name": "league.name",
            "videogame_name": "videogame.name",
            "winner_id": "winner.id",
            "opponent_1_id": "get(opponents, 0).opponent.id",
            "opponent_1_name": "get(opponents, 0).opponent.name",
            "opponent_2_id": "get(opponents, 1).opponent.id",
            "opponent_2_name": "get(opponents, 1).opponent.name",
        },
        leading_entries={"opponents": 2},
    ),
    Feed(
        "tournaments",
        ROSTERS,
        fields(
            id=LONG,
            name=STRING,
            modified_at=TIMESTAMP_NTZ,
            teams=ArrayType(_ID_NAME_SCHEMA, containsNull=False),
        ),
        {
            "tournament_id": "id",
            "tournament_name": "name",
            "team_id": "entry.id",
            "team_name": "entry.name",
        },
        row_per="teams",
    ),
)

FEEDS = {feed.table.name: feed for feed in _FEEDS}


def get_feed(table_name: str) -> Feed:
    if table_name not in FEEDS:
        raise ValueError(
            f"no feed fills {table_name!r}; choose from {', '.join(FEEDS)}"
        )
    return FEEDS[table_name]


def filter_feed_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    return responses_df.filter(F.col("entity") == feed.entity)


def filter_unsupported_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses whose entity has no target table."""
    return responses_df.filter(~F.col("entity").isin(*ENTITIES))


def decode(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per feed response: parsed `records`, or `body` and a rejection `reason`."""
    validated_df = validate_responses(
        filter_feed_responses(responses_df, feed), feed.record, feed.leading_entries
    )
    reason = F.when(F.col("verdict") == OK, F.col("fault")).otherwise(F.col("verdict"))
    return validated_df.withColumn("reason", reason).selectExpr(
        "response_id",
        "fetched_at",
        "reason",
        "IF(reason IS NULL, records, NULL) AS records",
        "IF(reason IS NULL, NULL, body) AS body",
    )


def _output_row_count(feed: Feed) -> Column:
    if feed.row_per is None:
        return F.array_size("records")
    return F.aggregate(
        "records",
        F.lit(0),
        lambda acc, record: acc
        + F.coalesce(F.array_size(record[feed.row_per]), F.lit(0)),
    )


def compute_outcomes(decoded_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each response's `outcome` and `rows_loaded`, plus `reason` and `body` if rejected."""
    counts_df = decoded_df.withColumn(
        "rows_loaded", F.coalesce(_output_row_count(feed), F.lit(0)).cast("bigint")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), REJECTED)
        .when(F.col("rows_loaded") == 0, EMPTY)
        .otherwise(LOADED)
    )
    return counts_df.select(
        "response_id", outcome.alias("outcome"), "rows_loaded", "reason", "body"
    )


def flatten(decoded_df: DataFrame, feed: Feed) -> DataFrame:
    """Flatten accepted responses into raw table rows.

    Each record's `ingested_at` is one microsecond after the previous record's, so staging keeps
    the later one when a response contains two versions of the same record.
    """
    ingested_at = add_microseconds(F.col("fetched_at"), F.col("position")).alias(
        "ingested_at"
    )
    records_df = fan_out(decoded_df, ["fetched_at"], "records", "record").select(
        "record.*", ingested_at
    )
    if feed.row_per:
        records_df = records_df.withColumn("entry", F.explode(feed.row_per))
    columns = {name: F.expr(source_expr) for name, source_expr in feed.renamed.items()}
    return conform_to_schema(records_df.withColumns(columns), feed.table.schema)


def extract_raw_rows(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that loading `responses_df` would append, without writing them."""
    return flatten(decode(responses_df, feed), feed)
