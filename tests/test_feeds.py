"""Tests for response validation and record flattening. The malformed bodies are synthetic."""

import json
import os
import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from matchyard.schemas import RAW_TABLES
from matchyard.sources import feeds, inspection, landing
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import day, make_response, responses

TIMESTAMP_ISO = "2025-03-04T05:06:07Z"
PARSED_TIMESTAMP = datetime(2025, 3, 4, 5, 6, 7)


def make_responses_df(spark, entity, bodies):
    return responses(
        spark, *(make_response(n, entity, body) for n, body in enumerate(bodies))
    )


def flatten_records(spark, table, *records):
    feed = feeds.get_feed(table)
    raw_df = feeds.extract_raw_rows(
        make_responses_df(spark, feed.entity, [records]), feed
    )
    assert raw_df.schema.toNullable() == RAW_TABLES[table].schema
    return raw_df.orderBy("ingested_at").collect()


def get_rejection_reasons(spark, table, bodies):
    feed = feeds.get_feed(table)
    decoded_df = feeds.decode(make_responses_df(spark, feed.entity, bodies), feed)
    return [
        row.reason
        for row in sorted(decoded_df.select("response_id", "reason").collect())
    ]


def test_league_and_team_fields_are_renamed_and_missing_fields_are_null(spark):
    record = {
        "id": 4,
        "name": " É\t",
        "slug": "",
        "url": "u",
        "acronym": "A",
        "location": "de",
    }
    records = [{**record, "modified_at": TIMESTAMP_ISO}, {}]
    assert [row[:-1] for row in flatten_records(spark, "raw_leagues", *records)] == [
        (4, " É\t", "", "u", PARSED_TIMESTAMP),
        (None,) * 5,
    ]
    assert [row[:-1] for row in flatten_records(spark, "raw_teams", *records)] == [
        (4, " É\t", "A", "", "de", PARSED_TIMESTAMP),
        (None,) * 6,
    ]


def test_nested_objects_may_be_null_empty_or_missing(spark):
    nested = {"league": {"id": "9", "name": "North"}, "videogame": {"name": "Chase"}}
    rows = flatten_records(
        spark, "raw_tournaments", nested, {"league": None, "videogame": {}}, {}
    )
    assert [row[6:9] for row in rows] == [
        (9, "North", "Chase"),
        (None,) * 3,
        (None,) * 3,
    ]


def test_opponent_positions_are_preserved_and_third_opponent_is_ignored(spark):
    first, second = ({"opponent": {"id": n, "name": f"T{n}"}} for n in (1, 2))
    opponent_lists = [
        [first, second],
        [first],
        [],
        None,
        [None, second],
        [{"opponent": None}, second],
        [first, second, "?"],
    ]
    rows = flatten_records(
        spark, "raw_matches", *({"opponents": entries} for entries in opponent_lists)
    )
    assert [(row.opponent_1_id, row.opponent_2_name) for row in rows] == [
        (1, "T2"),
        (1, None),
        (None, None),
        (None, None),
        (None, "T2"),
        (None, "T2"),
        (1, "T2"),
    ]


def test_winner_uses_nested_id_and_top_level_type(spark):
    record = {
        "winner": {"id": 7, "type": "inner"},
        "winner_id": 8,
        "winner_type": "Team",
    }
    (row,) = flatten_records(spark, "raw_matches", record)
    assert (row.winner_id, row.winner_type) == (7, "Team")


def test_roster_explodes_to_one_row_per_entry_with_tournament_timestamp(spark):
    teams = [{"id": 5, "name": "Ants"}, {"id": 5, "name": "Ants"}, {}]
    records = [
        {"id": 1, "teams": []},
        {"id": 2},
        {"id": 3, "name": "Cup", "teams": teams},
    ]
    ingested_at = make_response(0, "tournaments", None)["fetched_at"] + timedelta(
        microseconds=2
    )
    assert_rows_equal(
        flatten_records(spark, "raw_tournament_rosters", *records),
        [
            (3, "Cup", t.get("id"), t.get("name"), None, None, None, None, ingested_at)
            for t in teams
        ],
    )


def test_scalars_are_cast_to_string_and_json_like_strings_are_preserved(spark):
    names = [12, True, "[AB] Ants", '{"a": 1}']
    rows = flatten_records(spark, "raw_teams", *({"name": name} for name in names))
    assert [row.team_name for row in rows] == ["12", "true", "[AB] Ants", '{"a": 1}']


def test_timestamps_preserve_wall_clock_time_and_microseconds(spark):
    timestamps = [
        TIMESTAMP_ISO,
        "2025-03-04T05:06:07+02:00",
        "2025-03-04T05:06:07.000250+00:00",
    ]
    rows = flatten_records(
        spark, "raw_teams", *({"modified_at": text} for text in timestamps)
    )
    assert [row.modified_at for row in rows] == [
        PARSED_TIMESTAMP,
        PARSED_TIMESTAMP,
        PARSED_TIMESTAMP.replace(microsecond=250),
    ]


def test_get_feed_raises_for_unknown_table():
    with pytest.raises(ValueError, match="raw_referees"):
        feeds.get_feed("raw_referees")


def test_body_must_be_a_single_valid_json_array_of_objects(spark):
    expected = {
        "[]": None,
        ' \n[ {"id" : 1}\r\n]\t': None,
        '[{"id": "x", "id": 1}]': None,
        '[{"name": "[", "id": "x", "id": 1}]': None,
        None: "invalid_json",
        " ": "invalid_json",
        "<html>": "invalid_json",
        '[{"id": 1}': "invalid_json",
        '[{"id": 1}]]': "invalid_json",
        '[{"id": 1}] and more': "invalid_json",
        '[{"id": 1}],[{"id": 2}]': "invalid_json",
        '[]], "next": [[]': "invalid_json",
        '[{"id": 1},]': "invalid_json",
        "[{'id': 1}]": "invalid_json",
        '[{"unused": NaN}]': "invalid_json",
        '[{"unused": "\\q"}]': "invalid_json",
        '{"id": 1}': "not_a_list",
        '"[]"': "not_a_list",
        "null": "not_a_list",
        "[{}, null]": "non_object_record",
        '["{}"]': "non_object_record",
        '[""]': "non_object_record",
        "[[]]": "non_object_record",
    }
    assert (
        dict(zip(expected, get_rejection_reasons(spark, "raw_leagues", expected)))
        == expected
    )


def test_rejection_reason_includes_record_index_and_field(spark):
    expected = [
        ({"id": "n/a"}, "id is not a bigint"),
        ({"id": 1.5}, "id is not a bigint"),
        ({"id": " 1"}, "id is not a bigint"),
        ({"id": True}, "id is not a bigint"),
        ({"id": 2**63}, "id is not a bigint"),
        ({"name": {"en": "x"}}, "name is not a scalar"),
        ({"end_at": "2025-13-01T00:00:00Z"}, "end_at is not a timestamp_ntz"),
        ({"end_at": 2025}, "end_at is not a timestamp_ntz"),
        ({"league": ""}, "league is not an object"),
        ({"league": [{"id": 1}]}, "league is not an object"),
        ({"opponents": {}}, "opponents is not a list"),
        ({"opponents": [4]}, "opponents[] is not an object"),
        (
            {"opponents": [{"opponent": {"id": ""}}]},
            "opponents[].opponent.id is not a bigint",
        ),
    ]
    reasons = get_rejection_reasons(
        spark, "raw_matches", [[{}, record] for record, _ in expected]
    )
    assert reasons == [f"record 1: {error}" for _, error in expected]


def test_tournament_and_roster_feeds_validate_the_same_response_independently(spark):
    bodies = [[{"teams": [None]}], [{"league": "x", "teams": [{}]}]]
    assert get_rejection_reasons(spark, "raw_tournaments", bodies) == [
        None,
        "record 0: league is not an object",
    ]
    assert get_rejection_reasons(spark, "raw_tournament_rosters", bodies) == [
        "record 0: teams[] is null",
        None,
    ]


def reference_roster_row_count(body):
    """Return the number of roster rows in a body, or None if it must be rejected."""

    def is_valid_entity(value):
        return (
            isinstance(value, dict)
            and not isinstance(value.get("name"), dict | list)
            and (value.get("id") is None or re.fullmatch(r"\d+", str(value["id"])))
        )

    try:
        records = json.loads(body)
    except ValueError:
        return None
    if not isinstance(records, list) or not all(map(is_valid_entity, records)):
        return None
    team_lists = [
        record["teams"] for record in records if record.get("teams") is not None
    ]
    if all(
        isinstance(teams, list) and all(map(is_valid_entity, teams))
        for teams in team_lists
    ):
        return sum(map(len, team_lists))
    return None


def test_validation_of_fuzzed_bodies_matches_reference_implementation(spark):
    rng = random.Random(3)
    team = {"id": 2, "name": "b", "unused": [1, {}]}
    valid_body = json.dumps(
        [{"id": 1, "teams": [team, team], "name": "a"}, {"teams": [], "id": "3"}]
    )
    values = ["null", "7", '"x"', '""', '"[x"', "{}", "[]", "true"]
    bodies = []
    for _ in range(1_500):
        tokens = re.findall(r'"[^"]*"|\[\]|\S', valid_body)
        for _ in range(rng.randrange(1, 3)):
            tokens[rng.randrange(len(tokens))] = rng.choice(
                ["", *"[]{},:", *values, *values]
            )
        bodies.append(" ".join(tokens))
    feed = feeds.get_feed("raw_tournament_rosters")
    outcomes_df = feeds.compute_outcomes(
        feeds.decode(make_responses_df(spark, feed.entity, bodies), feed), feed
    )
    actual = {
        bodies[r.response_id]: None if r.reason else r.rows_loaded
        for r in outcomes_df.collect()
    }
    assert_rows_equal(
        actual.items(),
        {body: reference_roster_row_count(body) for body in bodies}.items(),
    )


def test_path_extraction_distinguishes_missing_value_from_explicit_null(spark):
    expected = [
        ({"league": {"name": "North"}}, "North"),
        ({"league": {"name": None}}, None),
        ({"league": {"name": [1, "a"]}}, '[1,"a"]'),
        ({"league": {"Name": "x"}}, "?"),
        ({"league": None}, "?"),
        ({"league": "text"}, "?"),
        (None, "?"),
    ]
    responses_df = make_responses_df(
        spark, "matches", [[record for record, _ in expected]]
    )
    actual_df = inspection.extract_path_values(
        responses_df, "matches", {"name": ("league", "name")}, "?"
    )
    assert_rows_equal(
        actual_df,
        [(0, position, value) for position, (_, value) in enumerate(expected)],
    )


def test_body_is_parsed_only_once_per_parsing_strategy(spark, odd_dir):
    responses_df = spark.read.parquet(f"{odd_dir}/api_responses.parquet")
    plan = get_physical_plan(
        feeds.extract_raw_rows(responses_df, feeds.get_feed("raw_tournament_rosters"))
    )
    full_parse_count = plan.count("from_json(StructField(_lists")
    assert (full_parse_count, plan.count("parseJson"), plan.count("Exchange")) == (
        1,
        1,
        0,
    )
    # A possibly invalid body is also parsed once per nesting level: list, record, team list, team.
    assert plan.count("from_json") == full_parse_count + 4
    assert (
        get_physical_plan(inspection.check_record_shapes(responses_df)).count(
            "parseJson"
        )
        == 1
    )


def test_landing_scan_returns_records_and_reports_unreadable_files(spark, tmp_path):
    (tmp_path / "day one").mkdir()
    records = [{"name": "Cup", "teams": [None, {}, 3]}, {"slug": "s", "teams": "none"}]
    (tmp_path / "day one/tournaments-1.json").write_text(json.dumps(records, indent=2))
    (tmp_path / "tournaments-2.json").write_text('{"error": "busy"}')
    (tmp_path / "tournaments-3.json").write_text("")
    tournaments_df, unreadable_df = landing.scan_landed_tournaments(
        spark, str(tmp_path)
    )
    assert_rows_equal(tournaments_df, [(1, 0, "Cup", None, 3), (1, 1, None, "s", 0)])
    assert_rows_equal(unreadable_df.drop("source_file"), [(2, "not_a_list")])


def test_landed_response_fetch_time_defaults_to_file_mtime(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a response")
    file = tmp_path / "teams-12.json"
    file.write_text("[\n]")
    os.utime(file, (day(3).replace(tzinfo=UTC).timestamp(),) * 2)
    landed_df = landing.read_landed_responses(spark.read, str(tmp_path))
    expected_row = ("teams-12.json", 12, "teams", day(3), 200, "[\n]")
    assert_rows_equal(landed_df.filter("response_id IS NOT NULL"), [expected_row])
    assert_rows_equal(
        landed_df.filter("response_id IS NULL").select("path"), [("notes.txt",)]
    )


def test_file_name_encodes_status_and_fetch_time_regardless_of_mtime(spark, tmp_path):
    fetched_at = datetime(2025, 3, 9, 2, 30, 0, 250)
    responses_df = responses(
        spark, {**make_response(7, "teams", "[]", status=503), "fetched_at": fetched_at}
    )
    (name,) = responses_df.select(landing.file_name()).first()
    assert name == "teams-7-503-20250309T023000.00025Z.json"
    (tmp_path / name).write_text("[]")
    landed_df = landing.read_landed_responses(spark.read, str(tmp_path))
    assert_rows_equal(landed_df, [(name, 7, "teams", fetched_at, 503, "[]")])


def test_record_formatting_and_validation_are_independent_of_sibling_records(spark):
    siblings = ["{}", '{"name": "[AB] c"}', '{"opponents": [{}, {}, "unread"]}']
    record = '{"id": 1, "name": 10.0, "opponents": [{"opponent": {"name": 1e2}}], "status": -0.50}'
    responses_df = make_responses_df(
        spark, "matches", [f"[{record}, {sibling}]" for sibling in siblings]
    )
    raw_df = feeds.extract_raw_rows(responses_df, feeds.get_feed("raw_matches")).filter(
        "match_id = 1"
    )
    strings_df = raw_df.select("match_name", "opponent_1_name", "match_status")
    assert_rows_equal(strings_df, [("10.0", "100.0", "-0.5")] * 3)
    float_id_bodies = [
        f'[{{"id": {n}}}, {sibling}]' for n in ("1.0", "1e2") for sibling in siblings
    ]
    assert set(get_rejection_reasons(spark, "raw_matches", float_id_bodies)) == {
        "record 0: id is not a bigint"
    }
