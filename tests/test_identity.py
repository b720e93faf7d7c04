"""Tests for entity resolution of team ids into clubs. All club names are fictional."""

import random
from itertools import combinations

import pytest

from matchyard.quality import queries
from matchyard.quality.identity import resolve_clubs
from matchyard.schemas import ROSTERS, TEAMS
from tests.support.rows import day, make_df, matches, played

# team_id -> (names in chronological order, location)
HISTORY = {
    1: (["Night Owls"], "DE"),
    2: ([" NÍGHT-owls ", "Day Larks"], "FR"),
    3: (["day larks"], None),
    4: (["Listed Otherwise"], None),
    10: (["Team Comet"], "se "),
    11: (["Comet Esports"], "SE"),
    12: (["Comet Gaming"], "SE"),
    13: (["Comet Club"], "BR"),
    20: (["Tbd"], None),
    21: (["TBD"], None),
    22: (["tbd", "Moles"], None),
    23: (["moles"], None),
    30: (["Left"], None),
    31: (["Left", "Right"], None),
    32: (["Right"], None),
    34: (["Up"], None),
    35: (["Up", "Down", "Middle"], None),
    36: (["Down"], None),
    37: (["Middle"], None),
    40: ([None, "?!"], None),
    41: ([None, "?!"], None),
    50: (["Phoenix"], "DE"),
    51: (["Phoenix"], "BR"),
    **{
        n: (["T.B.A.", f"Squad {n}"], ["DE", "BR", "SE", "KR"][n % 4])
        for n in range(100, 140)
    },
    None: (["Night Owls"], None),
}
SLUGS = {
    **dict.fromkeys([1, 2, 3, 4], "owls"),
    **dict.fromkeys([20, 21, 22, 23], "moles"),
    **dict.fromkeys(range(30, 38), "sides"),
    **dict.fromkeys(range(100, 140), "tba"),
    50: "phoenix-berlin",
    51: "phoenix-rio",
}
MATCHUPS = [
    (10, 99),
    (99, 11),
    (12, 98),
    (13, 99),
    (20, 21),
    (30, 32),
    (34, 36),
    (1, 1),
]


@pytest.fixture(scope="module")
def club_of(spark):
    team_rows = [
        {
            "team_id": team_id,
            "team_name": name,
            "team_location": location,
            "ingested_at": day(day_offset),
        }
        | {"team_slug": SLUGS.get(team_id)}
        for team_id, (names, location) in HISTORY.items()
        for day_offset, name in enumerate(names)
    ]
    roster_rows = [{"team_id": team_id, "team_name": "Day Larks"} for team_id in (4, 0)]
    clubs = resolve_clubs(
        make_df(spark, TEAMS, team_rows),
        matches(spark, [played(*matchup) for matchup in MATCHUPS]),
        make_df(spark, ROSTERS, roster_rows),
    ).collect()
    assert sorted(row.team_id for row in clubs) == sorted(HISTORY.keys() - {None})
    return {row.team_id: (row.club_id, row.club_size) for row in clubs}


def test_shared_names_link_transitively_across_rebrands_and_rosters(club_of):
    assert {club_of[team_id] for team_id in (1, 2, 3, 4)} == {(1, 4)}


def test_similar_names_require_shared_location_and_opponent(club_of):
    assert [club_of[team_id] for team_id in (10, 11, 12, 13)] == [
        (10, 2),
        (10, 2),
        (12, 1),
        (13, 1),
    ]


def test_name_shared_by_opponents_does_not_link_teams(club_of):
    assert [club_of[team_id] for team_id in (20, 21, 22, 23)] == [
        (20, 1),
        (21, 1),
        (22, 2),
        (22, 2),
    ]


def test_opponents_and_unnamed_teams_are_never_merged(club_of):
    assert all(club_of[team_id] == (team_id, 1) for team_id in (30, 31, 32, 40, 41))


def test_name_match_requires_second_signal_and_ignores_placeholders(club_of):
    assert all(
        club_of[team_id] == (team_id, 1) for team_id in (50, 51, *range(100, 140))
    )


def test_conflicting_link_does_not_split_rest_of_club(club_of):
    assert [club_of[team_id] for team_id in (34, 35, 36, 37)] == [
        (34, 1),
        (35, 2),
        (36, 1),
        (35, 2),
    ]


def test_teams_with_frequent_name_still_link_on_other_shared_attributes(spark):
    team_attributes = {
        **dict.fromkeys(range(7), ("Hydra", "hydra", "HYD", "DE")),
        **dict.fromkeys([10, 11], ("Phoenix", "phoenix-rio", None, None)),
        **dict.fromkeys([12, 13], ("Phoenix", None, "PHX", None)),
        **{
            n: ("Phoenix", f"phoenix-{n}", f"P{n}", f"L{n // 2}") for n in range(14, 20)
        },
        20: ("Team Phoenix", None, None, "SE"),
        21: ("Phoenix Esports", None, None, "SE"),
    }
    columns = ("team_id", "team_name", "team_slug", "team_acronym", "team_location")
    team_rows = [
        dict(zip(columns, (team_id, *values)))
        for team_id, values in team_attributes.items()
    ]
    matches_df = matches(spark, [played(20, 99), played(99, 21)])
    clubs_df = resolve_clubs(
        make_df(spark, TEAMS, team_rows), matches_df, make_df(spark, ROSTERS, [])
    )
    linked_df = clubs_df.filter("team_id != club_id").select("team_id", "club_id")
    assert dict(linked_df.collect()) == {
        **dict.fromkeys(range(1, 7), 0),
        11: 10,
        13: 12,
        21: 20,
    }


def test_precision_and_recall_on_injected_duplicates_with_name_collisions(spark):
    rng = random.Random(11)

    def make_team_record(team_id, club_id):
        name = f"Club {club_id // 2 if club_id < 60 else club_id}"
        return {
            "team_id": team_id,
            "team_name": rng.choice([name, name.upper(), f" {name}"]),
            "team_slug": rng.choice([f"club-{club_id}"] * 9 + [None]),
            "team_acronym": rng.choice([f"C{club_id}"] * 3 + [None]),
            "team_location": f"L{rng.randrange(40)}",
        }

    true_club_ids = [*range(300), *range(0, 300, 3)]
    teams_df = make_df(
        spark, TEAMS, [make_team_record(*entry) for entry in enumerate(true_club_ids)]
    )
    clubs_df = resolve_clubs(teams_df, matches(spark, []), make_df(spark, ROSTERS, []))
    predicted_club_ids = dict(clubs_df.select("team_id", "club_id").collect())
    true_pairs, predicted_pairs = (
        {
            (a, b)
            for a, b in combinations(range(len(true_club_ids)), 2)
            if club_ids[a] == club_ids[b]
        }
        for club_ids in (true_club_ids, predicted_club_ids)
    )
    assert len(true_pairs & predicted_pairs) >= 0.9 * len(predicted_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.85 * len(true_pairs)


def test_most_same_name_teams_in_sample_resolve_to_same_club(spark, sample_dir):
    clubs_df = queries.team_identity_resolution(spark, sample_dir).select(
        "team_id", "club_id"
    )
    club_by_team = dict(clubs_df.collect())
    duplicates = queries.duplicate_team_names(spark, sample_dir).collect()
    same_club_flags = [
        club_by_team[row.team_id] == club_by_team[row.first_team_id]
        for row in duplicates
    ]
    assert sum(same_club_flags) >= 0.9 * len(same_club_flags) > 0
    assert len(set(club_by_team.values())) >= 0.9 * len(club_by_team)
