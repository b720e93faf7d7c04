"""Model column descriptions. A column name has the same meaning in every model."""

COLUMN_DESCRIPTIONS = {
    "league_id": "The id that the source gives a league.",
    "league_name": "The league's name at the time of the record.",
    "league_slug": "The league's name as used in addresses.",
    "league_url": "The league's own web site, if it has one.",
    "tournament_id": "The id that the source gives a tournament.",
    "tournament_name": "The tournament's name at the time of the record; far from unique.",
    "tournament_slug": "The tournament's name as used in addresses.",
    "tournament_status": "Whether the tournament is not_started, running or finished.",
    "videogame_name": "The game that is played.",
    "team_id": "The id that the source gives a team; one club may have several.",
    "team_name": "The team's name at the time of the record.",
    "team_acronym": "The team's current short name; not unique.",
    "team_slug": "The team's name as used in addresses.",
    "team_location": "The team's current country code, as the source spells it.",
    "match_id": "The id that the source gives a match.",
    "match_name": "The title under which the match is announced.",
    "match_status": "Such as not_started, running, finished, postponed or canceled.",
    "scheduled_at": "When the match is planned to start, in UTC.",
    "begin_at": "The actual start of a match or the planned start of a tournament, in UTC.",
    "end_at": "The actual end of a match or the planned end of a tournament, in UTC.",
    "number_of_games": "The match is a best of this many games.",
    "winner_id": "The winning team or player; null while open and after a draw.",
    "winner_type": "Whether winner_id names a Team or a Player.",
    "opponent_1_id": "Who plays in the first slot; null until announced.",
    "opponent_1_name": "The first opponent's name at the time of the match.",
    "opponent_2_id": "Who plays in the second slot; null until announced.",
    "opponent_2_name": "The second opponent's name at the time of the match.",
    "is_winner": "True if the team is the match's winner, otherwise false; never null.",
    "player_id": "Left null by tournament responses, which list only teams.",
    "player_name": "Left null by tournament responses, which list only teams.",
    "player_role": "Left null by tournament responses, which list only teams.",
    "team_count": "How many different teams were ever listed for the tournament.",
    "total_matches": "How many current matches belong to the tournament, in any status.",
    "finished_matches": "How many of them have the status finished.",
    "upcoming_matches": "How many of them have the status not_started.",
    "modified_at": "When the source last changed the record, in UTC.",
    "ingested_at": "When this version was fetched, in UTC; the latest one is current.",
}
