"""Column roles of the three football feeds.

These names decide what each cleaning stage keys on, casts, normalises, scores
and gates. Optional columns are changed only where a table has them and are
never created.
"""

from __future__ import annotations

SEASON = "season"

# Every season the feeds cover; the default span of backfills and season reports.
ALL_SEASONS = tuple(range(2001, 2027))

# Required key columns checked at landing, per dataset.
SCHEDULES_KEYS = ("game_id",)
PBP_KEYS = ("game_id", "play_id")
ROSTERS_KEYS = ("gsis_id",)

# Roster player key, renamed when cleaning.
ROSTERS_SOURCE_KEY = "gsis_id"
ROSTERS_PLAYER_KEY = "player_id"

# Counters cast to int (truncating toward zero) where present.
SCHEDULES_COUNTERS = ("week",)
PBP_COUNTERS = ("week", "qtr", "down", "ydstogo", "yardline_100")

# Team codes upper-cased without trimming (padding kept).
SCHEDULES_TEAM_CODES = ("home_team", "away_team")
PBP_TEAM_CODES = ("posteam", "defteam")

# Roster codes trimmed of spaces then upper-cased, and names trimmed only.
ROSTERS_CODES = ("team", "team_abbr", "position")
ROSTERS_NAMES = ("player_name", "first_name", "last_name", "full_name")

# Roster fields whose filled count ranks repeats of one player and season.
ROSTERS_COMPLETENESS_FIELDS = (
    "team",
    "team_abbr",
    "position",
    "player_name",
    "full_name",
    "first_name",
    "last_name",
    "college",
    "height",
    "weight",
    "birth_date",
    "age",
)

# The delivery time of a feed row: the latest delivery of a key is its best copy.
DELIVERED_AT = "delivered_at"

# Largest null share allowed in gated columns of the cleaned layer.
NULL_RATE_LIMIT = 0.10
SCHEDULES_NULL_RATE_RULES = (("home_team", NULL_RATE_LIMIT), ("away_team", NULL_RATE_LIMIT))
PBP_NULL_RATE_RULES = (("posteam", NULL_RATE_LIMIT), ("defteam", NULL_RATE_LIMIT))
ROSTERS_NULL_RATE_RULES = (("position", NULL_RATE_LIMIT), ("team", NULL_RATE_LIMIT))
