"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()

# Box-score counts: field goals, three-pointers and free throws (made, attempted), offensive and
# defensive rebounds, assists, turnovers, steals, blocks and fouls.
COUNT_STATS = tuple("fgm fga fgm3 fga3 ftm fta oreb dreb ast tov stl blk pf".split())
STATS = ("score", *COUNT_STATS)

# Game result columns, in file order. The ``w_`` prefix marks the winner and ``l_`` the loser.
RESULT_COLUMNS: dict[str, DataType] = {
    "season": INT,
    "day_num": INT,
    "w_team_id": BIGINT,
    "w_score": INT,
    "l_team_id": BIGINT,
    "l_score": INT,
    "winner_loc": TEXT,
    "num_ot": INT,
    **{f"w_{stat}": INT for stat in COUNT_STATS},
    **{f"l_{stat}": INT for stat in COUNT_STATS},
}

# Value of the ``snapshot`` column for the initial data release; later releases use other values.
BASE_SNAPSHOT = 1

# Value of the ``stage`` column for candidate matchups in the upcoming tournament.
UPCOMING_STAGE = 2


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "regular_games": _schema(
        game_id=BIGINT, **RESULT_COLUMNS, snapshot=INT, reported_at=TimestampNTZType()
    ),
    "tourney_games": _schema(game_id=BIGINT, **RESULT_COLUMNS),
    "conf_games": _schema(
        season=INT,
        conf_abbrev=TEXT,
        day_num=INT,
        w_team_id=BIGINT,
        l_team_id=BIGINT,
        snapshot=INT,
    ),
    "game_corrections": _schema(
        correction_id=BIGINT,
        game_id=BIGINT,
        issued_at=TimestampNTZType(),
        voided=BooleanType(),
        **RESULT_COLUMNS,
    ),
    "result_lines": _schema(line_id=BIGINT, file_name=TEXT, line_no=INT, line=TEXT),
    "teams": _schema(team_id=BIGINT, team_name=TEXT, first_season=INT, last_season=INT),
    "team_conferences": _schema(season=INT, team_id=BIGINT, conf_abbrev=TEXT),
    "tourney_entries": _schema(
        season=INT, bracket_code=TEXT, team_id=BIGINT, league_id=BIGINT, snapshot=INT
    ),
    "candidate_matchups": _schema(id=TEXT, stage=INT),
    "forecasts": _schema(
        game_id=BIGINT, model=TEXT, setting=INT, fold=INT, pred=DoubleType()
    ),
    "seasons": _schema(
        season=BIGINT,
        day_zero=TEXT,
        region_w=TEXT,
        region_x=TEXT,
        region_y=TEXT,
        region_z=TEXT,
    ),
    "conferences": _schema(conf_abbrev=TEXT, description=TEXT),
}
