"""Edge-case rows at the limits of what the input schemas allow.

All rows, including the malformed lines, ids and names, are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rimcast.sources.schemas import STATS
from tests.helpers import (
    NOON,
    make_arrow_table,
    make_correction,
    entry,
    make_game,
    make_result_line,
)

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
BIG_ID = 2**62
NULL_STATS = {side + stat: None for side in ("w_", "l_") for stat in STATS}

EDGE_CASE_TEXTS = [
    "NA",
    "\\NA",
    "",
    " padded ",
    'comma, and "quotes"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds",
    "#hash",
    "it's=odd",
    "Ｚ wide",
    "\U0001f3c0 ball",
    None,
]

EDGE_CASE_LINES = [
    None,
    "",
    "\r",
    "\r\r",
    " ",
    "," * 33,
    make_result_line(),
    make_result_line() + "\r",
    make_result_line() + "\r\r",
    make_result_line() + "\n",
    make_result_line() + ",",
    make_result_line().replace(",", ";"),
    *(
        make_result_line(winner_loc=text)
        for text in ['"H"', '""H""', '"', '""', " H", '"NA"', '"a,b"']
    ),
    *(make_result_line(season=text) for text in ["NA", "", '"2031"', " NA", "x"]),
    *(
        make_result_line(w_team_id=team_id)
        for team_id in [2**63 - 1, 2**63, -(2**63), INT_MAX + 1]
    ),
    *(
        make_result_line(w_score=score)
        for score in [INT_MAX, INT_MAX + 1, INT_MIN, INT_MIN - 1]
    ),
    *(
        make_result_line(w_ast=text)
        for text in ["+7", " -7 ", "0" * 30 + "7", "\t7", "7.0", "7e0", "-"]
    ),
    *(
        make_result_line(l_ast=text)
        for text in ['" 7 "', ' "7" ', "٧", "7 7", "0x7", "7L"]
    ),
    make_result_line(season="NA", l_pf="x"),
]

EDGE_CASE_IDS = [
    "",
    "_",
    "2012_1_2",
    "2012_2_1",
    "2012_1_1",
    "+2012_+1_02",
    " 2012 _ 1 _ 2 _extra",
    "2012_1_2\n",
    "2012_\t1_2",
    "2012_-5_1",
    "2012_1",
    "2012_3_999",
    f"2012_1_{BIG_ID}",
    f"2012_1_{2**63}",
    f"{2**31}_1_2",
    "2012_1.0_2",
]

EDGE_CASE_ROWS = {
    "regular_games": [
        *[make_game(1, 1, 2)] * 1500,
        make_game(
            2, 2, 1, w_score=INT_MAX, l_score=INT_MIN, w_fgm=INT_MAX, season=2013
        ),
        make_game(3, 2, 1, w_score=INT_MAX, l_score=INT_MAX, season=2013),
        make_game(4, 3, 3),
        make_game(5, 4, -5, **NULL_STATS),
        make_game(6, BIG_ID, 1, season=1999, day_num=-3, snapshot=0),
        make_game(
            7,
            1,
            6,
            snapshot=3,
            l_ftm=0,
            l_fta=0,
            reported_at=datetime(2011, 10, 28, 23, 59, 59),
        ),
        make_game(8, 7, 1, reported_at=datetime(2011, 10, 29), w_score=50),
        make_game(9, 1, 2, season=2020),
        *[
            make_game(10 + i, 20 + i, 2, winner_loc=text, day_num=i)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            make_game(100 + i, 8, 9, day_num=i, w_blk=int(i < 1), l_blk=int(i < 3))
            for i in range(32)
        ],
    ],
    "tourney_games": [
        make_game(1, 1, 2),
        make_game(
            2, 2, 1, w_score=INT_MAX, l_score=INT_MIN, w_fgm=INT_MAX, l_fgm=INT_MIN
        ),
        make_game(3, 1, 1),
        make_game(4, 4, 1, **NULL_STATS),
        make_game(5, 999, 998),
        make_game(6, 6, -5),
        make_game(7, BIG_ID, 1, season=1999),
        *[
            make_game(10 + i, 20 + i, 20 + (i + 1) % len(EDGE_CASE_TEXTS))
            for i in range(len(EDGE_CASE_TEXTS))
        ],
    ],
    "conf_games": [
        *[(2012, "sec", 130, 1, 2, 1)] * 80,
        (2012, None, 131, 1, 2, 2),
        (2012, "NA", 130, 2, 1, 1),
        (2012, "", 131, 2, 1, 1),
        (2012, "sec", 131, 777, 1, 2),
    ],
    "game_corrections": [
        *[make_correction(1, 1, 2, 1)] * 70,
        make_correction(3, 4, 3, 3, voided=True),
        make_correction(2, 4, 3, 1),
        make_correction(
            4, 5, 1, 2, voided=True, issued_at=NOON - timedelta(microseconds=1)
        ),
        make_correction(5, 5, 4, 1, season=2014, **NULL_STATS),
        make_correction(6, 555, 1, 2, voided=True),
        make_correction(7, 556, 556, 556, w_score=INT_MAX, l_score=INT_MIN),
    ],
    "result_lines": [
        *[
            (-1 - i, "odd desk/a.csv", 2 + i, line)
            for i, line in enumerate(EDGE_CASE_LINES)
        ],
        *[
            (-100 - i, f"odd desk/one line {i}.csv", 2, line)
            for i, line in enumerate(EDGE_CASE_LINES)
        ],
        (-200, "odd desk/A.csv", 1, None),
        (-201, "odd desk/A.csv", 1, make_result_line()),
    ],
    "teams": [
        (1, "NA", None, None),
        *[(20 + i, text, 2011, 2018) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ],
    "team_conferences": [
        *[(2012, 1, "sec")] * 100,
        (2012, 2, "SEC"),
        (2013, 1, "sec "),
        (2013, 2, "acc"),
        (2012, 4, "acc"),
        (2012, 999, "acc"),
        *[(2012, 20 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ],
    "tourney_entries": [
        *[entry(1, "W01", league_id=-1)] * 70,
        entry(2, "x-007 (was 12)", league_id=-1),
        entry(3, "W99999999999", league_id=-1),
        entry(4, "W٣", league_id=-1),
        entry(-5, None, league_id=-1),
        entry(999, str(INT_MAX), league_id=-2),
        entry(998, "0", league_id=-3),
        *[
            entry(20 + i, f"Z{i:02}\n", league_id=-4)
            for i in range(len(EDGE_CASE_TEXTS))
        ],
    ],
    "candidate_matchups": [
        *[("2012_1_2", 2)] * 300,
        *[(text, 2) for text in EDGE_CASE_IDS],
    ],
    "forecasts": [
        *[(1, "amber", 1, 1, 0.25)] * 600,
        (1, "birch", 1, 1, math.nan),
        (2, "amber", 1, 1, math.inf),
        (2, "birch", 1, 1, 5e-324),
        (3, "amber", 1, 1, -0.0),
        (3, "birch", 1, 1, math.nextafter(0.5, 1)),
        (4, "amber", 1, 1, 0.0),
        (1, "Amber", -1, 0, 0.3),
        (2, "certain", 1, 1, 0.0),
        (3, "certain", 1, 2, 1.0),
        (1, "never judged", 1, 1, None),
        (404, "never judged", 1, 1, 0.5),
        *[
            (10 + i, model, 1, 1, 0.1 + 0.2)
            for model in ("amber", "birch")
            for i in range(15)
        ],
        *[
            (1, f"{text}", 1, 1, 0.7)
            for text in [*EDGE_CASE_TEXTS, "a/b%20c+d", "007", "x_1"]
        ],
    ],
    "seasons": [(2020, "2/30/2020", None, None, None, None)],
    "conferences": [("NA", "NA"), ("", None)],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy each table from ``source_dir`` to ``target_dir`` with its edge-case rows appended."""
    for table_name, rows in EDGE_CASE_ROWS.items():
        edge_case_table = make_arrow_table(table_name, rows)
        source_table = pq.read_table(source_dir / f"{table_name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{table_name}.parquet",
        )
