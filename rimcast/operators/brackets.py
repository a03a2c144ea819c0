"""Build single-elimination brackets from bracket codes and predict their outcomes.

A bracket is a binary tree over entrant slots: in round r, slots that share all bits above bit r
map to the same game, and bit r identifies the side. Round 0 holds the play-in games.
A valid bracket has at most 128 entrants, which bounds the size of every group in this module.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.operators.matchups import TOURNAMENT
from rimcast.operators.profiles import TEAM_SEASON
from rimcast.sources.folders import materialize
from rimcast.sources.frames import union_by_name

# The semifinals pair the winners of the first two regions and the winners of the last two.
REGIONS = "WXYZ"
REGION_SIZES = (4, 8, 16)
ROUNDS = range((len(REGIONS) * max(REGION_SIZES)).bit_length())

_SEED_CODE_PATTERN = rf"\A[{REGIONS}](?!00)[0-9]{{2}}[ab]?\z"


def bracket_seed_order(region_size: int) -> list[int]:
    """Return a region's seeds with opponents adjacent, e.g. 1, 4, 2, 3 for four seeds."""
    if region_size == 1:
        return [1]
    next_round = bracket_seed_order(region_size // 2)
    return [
        seed
        for top_seed in next_round
        for seed in (top_seed, region_size + 1 - top_seed)
    ]


def bracket_slots(entries: DataFrame) -> DataFrame:
    """Return the entrants of valid tournaments, with their ``slot`` and the ``last_round``.

    A tournament is valid if it has four equally sized regions, every seed has either one unsuffixed
    code or two codes ending in a and b, and there are no other entrants.
    """
    code = F.when(
        F.col("bracket_code").rlike(_SEED_CODE_PATTERN), F.col("bracket_code")
    )
    entrants = (
        entries.select(*TOURNAMENT, "team_id", code.alias("code"))
        .distinct()
        .withColumns(
            {
                "region": F.position(F.substring("code", 1, 1), F.lit(REGIONS)) - 1,
                "rank": F.substring("code", 2, 2).cast("int"),
                "suffix": F.substring("code", 4, 1),
            }
        )
    )
    is_filled = F.expr(
        "count(*) = 1 AND min(suffix) <=> ''"
        " OR count(*) = 2 AND min(suffix) <=> 'a' AND max(suffix) <=> 'b'"
    )
    size = F.col("region_size")
    valid_tournaments = (
        entrants.groupBy(*TOURNAMENT, "region", "rank")
        .agg(is_filled.alias("filled"))
        .groupBy(*TOURNAMENT)
        .agg(
            F.max("rank").alias("region_size"),
            (F.every("filled") & (F.count("*") == len(REGIONS) * F.max("rank"))).alias(
                "full"
            ),
        )
        .where(F.col("full") & size.isin(*REGION_SIZES))
    )
    seeds = F.coalesce(
        *[F.when(size == n, F.lit(bracket_seed_order(n))) for n in REGION_SIZES]
    )
    position = F.col("region") * size + F.array_position(seeds, F.col("rank")) - 1
    return entrants.join(valid_tournaments, TOURNAMENT).select(
        *TOURNAMENT,
        "team_id",
        (2 * position + (F.col("suffix") == "b").cast("int")).cast("int").alias("slot"),
        F.bit_count(len(REGIONS) * size - 1).alias("last_round"),
    )


def _round_win_probability(round_number: int, scale: float) -> Column:
    """Compute the probability of winning this round, given each team's ``odds`` of reaching it."""
    game_window = Window.partitionBy(
        *TOURNAMENT, F.shiftright("slot", round_number + 1)
    )
    side = F.shiftright("slot", round_number)
    teams = F.collect_list(F.struct(side.alias("side"), "strength", "odds")).over(
        game_window
    )
    opponents = F.filter(teams, lambda team: team["side"] != side)

    def add_opponent(acc: Column, opponent: Column) -> Column:
        win_probability = 1 / (
            1 + F.exp((opponent["strength"] - F.col("strength")) / scale)
        )
        return F.coalesce(acc, F.lit(0.0)) + opponent["odds"] * win_probability

    advance_probability = F.aggregate(
        opponents, F.lit(None).cast("double"), add_opponent
    )
    return F.col("odds") * F.coalesce(advance_probability, F.lit(1.0))


def title_odds(
    slots: DataFrame, strengths: DataFrame, scale: float = 10.0
) -> DataFrame:
    """Compute each entrant's exact probabilities of winning its region, semifinal and final.

    ``strengths`` has one ``strength`` per season and team; missing values default to 0. The log
    odds of winning a game are the strength difference divided by ``scale``.
    """
    entrants = (
        slots.join(strengths, TEAM_SEASON, "left")
        .withColumns(
            {"strength": F.coalesce("strength", F.lit(0.0)), "odds": F.lit(1.0)}
        )
        .repartition(*TOURNAMENT)
    )
    for round_number in ROUNDS:
        entrants = entrants.withColumn(
            "odds", _round_win_probability(round_number, scale)
        )
        entrants = entrants.withColumn(f"after_{round_number}", F.col("odds"))
    odds_by_round = F.array(*[f"after_{n}" for n in ROUNDS])
    last_round = F.col("last_round")
    return entrants.select(
        *TEAM_SEASON,
        "league_id",
        odds_by_round[last_round - 2].alias("region_odds"),
        odds_by_round[last_round - 1].alias("final_odds"),
        odds_by_round[last_round].alias("title_odds"),
    )


def pick_brackets(
    slots: DataFrame, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Fill in every bracket by advancing the predicted winners, returning one row per game.

    ``predict`` adds ``pred``, the first team's win probability. It receives only each round's
    matchups, lower team id first. The first team advances unless ``pred`` is below 0.5.
    """
    winner = F.when(F.col("pred") < 0.5, F.col("second_team")).otherwise(
        F.col("first_team")
    )
    remaining_teams, round_picks = slots, []
    for round_number in ROUNDS:
        games = (
            remaining_teams.where(F.col("last_round") >= round_number)
            .groupBy(*TOURNAMENT, "last_round", F.shiftright("slot", 1).alias("slot"))
            .agg(
                F.min("team_id").alias("first_team"),
                F.max("team_id").alias("second_team"),
            )
        )
        picks = materialize(
            predict(games).select(*games.columns, "pred", winner.alias("pick"))
        )
        round_picks.append(picks.withColumn("round", F.lit(round_number)))
        remaining_teams = picks.withColumnRenamed("pick", "team_id")
    # Drop byes: a team without a play-in game is paired with itself in that round.
    return (
        union_by_name(round_picks)
        .where("first_team <> second_team")
        .select(*TOURNAMENT, "round", "first_team", "second_team", "pred", "pick")
    )
