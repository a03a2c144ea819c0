"""Expressions over box scores: venues, rounded means, shooting rates and conference strength."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Venue-weighted result, keyed by the winner's location code: home, neutral or away.
WINNER_VENUE_INDEX = {"H": 0, "N": 1, "A": 2}
LOSER_VENUE_INDEX = {"H": -2, "N": -1, "A": 0}

# Each team's own venue, keyed by the winner's location code.
WINNER_VENUE = {"H": "home", "N": "neutral", "A": "away"}
LOSER_VENUE = {"H": "away", "N": "neutral", "A": "home"}

# Codes of the strongest conferences.
POWER_CONFERENCES = ("acc", "big_ten", "big_twelve", "pac_ten", "pac_twelve", "sec")

# Maps each shooting rate to its (made, attempted) columns.
SHOOTING_RATES = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fgm3", "fga3"),
    "ft_pct": ("ftm", "fta"),
}

MEAN_DECIMALS = 4


def _map_venue_code(
    won: Column, winner_loc: Column, winner_map: Mapping, loser_map: Mapping
) -> Column:
    return F.coalesce(
        *[
            F.when(
                winner_loc == code,
                F.when(won, winner_map[code]).otherwise(loser_map[code]),
            )
            for code in winner_map
        ]
    )


def venue_index(won: Column, winner_loc: Column) -> Column:
    """Return the venue-weighted result (-2 to 2), or null unless the code is exactly H, N or A."""
    return _map_venue_code(won, winner_loc, WINNER_VENUE_INDEX, LOSER_VENUE_INDEX)


def team_venue(won: Column, winner_loc: Column) -> Column:
    """Return the team's venue: home, away, neutral or unknown."""
    return F.coalesce(
        _map_venue_code(won, winner_loc, WINNER_VENUE, LOSER_VENUE), F.lit("unknown")
    )


def power_conference_flag(conference: Column) -> Column:
    """Return 1 for a power conference and 0 for any other code or null."""
    return F.when(conference.isin(*POWER_CONFERENCES), 1).otherwise(0)


def winning_margin() -> Column:
    """Return the winner's score minus the loser's, as bigint so extreme scores cannot overflow."""
    return F.col("w_score").cast("bigint") - F.col("l_score")


def team_margin(won: Column) -> Column:
    """Return the team's score margin: the winning margin if ``won``, otherwise its negation."""
    return F.when(won, winning_margin()).otherwise(-winning_margin())


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_mean(value_sum: Column, count: Column) -> Column:
    """Divide an integer sum by a count, rounding half to even at four decimals; null if count is 0.

    Scaling before dividing keeps ties exact, so this matches decimal rounding without its cost.
    Adding 0.0 normalizes the -0.0 that a tiny negative mean rounds to.
    """
    scale = 10.0**MEAN_DECIMALS
    return F.rint(F.try_divide(value_sum * scale, count)) / scale + 0.0


def shooting_rates(sum_stat: Callable[[str], Column]) -> list[Column]:
    """Compute the three shooting rates as ratios of sums; ``sum_stat`` sums a named statistic."""
    return [
        F.try_divide(sum_stat(made), sum_stat(attempted)).alias(rate)
        for rate, (made, attempted) in SHOOTING_RATES.items()
    ]


def net_takeaways(sum_stat: Callable[[str], Column], game_count: Column) -> Column:
    """Compute steals minus turnovers committed, per game."""
    return F.try_divide(sum_stat("stl") - sum_stat("tov"), game_count).alias(
        "net_takeaways"
    )
