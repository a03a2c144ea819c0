"""Strict parsers for numbers, codes and dates. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \z, because $ would also accept a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

MATCHUP_ID_SEPARATOR = "_"


def parse_strict_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``, allowing surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_seed_number(bracket_code: Column) -> Column:
    """Extract the first number in a bracket code: 1 for ``W01`` and 16 for ``Z16a``."""
    return F.regexp_substr(bracket_code, F.lit("[0-9]+")).try_cast("int")


def parse_month_day_year(text: Column) -> Column:
    """Parse a month/day/year date such as ``10/5/2012``."""
    iso_text = F.regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(MONTH_DAY_YEAR_PATTERN), iso_text.try_cast("date"))


def matchup_id() -> Column:
    """Build the ``season_first_second`` id from the season and team columns."""
    return F.concat_ws(MATCHUP_ID_SEPARATOR, "season", "first_team", "second_team")


def parse_matchup_id(identifier: Column) -> dict[str, Column]:
    """Parse a matchup id into its season and teams; missing or malformed parts become null."""
    parts = F.split(identifier, MATCHUP_ID_SEPARATOR)
    return {
        "season": parse_strict_integer(F.get(parts, 0)),
        "first_team": parse_strict_integer(F.get(parts, 1), "bigint"),
        "second_team": parse_strict_integer(F.get(parts, 2), "bigint"),
    }
