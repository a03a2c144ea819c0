"""Resolve and read input tables by name from one or more snapshot directories."""

from __future__ import annotations

import copy
from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.sources.csv_files import read_csv_by_name
from rimcast.sources.folders import exists
from rimcast.sources.schemas import BASE_SNAPSHOT, UPCOMING_STAGE, SCHEMAS

FORMATS = ("parquet", "csv")

# Standard box-score headers that differ from the column names by more than case and underscores.
CSV_ALIASES = {
    "WLoc": "winner_loc",
    "WOR": "w_oreb",
    "WDR": "w_dreb",
    "WTO": "w_tov",
    "LOR": "l_oreb",
    "LDR": "l_dreb",
    "LTO": "l_tov",
    "Seed": "bracket_code",
    "FirstD1Season": "first_season",
    "LastD1Season": "last_season",
}

# Tables with free-text columns that may contain newlines. Other tables' files stay splittable.
FREE_TEXT_TABLES = ("teams", "conferences", "result_lines")


class Tables:
    """Reads ``tables[name]`` from ``<name>.parquet`` or ``<name>.csv`` with its declared schema.

    Pass ``folders`` newest first; each table is read entirely from the first one that contains it.
    ``paths`` overrides the file or directory of individual tables; a path is read as CSV if it has
    a ``.csv`` extension and as Parquet otherwise. ``multiline`` allows newlines in quoted values
    for all CSV tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        *folders: str,
        paths: Mapping[str, str] | None = None,
        multiline: bool = False,
    ) -> None:
        self.paths = {
            name: str(path).rstrip("/") for name, path in (paths or {}).items()
        }
        if unknown := sorted(set(self.paths) - set(SCHEMAS)):
            raise ValueError(f"there is no table called {', '.join(unknown)}")
        self.spark = spark
        self.folders = [str(folder).rstrip("/") for folder in folders]
        self.multiline = multiline
        self._filters: dict[str, Column] = {}

    def base_snapshot(self) -> Tables:
        """Return a copy that filters tables with a ``snapshot`` column to the base snapshot."""
        return self._narrowed(snapshot=F.col("snapshot") == BASE_SNAPSHOT)

    def in_seasons(self, first_season: int, last_season: int) -> Tables:
        """Return a copy filtered to an inclusive season range, allowing predicate pushdown."""
        return self._narrowed(season=F.col("season").between(first_season, last_season))

    def locate(self, name: str) -> tuple[str, str]:
        """Return the path and file format of a table."""
        if path := self.paths.get(name):
            return path, (
                "csv" if ".csv" in PurePosixPath(path.lower()).suffixes else "parquet"
            )
        for folder in self.folders:
            for file_format in FORMATS:
                if exists(self.spark, path := f"{folder}/{name}.{file_format}"):
                    return path, file_format
        raise FileNotFoundError(f"no table {name} in {', '.join(self.folders)}")

    def __getitem__(self, name: str) -> DataFrame:
        path, file_format = self.locate(name)
        if file_format == "parquet":
            df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        else:
            df = self._read_csv(name, path)
        for column, condition in self._filters.items():
            if column in SCHEMAS[name].names:
                df = df.where(condition)
        return df

    def _narrowed(self, **filters: Column) -> Tables:
        filtered_tables = copy.copy(self)
        filtered_tables._filters = {**self._filters, **filters}
        return filtered_tables

    def _read_csv(self, name: str, path: str) -> DataFrame:
        # Metadata columns are optional in files that cover a single league and snapshot.
        defaults = {
            "game_id": F.xxhash64("*"),
            "snapshot": F.lit(BASE_SNAPSHOT),
            "reported_at": F.lit(None),
            "league_id": F.lit(1),
            "stage": F.lit(UPCOMING_STAGE),
        }
        return read_csv_by_name(
            self.spark,
            path,
            SCHEMAS[name],
            aliases=CSV_ALIASES,
            defaults=defaults,
            multiline=self.multiline or name in FREE_TEXT_TABLES,
        )
