"""Running strength of teams, moved by every result.

Both teams of a match trade points: the winner takes more the less its win was
expected. A match thus changes the state of two teams at once, which no window
over one team's games can follow. Matches are dealt by league-season and sorted by
file order, and each task streams through them, holding the ratings of one
league-season's teams.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = 1500.0


def team_ratings(matches: DataFrame, step: float = 20.0, scale: float = 400.0) -> DataFrame:
    """Ratings of both teams before and after every match.

    Every team starts a league-season at 1500. Results other than a home or an
    away win count as draws, missing ones too. A team playing itself keeps its rating.
    """
    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        season, ratings = None, {}
        for batch in batches:
            out = []
            for league, year, home, away, result in zip(*(batch.column(c).to_pylist() for c in (
                    "league_id", "season", "HomeTeam", "AwayTeam", "FTR")), strict=True):
                if (league, year) != season:
                    season, ratings = (league, year), {}
                h, a = ratings.get(home, START), ratings.get(away, START)
                won = {"H": 1.0, "A": 0.0}.get(result, 0.5)
                moved = 0.0 if home == away else step * (won - 1 / (1 + 10 ** ((a - h) / scale)))
                ratings[home], ratings[away] = h + moved, a - moved
                out.append((h, a, h + moved, a - moved))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *(pa.array(c, pa.float64()) for c in columns)],
                                             names=["league_id", "season", "row_no", "HomeTeam", "AwayTeam",
                                                    "home_before", "away_before", "home_after", "away_after"])

    ordered = (matches.select("league_id", "season", "row_no", "HomeTeam", "AwayTeam", F.col("FTR"))
               .repartition("league_id", "season").sortWithinPartitions("league_id", "season", "row_no"))
    return ordered.mapInArrow(rated, "league_id bigint, season string, row_no int, HomeTeam string, AwayTeam string, "
                                     "home_before double, away_before double, home_after double, away_after double")
