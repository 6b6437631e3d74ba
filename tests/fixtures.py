"""Small hand-built leagues for golden tests (made-up teams and results)."""

from pyspark.sql import DataFrame, SparkSession

# A 4-team league, 2 matches a week, 12 matches: (home, away, home goals, away goals, code).
GOLDEN_MATCHES = [
    ("A", "B", 2, 0, "H"), ("C", "D", 1, 1, "D"), ("A", "C", 0, 1, "A"), ("B", "D", 3, 1, "H"),
    ("D", "A", 2, 2, "D"), ("B", "C", 0, 0, "D"), ("B", "A", 1, 2, "A"), ("D", "C", 0, 3, "A"),
    ("C", "A", 1, 0, "H"), ("D", "B", 1, 2, "A"), ("A", "D", 4, 0, "H"), ("C", "B", 1, 2, "A"),
]

MATCH_SCHEMA = ("league_id bigint, season string, file_id bigint, row_no int, Country string, "
                "Div string, Date string, Time string, HomeTeam string, AwayTeam string, "
                "FTHG int, FTAG int, FTR string, HTHG int, HTAG int, HTR string, Referee string, "
                "HS int, `AS` int, HST int, AST int, HF int, AF int, HC int, AC int, HY int, "
                "AY int, HR int, AR int, ingested_at timestamp")


def match_rows(matches, league_id=1, season="2000", file_id=10, date="01/08/00"):
    rows = []
    for i, (h, a, hg, ag, code) in enumerate(matches):
        hs = None if hg is None else 2 * hg + 6
        as_ = None if ag is None else 2 * ag + 4
        hst = None if hg is None else hg + 2
        ast = None if ag is None else ag + 1
        rows.append((league_id, season, file_id, i, "Testland", "T1", date, None, h, a, hg, ag,
                     code, None, None, None, None, hs, as_, hst, ast, None, None, None, None,
                     None, None, None, None, None))
    return rows


def matches_df(spark: SparkSession, matches, **kw) -> DataFrame:
    return spark.createDataFrame(match_rows(matches, **kw), MATCH_SCHEMA)


def leagues_df(spark: SparkSession, n_teams=4, league_id=1, tier=1) -> DataFrame:
    return spark.createDataFrame(
        [(league_id, "T1", "Test League", "Testland", tier, n_teams)],
        "league_id bigint, div_code string, name string, country string, tier int, n_teams int")


def postponed(matches):
    """Row order 0, 2, 3, 4, 1, 5, ... 11: the C-D match moves to week 3."""
    order = [0, 2, 3, 4, 1] + list(range(5, len(matches)))
    return [matches[i] for i in order]
