"""Column expressions for results, points, labels and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes of a season file: home win, draw, away win.
RESULT_CODES = ("H", "D", "A")
# Points for a win, a draw and a loss.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_label(file_name: str | Column = "file_name", width: int = 4) -> Column:
    """Season label of a file: its first ``width`` characters (the start year)."""
    return F.substring(_col(file_name), 1, width)


def team_key(name: str | Column) -> Column:
    """A team name without white space at its ends and in lower case, by which spellings of it are equal."""
    return F.lower(F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", ""))


def is_known_result(ftr: str | Column = "FTR") -> Column:
    """True when the code is exactly H, D or A (null gives false)."""
    return F.coalesce(_col(ftr).isin(*RESULT_CODES), F.lit(False))


def home_points(ftr: str | Column = "FTR") -> Column:
    """Home points 3/1/0 for H/D/A; null for any other code."""
    c = _col(ftr)
    return (F.when(c == "H", WIN_POINTS).when(c == "D", DRAW_POINTS)
            .when(c == "A", LOSS_POINTS).cast("int"))


def away_points(ftr: str | Column = "FTR") -> Column:
    """Away points 0/1/3 for H/D/A; null for any other code."""
    c = _col(ftr)
    return (F.when(c == "H", LOSS_POINTS).when(c == "D", DRAW_POINTS)
            .when(c == "A", WIN_POINTS).cast("int"))


def strict_points(ftr: str | Column, side: str) -> Column:
    """Points for ``side`` ('H' or 'A'), failing the job on an unknown code."""
    points = home_points(ftr) if side == "H" else away_points(ftr)
    return F.when(is_known_result(ftr), points).otherwise(
        F.raise_error(F.concat(F.lit("unknown result code: "),
                               F.coalesce(_col(ftr), F.lit("null"))))).cast("int")


def team_result(ftr: str | Column, side: str) -> Column:
    """W, D or L for the home ('H') or away ('A') side.

    Only H and A decide a game; any other code, null included, is a draw.
    """
    c = _col(ftr)
    win, loss = ("H", "A") if side == "H" else ("A", "H")
    return F.when(c == win, "W").when(c == loss, "L").otherwise("D")


def result_points(result: str | Column) -> Column:
    """Points of a W/D/L letter: W 3, D 1, anything else 0."""
    c = _col(result)
    return F.when(c == "W", WIN_POINTS).when(c == "D", DRAW_POINTS).otherwise(LOSS_POINTS).cast("int")


def home_win_label(ftr: str | Column = "FTR") -> Column:
    """1 when the code is exactly H, else 0 (null included)."""
    return F.when(_col(ftr) == "H", 1).otherwise(0).cast("int")


def goal_result(home_goals: str | Column, away_goals: str | Column) -> Column:
    """The result code the goals give: H, A or D; null if a count is missing."""
    h, a = _col(home_goals), _col(away_goals)
    return F.when(h > a, "H").when(h < a, "A").when(h == a, "D")


def parse_match_date(date: str | Column = "Date") -> Column:
    """Parse 'dd/MM/yyyy' or 'dd/MM/yy' text into a date.

    Two-digit years below 50 are 20yy, the others 19yy. Text that is not a
    valid calendar date gives null.
    """
    c = F.trim(_col(date))
    parts = F.regexp_extract(c, r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$", 0)
    day = F.regexp_extract(c, r"^(\d{1,2})/", 1)
    month = F.regexp_extract(c, r"^\d{1,2}/(\d{1,2})/", 1)
    year_text = F.regexp_extract(c, r"/(\d{2}|\d{4})$", 1)
    yy = year_text.cast("int")
    year = (F.when(F.length(year_text) == 4, yy)
            .when(yy < 50, yy + 2000).otherwise(yy + 1900))
    iso = F.format_string("%04d-%02d-%02d", year, month.cast("int"), day.cast("int"))
    return F.when(parts != "", F.try_to_date(iso, "yyyy-MM-dd"))
