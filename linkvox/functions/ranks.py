"""Column expressions for PageRank scores and rank listings."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Amount = TypeVar("Amount", Column, float)

SIGNIFICANT_DIGITS = 10

# Matches a rank listing line such as (4.25E-6,Name). The name is unquoted and extends to the final parenthesis.
_RANK_LINE_PATTERN = r"(?s)\A\((\d+\.\d+(?:E-\d+)?),(.+)\)\z"


def compute_next_rank(
    incoming: Amount, teleport: Amount, dangling_mass: float, damping: float
) -> Amount:
    """Compute the next PageRank of a page or set of pages: incoming link contributions plus its teleport share.

    The random surfer teleports with probability 1 - `damping`, and always teleports from a dangling page.
    """
    return (1 - damping + damping * dangling_mass) * teleport + damping * incoming


def round_rank(rank: Column) -> Column:
    """Round `rank` to ten significant digits so that floating-point summation order does not affect ties."""
    scale = F.pow(
        F.lit(10.0),
        F.least(SIGNIFICANT_DIGITS - 1 - F.floor(F.log10(rank)), F.lit(300)),
    )
    return F.when(rank > 0, F.rint(rank * scale) / scale).otherwise(rank)


def ranking_sort_order(score: Column | str, name_col: str = "page") -> list[Column]:
    """Return the sort order for all top-N lists: score descending, with ties broken by name descending."""
    return [F.desc(score), F.desc(name_col)]


def format_rank_line(rank: Column, page: Column) -> Column:
    """Format a line as `(rank,page)`, using scientific notation below 0.001. The rank round-trips exactly."""
    rank_str = F.when(rank >= 1e7, F.format_string("%.10f", rank)).otherwise(
        rank.cast("string")
    )
    return F.concat(F.lit("("), rank_str, F.lit(","), page, F.lit(")"))


def is_rank_line(line: Column) -> Column:
    """Check whether a line has the form `(rank,page)` with a finite, non-negative rank."""
    return line.rlike(_RANK_LINE_PATTERN)


def parse_rank(line: Column) -> Column:
    """Parse the rank from a listing line."""
    return F.regexp_extract(line, _RANK_LINE_PATTERN, 1).try_cast("double")


def parse_ranked_page(line: Column) -> Column:
    """Parse the page name from a listing line."""
    return F.regexp_extract(line, _RANK_LINE_PATTERN, 2)
