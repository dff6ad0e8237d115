"""Column expressions for ranks and page numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropsift.schemas import RANK_TYPE

# The smallest magnitude that overflows the stored rank type.
RANK_LIMIT = 10.0 ** (RANK_TYPE.precision - RANK_TYPE.scale)
MAX_PAGE_NUMBER = 65535


def to_stored_rank(rank: Column) -> Column:
    """Cast a number or numeric string to three decimals, rounding half away from zero. Return null on overflow."""
    return rank.try_cast(RANK_TYPE)


def is_valid_rank(rank: Column) -> Column:
    """Check that a floating-point rank is finite and positive. Spark sorts NaN above infinity, so NaN fails too."""
    return (rank > 0) & (rank < float("inf"))


def parse_rank(text: Column) -> Column:
    """Parse the rank from a listing cell. Return null for invalid values such as ``n/a`` and ``2,5``."""
    return F.when(text.rlike(r"\A[0-9]{1,15}(\.[0-9]{1,3})?\z"), to_stored_rank(text))


def page_number(text: Column) -> Column:
    """Parse a pager button's page number. ``+7`` and ``007`` are valid; `` 9``, ``-1`` and words return null."""
    number = text.try_cast("int")
    return F.when(text.rlike(r"\A\+?[0-9]+\z") & (number <= MAX_PAGE_NUMBER), number)
