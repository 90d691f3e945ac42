"""Interval joins for keys with too many periods to compare pairwise.

Time is divided into aligned blocks of 1, 16, 256, ... seconds, as in a segment tree. A period is
the union of a few dozen blocks, and a timestamp falls in one block of each size. Periods are
pre-aggregated per block, so a timestamp needs one lookup per size, however many periods contain it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest blocks span 35,000 years, so about seventeen of them cover the full timestamp range.
_LEVELS_SQL = "explode(sequence(0, 40, 4)) AS _shift"


def join_period_totals(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    event_second: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    """Join each event to `aggs` over the periods of its key that contain it, as up to eleven partial aggregates.

    `event_second` is the event time in epoch seconds. A period runs from `first_second` to
    `last_second`, inclusive. Each period contributes to one of an event's rows; the caller must merge them.
    """

    def period_contains(block: str, shift: str) -> str:
        return f"shiftleft({block}, {shift}) >= first_second AND shiftleft({block} + 1, {shift}) <= last_second + 1"

    first_block = "shiftright(first_second, _shift)"
    last_block = "shiftright(last_second, _shift)"
    boundary_blocks = f"array_union(sequence({first_block}, {first_block} + 15), sequence({last_block} - 15, {last_block}))"
    block_key = [*keys, "_shift", "_block"]
    blocks = (
        periods.selectExpr("*", _LEVELS_SQL)
        .where("shiftleft(1L, _shift) <= last_second - first_second + 1")
        .selectExpr("*", f"explode({boundary_blocks}) AS _block")
        .where(
            f"{period_contains('_block', '_shift')} AND NOT ({period_contains('shiftright(_block, 4)', '_shift + 4')})"
        )
        .groupBy(*block_key)
        .agg(*aggs)
    )
    lookups = events.selectExpr("*", _LEVELS_SQL).withColumn(
        "_block", F.call_function("shiftright", event_second, "_shift")
    )
    return lookups.join(blocks, block_key).drop("_shift", "_block")


def build_overlap_join_sides(
    periods: DataFrame, start_col: str, end_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the start and span sides of an overlap join, keyed by `time_block`. No period may end before it starts.

    When two periods overlap, one starts within the other, and that start matches that span in exactly
    one block. A span maps to at most two blocks, of one to four times its own length, so periods far
    apart in time are never compared. A start maps to one block of each size in use (at most 24).
    """
    start_second = f"unix_seconds({start_col})"
    end_second = f"unix_seconds({end_col})"
    with_shift = periods.selectExpr(
        "*", f"int(2 * ceil(log(4, {end_second} - {start_second} + 1))) AS _shift"
    )
    shifts = F.lit(
        [shift for (shift,) in with_shift.select("_shift").distinct().collect()]
    ).cast("array<int>")

    def explode_blocks(df: DataFrame, last_second: str) -> DataFrame:
        block_ids = F.explode(
            F.expr(
                f"sequence(shiftright({start_second}, _shift), shiftright({last_second}, _shift))"
            )
        )
        return df.withColumn("_block", block_ids).select(
            *periods.columns, F.expr("_block * 64 + _shift AS time_block")
        )

    return explode_blocks(
        periods.withColumn("_shift", F.explode(shifts)), start_second
    ), explode_blocks(with_shift, end_second)
