"""Activity bitmaps: one bit per day, with the as-of date in the most significant bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, datediff, lit, lpad, when

BITMAP_WIDTH = 32


def dates_to_bitmap(dates: Column, as_of: Column, width: int = BITMAP_WIDTH) -> Column:
    """Pack the dates in the ``width``-day window ending on ``as_of`` into a non-negative bigint."""
    if not 1 <= width <= 63:
        raise ValueError(f"a bitmap holds 1 to 63 days, not {width}")

    def set_bit(bitmap: Column, day: Column) -> Column:
        days_ago = datediff(as_of, day)
        bit = call_function("shiftleft", lit(1).cast("bigint"), width - 1 - days_ago)
        return when(days_ago.between(0, width - 1), bitmap.bitwiseOR(bit)).otherwise(
            bitmap
        )

    return aggregate(dates, lit(0).cast("bigint"), set_bit)


def active_within(
    bitmap: Column, days: int, skip: int = 0, width: int = BITMAP_WIDTH
) -> Column:
    """Check for any activity in a window of ``days`` days ending ``skip`` days before the as-of date."""
    mask = ((1 << days) - 1) << (width - skip - days)
    return bitmap.bitwiseAND(lit(mask)) != 0


def bitmap_digits(bitmap: Column, width: int = BITMAP_WIDTH) -> Column:
    """Format the bitmap as a binary string of ``width`` digits, most recent day first."""
    return lpad(F.bin(bitmap), width, "0")
