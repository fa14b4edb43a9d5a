"""Exponential smoothing of unevenly spaced measurements, without walking through a city's series in one task.

Each smoothed value is ``w * previous + (1 - w) * temperature``, where ``w`` is what the time since the
previous measurement leaves of the memory. Unrolled, that is the sum of every measurement's *share*,
``(1 - w) * temperature``, faded by its age. Scaled to a common starting time, the shares just add up.

So time is cut into *slices* of two half-lives, or two hours if that is less, which are summed in parallel. A pass
over one row per slice finds what each inherits. The common starting time moves on with every *era*, before the
scale overflows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, MICROS_PER_SECOND
from skyledger.operators.series import measurements

_HALF_LIVES_PER_SLICE = 2
_MAX_SLICE_MICROS = 2 * HOUR * MICROS_PER_SECOND

# Within an era, shares are scaled up by at most 2 ** 256, which a double holds with room to spare.
# Whatever is more than an era old has faded by that factor, and so is sixty digits below a double's precision.
_HALF_LIVES_PER_ERA = 256


@dataclass(frozen=True)
class _ExponentialDecay:
    """How fast measurements fade. All times are in microseconds."""

    half_life: float

    @property
    def slice_length(self) -> int:
        return min(math.ceil(self.half_life * _HALF_LIVES_PER_SLICE), _MAX_SLICE_MICROS)

    @property
    def era_length(self) -> int:
        return self.slice_length * round(
            self.half_life * _HALF_LIVES_PER_ERA / self.slice_length
        )

    def left_after(self, elapsed: Column | int) -> Column:
        return F.pow(0.5, F.lit(elapsed) / self.half_life)

    def share(self, temperature: str, at: str, previous_at: Column) -> Column:
        """A measurement's share, scaled to the start of its era. A city's first one has nothing before it."""
        remembered = F.zeroifnull(self.left_after(F.col(at) - previous_at))
        return (
            (1 - remembered)
            * F.col(temperature)
            / self.left_after(F.col(at) - F.col("era"))
        )


def smoothed_temperature(raw: DataFrame, half_life_hours: float = 1.0) -> DataFrame:
    """Each measurement with its ``smoothed`` value, under a memory that halves every ``half_life_hours``."""
    if half_life_hours <= 0:
        raise ValueError("half_life_hours must be positive")
    memory = _ExponentialDecay(half_life_hours * HOUR * MICROS_PER_SECOND)
    at = F.unix_micros("api_timestamp")
    starts = {
        "slice": at - F.pmod(at, F.lit(memory.slice_length)),
        "era": at - F.pmod(at, F.lit(memory.era_length)),
    }
    in_slice = Window.partitionBy("city", "era", "slice").orderBy("at")
    previous_at = F.lag("at").over(in_slice)
    share = F.when(
        previous_at.isNotNull(), memory.share("temperature", "at", previous_at)
    ).otherwise(0.0)
    # The join's keys are never null. Saying so here makes its two sides alike, so that they share their shuffles.
    timed = (
        measurements(raw)
        .withColumns({"at": at, **starts})
        .filter(F.isnotnull("era") & F.isnotnull("slice"))
    )
    shares = timed.withColumn("share", share)
    smoothed = (F.col("inherited") + F.col("own")) * memory.left_after(
        F.col("at") - F.col("era")
    )
    return (
        shares.withColumn(
            "own",
            F.sum("share").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .join(_slice_initial_states(shares, memory), ["city", "era", "slice"], "left")
        .select(
            "city",
            F.timestamp_micros("at").alias("api_timestamp"),
            "temperature",
            smoothed.alias("smoothed"),
        )
    )


def _slice_initial_states(shares: DataFrame, memory: _ExponentialDecay) -> DataFrame:
    """What each slice starts from: all earlier shares, and its own first, which depends on the slice before."""
    city = Window.partitionBy("city")
    earlier_in_era = (
        Window.partitionBy("city", "era")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    era_before = city.orderBy("era").rangeBetween(-memory.era_length, -1)
    whole_slices = F.sum(F.col("first_share") + F.col("other_shares"))
    from_this_era = F.zeroifnull(whole_slices.over(earlier_in_era))
    from_era_before = F.zeroifnull(whole_slices.over(era_before)) * memory.left_after(
        memory.era_length
    )
    return (
        shares.groupBy("city", "era", "slice")
        .agg(
            F.min_by("temperature", "at").alias("first_temp"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.sum("share").alias("other_shares"),
        )
        .withColumn(
            "first_share",
            memory.share(
                "first_temp", "first_at", F.lag("last_at").over(city.orderBy("slice"))
            ),
        )
        .select(
            "city",
            "era",
            "slice",
            (F.col("first_share") + from_this_era + from_era_before).alias("inherited"),
        )
    )
