"""Run a step in sequential batches (waves) when its shuffles are many times larger than its input and output."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kinrec.sources.scratch import materialize_parts

VALUES_PER_WAVE = 50_000_000
# Every wave rescans the step's input, so the wave count must not keep growing with the input size.
MAX_WAVES = 8

# Takes key column names and returns a predicate that selects the rows of the current wave.
WavePredicate = Callable[..., Column]


def wave_count(values: float) -> int:
    """Return the number of waves for a step that shuffles roughly ``values`` rows or array elements."""
    return min(max(math.ceil(values / VALUES_PER_WAVE), 1), MAX_WAVES)


def run_in_waves(step: Callable[[WavePredicate], DataFrame], waves: int) -> DataFrame:
    """Hash-partition the keys into waves, run ``step`` once per wave and union the results.

    Each wave's shuffle files are cleaned up before the next wave starts. The step's inputs should be materialised.
    With a single wave, the result is returned unevaluated.
    """
    if waves == 1:
        return step(lambda *keys: lit(True))

    def run_wave(index: int) -> DataFrame:
        return step(
            lambda *keys: pmod(
                xxhash64(*(col(key).cast("string") for key in keys)), waves
            )
            == index
        )

    return run_numbered_waves(run_wave, waves)


def run_numbered_waves(step: Callable[[int], DataFrame], waves: int) -> DataFrame:
    """Run ``step`` as ``run_in_waves`` does, but pass it the wave index so that it can select its own keys."""
    return step(0) if waves == 1 else materialize_parts(map(step, range(waves)))
