"""Sample valid lines uniformly while parsing little more than the sample itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from featurelab.sources.lines import IS_VALID
from featurelab.sources.storage import checkpoint

# Oversample to allow for invalid lines, and multiply the sampling fraction by GROWTH_FACTOR if a sample is too small.
OVERSAMPLING_FACTOR = 1.25
GROWTH_FACTOR = 4


def sample_valid_lines(
    lines_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` parsed valid lines, or all valid lines if there are fewer.

    Each line gets a sampling key from the hash of its id, so task retries are deterministic. The valid lines with the
    lowest keys are selected. Lines whose key exceeds the sampling fraction are filtered out before parsing. If too few
    valid lines remain, sampling is repeated with a larger fraction.
    """
    sampling_key = xxhash64("line_id", lit(seed)) / 2.0**64 + 0.5
    fraction = OVERSAMPLING_FACTOR * size / max(lines_df.count(), 1)
    while True:
        sampled_df = checkpoint(
            parse(lines_df.where(sampling_key <= fraction)).where(IS_VALID).drop("line")
        )
        n_sampled = sampled_df.count()
        if n_sampled > size:
            return sampled_df.orderBy(sampling_key, "line_id").limit(size)
        if n_sampled == size or fraction >= 1:
            return sampled_df
        fraction *= GROWTH_FACTOR
