"""Per-feed summaries of scored rows. A null ``feed_id`` is treated as a separate feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from featurelab.frames import aggregate
from featurelab.functions.sql import constant_array
from featurelab.operators.binning import QUANTILE_ACCURACY


def top_lines(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows with the highest ``margin`` for each model and feed, with their ``rank``.

    Spark applies the ``row_number`` limit within each task before the shuffle, so even a skewed feed shuffles at most
    ``top_n`` rows per task.
    """
    rank = "row_number() OVER (PARTITION BY model_id, feed_id ORDER BY margin DESC, line_id)"
    return scored.selectExpr(
        "model_id", "feed_id", "line_id", "margin", f"{rank} AS rank"
    ).where(f"rank <= {top_n}")


def prediction_quantiles(
    scored: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_lines`` and the named prediction quantiles for each model and feed. Only sketches are shuffled."""
    sketch = f"percentile_approx(prediction, {constant_array(quantiles.values(), 'DOUBLE')}, {QUANTILE_ACCURACY})"
    summaries = aggregate(
        scored, ["model_id", "feed_id"], n_lines="count(*)", quantiles=sketch
    )
    quantile_columns = (
        f"get(quantiles, {i}) AS {name}" for i, name in enumerate(quantiles)
    )
    return summaries.selectExpr("* EXCEPT (quantiles)", *quantile_columns)
