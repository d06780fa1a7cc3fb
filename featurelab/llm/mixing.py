"""Weighted mixing of data sources with exact word budgets.

Each source's documents are sampled in pseudo-random order until its word budget is reached. If the budget exceeds the
size of the source, sampling continues for additional epochs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from featurelab.errors import RequestError
from featurelab.frames import aggregate, collect_bounded, create_local_dataframe
from featurelab.llm.documents import NOT_SPACE, SPACE, select_id_and_text
from featurelab.llm.skew import range_totals, with_prefix_sum
from featurelab.sources import storage

MAX_SOURCES = 1_000_000

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Null is a valid source, and sources without a weight are excluded."""

    weights: Mapping[Source, float]
    n_words: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min([*self.weights.values(), self.n_words or 0, self.max_epochs]) < 0:
            raise RequestError(
                "the weights, size and epochs of a mix cannot be negative"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Allocate ``n_words`` (by default the total size of all sources) in proportion to the weights.

        Each source is capped at ``max_epochs`` times its size, and the excess is redistributed among the others.
        Processing sources in the order in which they reach their cap does this in a single pass.
        """
        weights = {
            source: Fraction(self.weights[source])
            for source in sizes
            if self.weights.get(source)
        }
        remaining_words = Fraction(
            sum(sizes.values()) if self.n_words is None else self.n_words
        )
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight,
                Fraction(self.max_epochs * sizes[source]),
            )
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def assign_weights_round_robin(
    docs: DataFrame, weights: Sequence[float]
) -> dict[Source, float]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    rows = collect_bounded(
        docs.select(col("source").cast("string")).distinct(), MAX_SOURCES, "sources"
    )
    sources = sorted(
        (row.source for row in rows), key=lambda source: (source is None, source)
    )
    return dict(zip(sources, cycle(weights)))


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the sampling plan for each row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``.

    All amounts are in words. ``taken`` includes repeats and sums to each source's rounded ``target``, with at most one
    partially sampled row per source. Null or blank texts have size 0, and duplicate rows count separately. The result
    is deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    plan = _allocate_word_budget(
        storage.checkpoint(_with_sampling_columns(docs, mix.seed).drop("row")), mix
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, repeating rows and truncating partial samples at a word boundary."""
    sampled_docs = _allocate_word_budget(
        _with_sampling_columns(docs, mix.seed), mix
    ).where("taken > 0")
    replicated = sampled_docs.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) AS words_left"
    )
    words = split("row.text", f"(?<={NOT_SPACE})(?={SPACE})")
    truncated_text = array_join(F.slice(words, 1, col("words_left").cast("int")), "")
    text = when(col("words_left") < col("size"), truncated_text).otherwise(
        col("row.text")
    )
    return replicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_sampling_columns(docs: DataFrame, seed: int) -> DataFrame:
    """Add the columns used for sampling, wrapping the source in an ``origin`` struct as a null-safe join key.

    ``random_key`` also hashes the text, so rows with null or duplicate ids are still ordered and evenly distributed.
    """
    origin = struct(col("source").cast("string").alias("source")).alias("origin")
    projected = select_id_and_text(docs, origin, struct("*").alias("row"))
    word_count = regexp_count("text", lit(f"{NOT_SPACE}+")).cast("bigint")
    return projected.withColumns(
        {"size": word_count, "random_key": xxhash64(lit(seed), "doc_id", "text")}
    ).drop("text")


def _allocate_word_budget(docs: DataFrame, mix: MixConfig) -> DataFrame:
    totals = range_totals(docs, "origin", "size")
    sizes = dict(
        collect_bounded(
            aggregate(totals, ["origin.source"], size="sum(total)"),
            MAX_SOURCES,
            "sources",
        )
    )
    budgets = create_local_dataframe(
        docs.sparkSession,
        [
            ((source,), sizes[source], float(target), round(target))
            for source, target in mix.targets(sizes).items()
        ],
        "origin struct<source: string>, source_size bigint, target double, budget bigint",
    )
    joined = with_prefix_sum(docs, totals, "origin", "size", "doc_id", "size").join(
        broadcast(budgets), "origin"
    )
    full_epoch_words = "budget DIV source_size * size"
    partial_epoch_words = "greatest(0, least(size, budget % source_size - sum_before))"
    return joined.withColumn(
        "taken", expr(f"if(size = 0, 0, {full_epoch_words} + {partial_epoch_words})")
    )
