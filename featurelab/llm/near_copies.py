"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Edges are found by querying R-trees of count vectors and verifying the candidates (see ``count_tree``). A corpus does
not fit in one tree, so the sets are partitioned into small tiles with one tree each. This module routes each set to
the few tiles that can contain a match:

1. Deduplicate identical sets, and prune those with too many unique shingles to match any other set.
2. Build a prefix of the rarest shingles of each remaining set. Two sets can only match if their prefixes overlap
   (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
3. Assign each family (a group of likely matches) to the same tile, and search within it.
4. Search across tiles for sets that have overlapping prefixes but are still in different components.

Step 3 connects a large family in linear time. Step 4 makes the result exact. It is only quadratic when many sets all
have similarities just below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from featurelab.errors import RequestError
from featurelab.frames import aggregate, broadcast_if_small
from featurelab.llm.components import connected_components
from featurelab.llm.count_tree import EDGE_SCHEMA, find_similarity_edges
from featurelab.llm.documents import clean_text, document_key, select_one_row_per_key
from featurelab.llm.memory import releases_memory, limit_python_batches
from featurelab.llm.skew import salted_join
from featurelab.llm.staging import Stage, staging
from featurelab.llm.words import TokenizedTexts, list_array, prefix_sums, slice_batches
from featurelab.sources import storage

SETS_PER_TILE = 128

# A set cannot match if more than 1 - threshold of its shingles are unique to it. The first pass samples that fraction
# of the hash space times this margin, which is enough to prune most such sets. The second pass prunes the rest.
SCREEN_MARGIN = Fraction(3, 2)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    Text is ASCII-lowercased and split on whitespace. A text shorter than ``width`` words forms a single shingle. Null
    or blank texts have no shingles and match nothing, not even each other. Shingles are compared as 64-bit hashes.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise RequestError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a rational number, so that a similarity of exactly 4/5 meets a threshold of 0.8."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def group_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` is the smallest id with an
    identical shingle set. Either may be the row's own id, and null ids sort last. Duplicate rows get the same result.
    """
    return _find_duplicate_groups(docs, likeness).select(
        "document.doc_id", "n_shingles", "component_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, breaking ties by the lowest text hash."""
    min_id_rows = _find_duplicate_groups(docs, likeness).where(
        "document.doc_id <=> component_id"
    )
    keys = aggregate(
        min_id_rows, ["component_id", "mark"], text_hash="min(document.text_hash)"
    )
    return select_one_row_per_key(
        docs,
        document_key(),
        keys.selectExpr("(component_id AS doc_id, text_hash) AS key"),
    )


def find_similar_pairs(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of ``group_near_copies`` classes as ``class_id``, ``other_id`` and ``similarity``.

    ``other_id`` is the larger id. A group of n near duplicates yields up to n^2 / 2 pairs, so prefer components when
    they are sufficient.
    """
    with staging(docs.sparkSession) as stage, limit_python_batches(docs.sparkSession):
        join = _SimilarityJoin(docs, likeness, stage, every_link=True)
        edges = join.search_at_home().unionByName(
            join.search_away(join.homes.withColumn("component", col("node")))
        )
        ids = stage(join.classes.join(join.sets, "content").select("node", "class_id"))
        edges = edges.join(ids.toDF("node", "one_id"), "node").join(
            ids.toDF("other", "other_id"), "other"
        )
        pair_exprs = [
            "least(one_id, other_id) AS class_id",
            "greatest(one_id, other_id) AS other_id",
            "similarity",
        ]
        return storage.checkpoint(edges.selectExpr(*pair_exprs).distinct())


def _find_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each row to a component and a class.

    With null or duplicate ids, several components can share a ``component_id``; ``mark`` distinguishes them.
    """
    with staging(docs.sparkSession) as stage, limit_python_batches(docs.sparkSession):
        join = _SimilarityJoin(docs, likeness, stage, every_link=False)
        components = connected_components(_to_star_edges(join.search_at_home()), stage)
        cross_tile_edges = stage(
            _to_star_edges(join.search_away(_with_component(join.homes, components)))
        )
        if not cross_tile_edges.isEmpty():
            components = connected_components(cross_tile_edges.union(components), stage)

        members = _with_component(join.sets.select("node", "content"), components).join(
            join.classes, "content"
        )
        members = stage(members.select("content", "node", "component", "class_id"))
        component_stats = stage(
            aggregate(
                members, ["component"], component_id="min(class_id)", n_sets="count(*)"
            )
        )
        members = salted_join(
            members, component_stats, "component", count="n_sets", spread="node"
        )
        classes = stage(
            join.classes.join(
                members.select("content", "component", "component_id"),
                "content",
                "left",
            )
        )
        rows = salted_join(
            join.rows, classes, "content", count="n_rows", spread="document"
        )
        return storage.checkpoint(
            rows.selectExpr(
                "document",
                "content.size AS n_shingles",
                "if(content.size = 0, document.doc_id, coalesce(component_id, class_id)) AS component_id",
                "if(content.size = 0, document.doc_id, class_id) AS class_id",
                "if(content.size = 0, document.text_hash, coalesce(component, content.hash)) AS mark",
            )
        )


def _to_star_edges(edges: DataFrame) -> DataFrame:
    """Connect both endpoints of each edge directly to its component, flattening paths within a tile."""
    return edges.selectExpr("explode(array(node, other)) AS node", "component AS other")


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _assign_candidate_tiles(postings: DataFrame) -> DataFrame:
    """Pair each set outside a shingle's ``largest`` component with the tiles where another component has that shingle.

    A shingle's ``n_guests`` probe sets are salted into tile-sized buckets to spread a hot shingle over many tasks.
    """
    postings = postings.withColumn(
        "n_parties", ceil(col("n_guests") / SETS_PER_TILE).cast("int")
    )
    probes = postings.where("component <> largest").selectExpr(
        "shingle",
        "leads",
        "pmod(hash(node), n_parties) AS party",
        "node",
        "component",
        "tile AS home",
    )
    agg_exprs = {"low": "min(component)", "high": "max(component)", "led": "max(leads)"}
    tiles = aggregate(postings, ["shingle", "tile", "n_parties"], **agg_exprs)
    tiles = tiles.withColumn(
        "leads", expr("explode(if(led, array(true, false), array(true)))")
    )
    tiles = tiles.withColumn("party", expr("explode(sequence(0, n_parties - 1))"))
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows and could trigger a broadcast.
    joined = probes.join(tiles.hint("merge"), ["shingle", "leads", "party"])
    return joined.where(
        "tile <> home AND (low <> component OR high <> component)"
    ).select("tile", "node", "component")


def _max_unshared_shingles(size: str, min_overlap: Fraction) -> Column:
    """Return the maximum number of unshared shingles a set can have while sharing the fraction ``min_overlap``."""
    return expr(
        f"{size} * {min_overlap.denominator - min_overlap.numerator} DIV {min_overlap.denominator}"
    )


def _shingle_documents(
    texts: DataFrame, width: int, sample_fraction: Fraction
) -> DataFrame:
    """Return each ``document`` with its ``content`` (size and hash of its shingle set) and sampled ``shingles``.

    The sample contains the shingles in the lowest ``sample_fraction`` of the hash space.
    """
    max_hash = np.uint64(min(sample_fraction, 1) * (2**64 - 1) // 1)

    @releases_memory
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = TokenizedTexts.of(
                pc.ascii_lower(batch["text"])
            ).shingle_sets(width)
            hashes = np.diff(prefix_sums(shingles, np.uint64)[offsets]).view(np.int64)
            sample_idx = np.flatnonzero(shingles <= max_hash)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "content": pa.StructArray.from_arrays(
                        [np.diff(offsets), hashes], ["size", "hash"]
                    ),
                    "shingles": list_array(
                        shingles[sample_idx].view(np.int64),
                        np.searchsorted(sample_idx, offsets),
                    ),
                }
            )

    document_type = "struct<doc_id: bigint, text_hash: bigint>"
    content_type = "struct<size: bigint, hash: bigint>"
    return texts.mapInArrow(
        shingle_batches,
        f"document {document_type}, content {content_type}, shingles array<bigint>",
    )


class _SimilarityJoin:
    """Staged intermediate tables for a similarity join.

    ``rows``      each ``document`` and its ``content``
    ``classes``   each distinct content with its ``class_id`` and ``n_rows``
    ``sets``      the contents that pass screening, with a ``node`` id and all their ``shingles``
    ``homes``     the nodes left after prefix filtering, with their ``prefix``, ``tile`` and family's ``next_tile``
    """

    def __init__(
        self,
        docs: DataFrame,
        likeness: SimilarityConfig,
        stage: Stage,
        every_link: bool,
    ):
        self.threshold = likeness.fraction
        self.stage = stage
        self.every_link = every_link
        texts = docs.select(
            document_key().alias("document"), clean_text().alias("text")
        )
        sampled = stage(
            _shingle_documents(
                texts, likeness.width, SCREEN_MARGIN * (1 - self.threshold)
            )
        )
        self.rows = sampled.drop("shingles")
        self.classes = stage(
            aggregate(
                self.rows,
                ["content"],
                class_id="min(document.doc_id)",
                n_rows="count(*)",
            )
        )
        candidates = self.classes.where("content.size > 0").join(
            self._loners(sampled), "content", "left_anti"
        )
        ids = stage(candidates.select("class_id"))
        texts = texts.join(
            broadcast_if_small(ids, ids.count()),
            expr("document.doc_id <=> class_id"),
            "left_semi",
        )
        sets = (
            _shingle_documents(texts, likeness.width, Fraction(1))
            .drop("document")
            .dropDuplicates(["content"])
        )
        self.sets = stage(sets.withColumn("node", monotonically_increasing_id()))
        self.homes = stage(self._tiled(stage(self._prefixes())))

    def search_at_home(self) -> DataFrame:
        """Index each set in its own tile, and probe both that tile and its family's next tile."""
        tile_expr = "explode(array_distinct(array(tile, next_tile))) AS tile"
        probes = self.homes.selectExpr(
            "node", "node AS component", "tile AS home", tile_expr, "0 AS shift"
        )
        return self._search(
            probes.selectExpr(
                "* EXCEPT (home)", "tile = home AS indexed", "true AS searching"
            )
        )

    def search_away(self, nodes: DataFrame) -> DataFrame:
        """Run the cross-tile searches needed to find all edges between the components of ``nodes``.

        A hot tile's probes are salted into buckets (``shift``), each with its own copy of the tile's tree.
        """
        nodes = self.stage(nodes)
        probes = self.stage(self._visits(nodes))
        n_buckets_expr = f"int(ceil(count(*) / {SETS_PER_TILE}))"
        tiles = self.stage(
            aggregate(probes, ["tile"], n_visits="count(*)", n_shifts=n_buckets_expr)
        )
        probe_side = salted_join(
            probes, tiles, "tile", count="n_visits", spread="node"
        ).selectExpr(
            "tile",
            "pmod(hash(node, tile), n_shifts) AS shift",
            "node",
            "component",
            "false AS indexed",
        )
        build_side = nodes.join(tiles, "tile").selectExpr(
            "tile",
            "explode(sequence(0, n_shifts - 1)) AS shift",
            "node",
            "component",
            "true AS indexed",
        )
        return self._search(
            probe_side.unionByName(build_side).withColumn("searching", ~col("indexed"))
        )

    def _search(self, assignments: DataFrame) -> DataFrame:
        """Build and query one tree per (``tile``, ``shift``) group."""
        threshold = self.threshold
        every_link = self.every_link
        tiles = assignments.join(self.sets.select("node", "shingles"), "node").groupBy(
            "tile", "shift"
        )
        return tiles.applyInArrow(
            lambda sets: find_similarity_edges(sets, threshold, every_link),
            from_arrow_schema(EDGE_SCHEMA),
        )

    def _loners(self, sampled: DataFrame) -> DataFrame:
        """Return the contents with too many unique shingles to match any other.

        An aggregation identifies the set that contains each unique shingle, which avoids a join on hot shingles.
        """
        postings = sampled.selectExpr("content.*", "explode(shingles) AS shingle")
        shingle_stats = aggregate(
            postings,
            ["shingle"],
            size="min(size)",
            hash="min(hash)",
            last_hash="max(hash)",
        )
        unique_counts = aggregate(
            shingle_stats.where("hash = last_hash"), ["size", "hash"], n_own="count(*)"
        )
        return unique_counts.where(
            col("n_own") > _max_unshared_shingles("size", self.threshold)
        ).selectExpr("(size, hash) AS content")

    def _prefixes(self) -> DataFrame:
        """Compute each set's ``prefix`` (its rarest shingles, excluding those unique to it) and ``family``.

        If two sets match, the larger set's prefix contains one of the first ``n_leading`` shingles of the smaller
        set's prefix. The family is the mode of the minimum node id over the set's shared shingles.
        """
        postings = self.sets.selectExpr(
            "node", "content.size", "explode(shingles) AS shingle"
        )
        shared = self.stage(
            aggregate(
                postings, ["shingle"], n_sets="count(*)", holder="min(node)"
            ).where("n_sets > 1")
        )
        ranked = aggregate(
            salted_join(postings, shared, "shingle", count="n_sets", spread="node"),
            ["node", "size"],
            by_rarity="sort_array(collect_list((n_sets, shingle))).shingle",
            family="mode(holder)",
        )
        n_unique = col("size") - array_size("by_rarity")
        n_prefix = _max_unshared_shingles("size", self.threshold) + 1 - n_unique
        n_leading = (
            _max_unshared_shingles("size", 2 * self.threshold / (1 + self.threshold))
            + 1
            - n_unique
        )
        prefix = F.slice("by_rarity", 1, n_prefix.cast("int"))
        return ranked.where(n_prefix > 0).select(
            "node", "family", prefix.alias("prefix"), n_leading.alias("n_leading")
        )

    def _tiled(self, prefixes: DataFrame) -> DataFrame:
        """Assign sets to tiles by family.

        Small families share tiles. Large ones are hashed into buckets, which ``next_tile`` links as a binary tree.
        """
        n_tiles = max(1, math.ceil(prefixes.count() / SETS_PER_TILE))
        family_sizes = self.stage(aggregate(prefixes, ["family"], n_sets="count(*)"))
        bucket_expr = f"pmod(hash(node), ceil(n_sets / {SETS_PER_TILE}))"
        return salted_join(
            prefixes, family_sizes, "family", count="n_sets", spread="node"
        ).selectExpr(
            "node",
            "prefix",
            "n_leading",
            f"pmod(hash(family) + {bucket_expr}, {n_tiles}) AS tile",
            f"pmod(hash(family) + {bucket_expr} DIV 2, {n_tiles}) AS next_tile",
        )

    def _visits(self, nodes: DataFrame) -> DataFrame:
        """Return the other tiles that each set must probe.

        These are the tiles where its prefix overlaps a prefix from another component, on a shingle that is leading in
        at least one of them. Only one side of a pair needs to probe, so each shingle's largest component is skipped.
        """
        postings = nodes.selectExpr("*", "posexplode(prefix) AS (rank, shingle)")
        postings = postings.selectExpr(
            "shingle", "node", "component", "tile", "rank < n_leading AS leads"
        )
        component_counts = aggregate(
            postings, ["shingle", "component"], n_sets="count(*)", leads="max(leads)"
        )
        shared_shingles = aggregate(
            component_counts,
            ["shingle"],
            n_sets="sum(n_sets)",
            n_guests="sum(n_sets) - max(n_sets)",
            largest="max((n_sets, component)).component",
            is_contested="count(*) > 1 AND max(leads)",
        )
        shared_shingles = self.stage(shared_shingles.where("is_contested"))
        postings = self.stage(
            salted_join(
                postings, shared_shingles, "shingle", count="n_sets", spread="node"
            )
        )
        return _assign_candidate_tiles(postings).distinct()
