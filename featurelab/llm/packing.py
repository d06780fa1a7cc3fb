"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from featurelab.errors import InputError, RequestError
from featurelab.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from featurelab.llm.bin_plan import SlotRange, plan_bins
from featurelab.llm.documents import select_id_and_text
from featurelab.llm.memory import releases_memory, limit_python_batches
from featurelab.llm.skew import range_totals, with_prefix_sum
from featurelab.llm.tokenizing import Tokenizer
from featurelab.llm.words import parent_indices, concat_ranges, prefix_sums
from featurelab.sources import storage

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, a zero-based index (``piece``) and token offset (``start``) within the document, a
    ``length``, and token ``ids`` encoded as little-endian uint32. A null or empty text yields one chunk containing only
    ``eos_id``. Duplicate rows, such as those from a second epoch of a mix, each produce their own chunks.
    """
    if capacity < 1:
        raise RequestError("a sequence must hold at least one token")

    @releases_memory
    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in tokenizer.encode(batches):
            n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), n_tokens.cumsum(), eos_id
            ).astype(TOKEN_ID_DTYPE, copy=False)
            n_chunks = n_tokens // capacity + 1
            doc_idx = parent_indices(n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(capacity, n_tokens[doc_idx] + 1 - chunk_idx * capacity)
            buffers = [
                None,
                pa.py_buffer(prefix_sums(lengths * TOKEN_ID_DTYPE.itemsize)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_idx), buffers
                    ).cast(pa.binary()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and ``offset``, both contiguous from 0.

    Other columns are preserved. The packing is planned globally from a histogram of chunk lengths (see ``bin_plan``),
    and each chunk is assigned a slot by its rank among chunks of the same length. Ranking by hash randomizes documents
    across sequences. Raises ``InputError`` if a length is null or outside the range 1 to ``capacity``.

    The input position substitutes for null ids and breaks ties, so ranks are deterministic across task retries.
    """
    rows = chunks.select(
        struct("*").alias("row"),
        "length",
        monotonically_increasing_id().alias("position"),
    )
    random_key = expr(
        "xxhash64(row.doc_id, row.piece, if(row.doc_id IS NULL, position, NULL))"
    )
    with limit_python_batches(chunks.sparkSession):
        rows = storage.checkpoint(
            rows.withColumns({"random_key": random_key, "one": lit(1)})
        )
    totals = range_totals(rows, "length", "one")
    counts = dict(
        collect_bounded(
            aggregate(totals, ["length"], n="sum(total)"), capacity, "lengths of pieces"
        )
    )
    if not all(length in range(1, capacity + 1) for length in counts):
        raise InputError(f"the length of a piece must be from 1 to {capacity}")
    plan = plan_bins(counts, capacity)
    slots = create_local_dataframe(
        chunks.sparkSession,
        plan,
        ", ".join(f"{name} bigint" for name in SlotRange._fields),
    )
    ranked = with_prefix_sum(
        rows, totals, "length", "one", "row.doc_id", "row.piece", "position"
    )
    join_condition = expr(
        "length = size AND first_rank <= sum_before AND sum_before < end_rank"
    )
    packed = col("row").withField(
        "sequence_id", expr("first_bin + (sum_before - first_rank) DIV per_bin")
    )
    packed = packed.withField(
        "offset", expr("first_offset + (sum_before - first_rank) % per_bin * length")
    )
    return (
        ranked.join(broadcast_if_small(slots, len(plan)), join_condition)
        .select(packed.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sequences = aggregate(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
