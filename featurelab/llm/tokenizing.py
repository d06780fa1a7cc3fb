"""Run a pretrained tokenizer in Spark tasks."""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from featurelab.errors import RequestError
from featurelab.llm.words import list_array, slice_batches, utf8_bytes

LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
IDS = pa.list_(pa.uint32())

SLICE_BYTES = 1 << 22
MEMO_BYTES = 1 << 26

LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast tokenizer for use in Spark tasks. It does not add special tokens, truncate or pad.

    ``version`` is a digest of the tokenizer file and the library version.
    """

    version: str
    shipment: Broadcast

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        by_words: bool = False,
    ) -> Tokenizer:
        """Load a tokenizers ``.json`` or sentencepiece ``.model`` file, by default from ``$TOKENIZER_DIR``.

        With ``by_words``, each worker encodes a word once and caches the result, which is several times faster. The
        token IDs are identical if the tokenizer always splits at word ends, before whitespace or punctuation, and
        does not special-case the start of a text. Byte-level BPE without a prefix space meets both conditions.
        """
        path = Path(os.getenv("TOKENIZER_DIR", "") if folder is None else folder, name)
        if path.suffix not in LIBRARIES or (by_words and path.suffix != ".json"):
            raise RequestError(
                f"{name}: a tokenizer is a .json file, or a .model file that is not used by words"
            )
        definition = path.read_bytes()
        version = hashlib.sha256(
            LIBRARIES[path.suffix].__version__.encode() + definition
        ).hexdigest()
        return cls(
            version,
            spark.sparkContext.broadcast(
                {"recipe": (path.suffix, definition, by_words)}
            ),
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices paired with the token IDs of their ``text`` column. Runs inside a task."""
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the encoder and its cache.
        worker_state = self.shipment.value
        for batch in slice_batches(batches, SLICE_BYTES):
            if "encoder" not in worker_state:
                worker_state["encoder"] = make_encoder(*worker_state["recipe"])
            yield batch, worker_state["encoder"](batch["text"])


def make_encoder(suffix: str, definition: bytes, by_words: bool) -> Encoder:
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: pa.array(
            processor.encode(texts.to_pylist(), num_threads=1), IDS
        )

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_words:
        reserved_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return CachingWordEncoder(_word_encoder(tokenizer), reserved_chars)

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], IDS)

    return encode


def _word_encoder(tokenizer: tokenizers.Tokenizer) -> Encoder:
    """Build a word encoder with a fast path that passes plain Latin words directly to the model.

    This skips normalisation and pre-tokenization, which dominate the per-word cost. The tokenizer is probed for its
    character mapping and to check that it does not split such words.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    char_map = {
        ord(character): "".join(pre_tokenize(character))
        for character in " " + LATIN_LETTERS
    }
    probe = " " + LATIN_LETTERS + LATIN_LETTERS[::-1]
    tokenize = tokenizer.model.tokenize
    supports_fast_path = pre_tokenize(probe) == [probe.translate(char_map)]

    def encode_word(word: str, is_plain: bool) -> list[int]:
        if is_plain and supports_fast_path:
            return [token.id for token in tokenize(word.translate(char_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    def encode(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^ ?[{LATIN_LETTERS}]+$")
        return pa.array(
            map(encode_word, np.asarray(words), np.asarray(is_plain).tolist()), IDS
        )

    return encode


class CachingWordEncoder:
    """Encodes texts word by word, tokenizing only cache misses. The cache is limited to ``MEMO_BYTES``."""

    def __init__(self, encode: Encoder, reserved_chars: str):
        """Texts are never split before any of the ``reserved_chars``, which keeps special tokens intact."""
        self._encode = encode
        self._may_follow_word = _byte_mask(
            set(string.whitespace + string.punctuation) - set(reserved_chars)
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], IDS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._word_ends(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of unambiguous word ends. Missing one only produces a longer cache entry."""
        candidates = np.flatnonzero(self._may_follow_word[data])
        last_byte = data.take(candidates - 1, mode="clip")
        second_last_byte = data.take(candidates - 2, mode="clip")
        # No two-byte UTF-8 character from U+00C0 onwards is whitespace.
        after_visible = ((last_byte > 0x20) & (last_byte < 0x7F)) | (
            (second_last_byte >= 0xC3) & (second_last_byte <= 0xDF)
        )
        return candidates[
            _byte_mask(string.ascii_letters)[last_byte]
            | (after_visible & (data[candidates] <= 0x20))
        ]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        token_ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids


def _byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])
