import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab import RequestError
from featurelab.llm import tokenizing
from featurelab.llm.token_counts import count_tokens
from featurelab.llm.tokenizing import Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows

TEXT_FRAGMENTS = [*" \t\n\r\x0b\x0c\x1c\x00\x85\xa0 　aZ7.,!'<|é×̸́=Σİ中\U0001f600"]
TEXT_FRAGMENTS += [
    "the",
    " the",
    " ÉtÉ",
    "ß",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def word_encoder(name):
    return tokenizing.make_encoder(
        ".json", get_tokenizer_path(name).read_bytes(), by_words=True
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_token_ids(name, texts):
    encoded = word_encoder(name)(pa.array(["left out", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [reference_token_ids(name, text) for text in texts]


def test_encoding_is_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    for start in (0, 50, 0):
        text = " ".join(map(str, range(start, start + 100)))
        assert word_encoder("byte_bpe_50k.json")(pa.array([text])).to_pylist() == [
            reference_token_ids("byte_bpe_50k.json", text)
        ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(RequestError):
        Tokenizer.load(spark, "piece_bpe_32k.model", by_words=True)


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, "a copy") for i in range(400)),
        (500, "long <|endoftext|> text " * 20_000),
    ]
    tokenizer = Tokenizer.load(spark, "byte_bpe_50k.json", by_words=True)
    cache_dir = str(tmp_path)

    def expected_counts(
        rows,
        cached_texts,
        encode=lambda text: reference_token_ids("byte_bpe_50k.json", text),
    ):
        texts = [(doc_id, text or "") for doc_id, text in rows]
        return sort_rows(
            (doc_id, len(text.encode()), len(encode(text)), text in cached_texts)
            for doc_id, text in texts
        )

    def actual_counts(rows, tokenizer):
        return sort_rows(
            count_tokens(make_documents_df(spark, rows), tokenizer, cache_dir).collect()
        )

    assert actual_counts([], tokenizer) == []
    assert actual_counts(rows, tokenizer) == expected_counts(rows, set())
    cached_texts = {text or "" for _, text in rows}
    next_batch = [*rows[:20], (600, "a  copy")]
    assert actual_counts(next_batch, tokenizer) == expected_counts(
        next_batch, cached_texts
    )
    assert spark.read.parquet(cache_dir).count() == len(cached_texts) + 1

    sp = sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    assert actual_counts(
        next_batch, Tokenizer.load(spark, "piece_bpe_32k.model")
    ) == expected_counts(next_batch, set(), sp.encode)
