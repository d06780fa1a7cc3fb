import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm.recompression import anchor_windows
from featurelab.llm.repeated_lines import drop_repeated_lines
from featurelab.llm.repeated_passages import drop_repeated_passages
from featurelab.llm.words import mix64, concat_ranges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_executed_plan,
    random_words,
    split_words,
)


def line_key(line):
    return line.encode().strip().lower().decode()


@pytest.mark.parametrize("min_chars", [0, 2])
def test_line_dedup_matches_brute_force(spark, min_chars):
    rows = [(i, f"own {i}\n\n  Common LINE\r\nx") for i in range(400)]
    rows += [
        (500, "thrice\nthrice\nthrice\ntwice"),
        (501, "twice"),
        (501, "twice"),
        (502, "common line\n"),
    ]
    rows += [(503, "ÉTÉ"), (504, "ÉtÉ"), (505, "\x0bÉtÉ"), (506, "été")]
    rows += [
        (507, " common line"),
        (508, "".join(f"{i}\ncommon line\n" for i in range(30_000))),
        *EDGE_CASE_ROWS,
    ]
    doc_freq = Counter(
        key
        for _, text in set(rows)
        for key in set(map(line_key, (text or "").split("\n")))
    )
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(line_key(line)) < min_chars or doc_freq[line_key(line)] < 3
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    cleaned_df = drop_repeated_lines(
        make_documents_df(spark, rows), min_docs=3, min_chars=min_chars
    )
    assert sort_rows(cleaned_df.collect()) == sort_rows(expected)
    assert "Python" not in get_executed_plan(cleaned_df)


@settings(max_examples=500, deadline=None)
@given(
    motifs=st.lists(
        st.lists(st.integers(1, 4) | st.integers(1, 99), min_size=1, max_size=20),
        min_size=1,
        max_size=4,
    ),
    order=st.lists(st.integers(0, 3), max_size=40),
    width=st.integers(1, 35),
)
def test_equal_windows_have_equal_anchors_regardless_of_position(motifs, order, width):
    words = [word for choice in order for word in motifs[choice % len(motifs)]]
    windows = np.arange(max(len(words) - width + 1, 0))
    anchors, run_starts, run_lengths = anchor_windows(
        mix64(np.array(words, np.uint64)), windows, width
    )
    assert list(concat_ranges(run_starts, run_lengths)) == list(windows)
    runs_by_window = {}
    for start, run in enumerate(np.repeat(np.arange(len(anchors)), run_lengths)):
        prev_runs = runs_by_window.setdefault(tuple(words[start : start + width]), [])
        assert all(
            anchors[prev_run] == anchors[run] and prev_run != run
            for prev_run in prev_runs[-1:]
        )
        prev_runs.append(run)


def test_anchors_are_sparse_and_mostly_unique_in_text_without_repeats():
    words = mix64(np.random.default_rng(0).zipf(1.3, 50_000).astype(np.uint64))
    anchors, _, _ = anchor_windows(words, np.arange(len(words) - 34), 35)
    assert len(anchors) < len(words) / 6 and len(set(anchors)) > 0.85 * len(anchors)


@pytest.mark.parametrize("width", [4, 35])
def test_passage_dedup_matches_brute_force(spark, width):
    rng = random.Random(width)
    passage = random_words("passage", 3 * width)
    texts = [
        ["a"] * width,
        ["b"] * (width + 1),
        ["c", "d", "e"] * width,
        random_words(1, 3000, 2),
        passage[1:width],
    ]
    texts += [
        passage[:width] + passage[-width:],
        random_words(2, 40_000) + passage,
        [w.upper() for w in passage],
    ]
    for i in range(150):
        start = rng.randrange(2 * width)
        excerpt = passage[start : start + width + rng.randrange(-2, 3)]
        texts.append(
            random_words(f"before{i}", i % 7)
            + excerpt
            + random_words(f"after{i}", i % 50)
        )
    rows = [
        (i, rng.choice([" ", "\n", " \t"]).join(words)) for i, words in enumerate(texts)
    ] + EDGE_CASE_ROWS
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized
        for i in range(len(words) - width + 1)
    )
    expected = []
    for doc_id, words in tokenized:
        removed = {
            i + k
            for i in range(len(words))
            if counts[tuple(words[i : i + width])] > 1
            for k in range(width)
        }
        spans = zip(
            sorted(i for i in removed if i - 1 not in removed),
            sorted(i + 1 for i in removed if i + 1 not in removed),
        )
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append((doc_id, len(words), len(removed), list(spans), cleaned_text))
    cleaned_rows = drop_repeated_passages(
        make_documents_df(spark, rows), width
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed)), row.text) for row in cleaned_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
