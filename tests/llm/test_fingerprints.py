import pytest
from pyspark.sql.functions import array_except, sort_array

from featurelab.llm.fingerprints import (
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, get_executed_plan

SCHEMA = "old string, new string"


def make_paragraphs(start, end):
    return "\n".join(f"paragraph {i}" for i in range(start, end))


def compare_text_versions(spark, versions):
    df = make_documents_df(spark, versions, SCHEMA).withColumns(
        {"was": fingerprint("old"), "now": fingerprint("new")}
    )
    old_digests = paragraph_digests("old")
    new_digests = paragraph_digests("new")
    return df.withColumns(
        {
            "by_texts": compare_texts("old", "new"),
            "by_fingerprints": compare_fingerprints("was", "now"),
            "removed": sort_array(array_except(old_digests, new_digests)),
            "added": sort_array(array_except(new_digests, old_digests)),
        }
    )


def test_peeling_recovers_exact_paragraph_diff(spark):
    versions = [
        (make_paragraphs(0, n), make_paragraphs(shift, n + 2 * shift))
        for n in (1, 9, 60)
        for shift in range(25)
    ]
    versions += [
        (old, new) for _, old in EDGE_CASE_ROWS for _, new in EDGE_CASE_ROWS[:7]
    ]
    versions += [
        ("a\n\nb\na", "b\na"),
        (make_paragraphs(0, 20_000), make_paragraphs(10_000, 30_000)),
    ]
    rows = compare_text_versions(spark, versions).collect()
    assert len(rows) == len(versions)
    for row in rows:
        old, new = (set((text or "").split("\n")) - {""} for text in (row.old, row.new))
        assert row.by_texts.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.by_texts.removed, row.by_texts.added) == (row.removed, row.added)
        assert (row.was == row.now) == (old == new) and len(row.was) == 640
        assert row.by_fingerprints == (
            row.by_texts if row.by_texts.n_cells == 24 else None
        )


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    text = make_paragraphs(0, 100_000)
    df = compare_text_versions(
        spark, [(text, text + "\nmore"), (make_paragraphs(0, 200), None)]
    )
    small_diff, large_diff = df.select("by_texts").collect()
    assert small_diff.by_texts.n_cells == 24 and len(small_diff.by_texts.added) == 1
    assert 200 < large_diff.by_texts.n_cells < 2000
    assert "Exchange" not in get_executed_plan(df)


def test_null_fingerprints_and_empty_tables(spark):
    versions_df = make_documents_df(spark, [("text", None)], SCHEMA)
    assert versions_df.select(
        compare_fingerprints(fingerprint("old"), "new")
    ).collect() == [(None,)]
    assert compare_text_versions(spark, []).collect() == []
