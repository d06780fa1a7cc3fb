"""Test that rows with null or duplicate IDs are still treated as distinct documents. All texts are synthetic."""

from pyspark.sql import functions as F

from featurelab.frames import settings
from featurelab.llm.mixing import MixConfig, mix_documents, plan_mix
from featurelab.llm.near_copies import drop_near_duplicates
from featurelab.llm.packing import pack_chunks
from featurelab.llm.repeated_lines import drop_repeated_lines
from featurelab.llm.repeated_passages import drop_repeated_passages
from tests.llm.corpus import make_documents_df, sort_rows, random_words
from tests.llm.test_skew import FIXED_PARTITIONS, count_rows_per_partition

# These two texts have the same 32-bit hash. Such a collision is likely in a corpus of 100,000 texts.
REPEATED, UNIQUE = "higubdmp", "sokkmkgk"
ROWS = [(None, REPEATED), (None, UNIQUE), (1, REPEATED)]
CLEANED = sort_rows([(None, ""), (None, UNIQUE), (1, "")])


def test_sample_texts_collide_on_32_bit_hash(spark):
    assert (
        len(set(make_documents_df(spark, ROWS).select(F.hash("text")).collect())) == 1
    )


def test_line_dedup_keeps_colliding_documents_separate(spark):
    cleaned_df = drop_repeated_lines(make_documents_df(spark, ROWS), min_docs=2)
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == CLEANED


def test_passage_dedup_keeps_colliding_documents_separate(spark):
    cleaned_df = drop_repeated_passages(make_documents_df(spark, ROWS), width=1)
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == CLEANED


def test_near_dedup_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    clusters = {
        "crawled twice": [7, 7, 8],
        "same id": [7, 7],
        "no id": [None] * 3,
        "no id either": [None] * 2,
    }
    rows = [
        (doc_id, " ".join([*random_words(cluster, 60), f"tail{member}"]), cluster)
        for cluster, ids in clusters.items()
        for member, doc_id in enumerate(ids)
    ]
    rows += [(9, "Tiny text", "same shingles"), (9, "tiny  TEXT", "same shingles")]
    rows += [(None, text, f"only {text!r}") for text in (REPEATED, UNIQUE, "", " ")]
    deduped_rows = drop_near_duplicates(
        make_documents_df(spark, rows, "doc_id bigint, text string, family string")
    ).collect()
    first_id_by_cluster = {cluster: doc_id for doc_id, _, cluster in reversed(rows)}
    assert sort_rows((row.family, row.doc_id) for row in deduped_rows) == sort_rows(
        first_id_by_cluster.items()
    )


def test_mix_is_independent_of_row_order(spark):
    rows = [(5, f"text {i}", "web") for i in range(60)]
    config = MixConfig({"web": 1}, n_words=41)
    input_dfs = (
        make_documents_df(
            spark, rows[::step], "doc_id bigint, text string, source string"
        )
        for step in (1, -1)
    )
    forward_result, reverse_result = (
        sort_rows(mix_documents(docs_df, config).collect()) for docs_df in input_dfs
    )
    assert forward_result == reverse_result and len(forward_result) == 21


def test_mixing_spreads_null_ids_across_partitions(spark):
    docs_df = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "concat('text ', id) AS text", "'web' AS source"
    )
    with settings(spark, FIXED_PARTITIONS):
        sizes = count_rows_per_partition(
            plan_mix(docs_df, MixConfig({"web": 1}, n_words=999)), "taken"
        )
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_packing_spreads_null_ids_across_partitions(spark):
    chunks_df = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "8L AS length"
    )
    with settings(spark, FIXED_PARTITIONS):
        packed_df = pack_chunks(chunks_df, 64)
        sizes = count_rows_per_partition(packed_df, "offset")
        positions = packed_df.select("sequence_id", "offset").collect()
    assert max(sizes) < 1000 and sorted(map(tuple, positions)) == [
        (i // 8, i % 8 * 8) for i in range(4000)
    ]
