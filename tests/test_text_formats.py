"""Tests for reading and writing the two text formats. All lines are synthetic; malformed ones are intentional."""

import gzip

import numpy as np
import pytest

from featurelab.errors import NoExamplesError
from featurelab.functions.sparse_vectors import as_ml_vectors
from featurelab.jobs.exports import export_as_sparse, export_as_training
from featurelab.plans.tables_sql import PARSED, PARSED_SPARSE
from featurelab.sources.lines import IS_VALID, read_lines
from featurelab.sources.sparse import parse_sparse
from featurelab.sources.tabbed import TabbedLayout, infer_layout, parse_tabbed
from tests import made_up
from tests.helpers import assert_same_rows, run_sql
from tests.made_up import make_lines_df, format_tabbed_line


def collect_rows(df, *columns):
    return [tuple(row) for row in df.orderBy("line_id").select(*columns).collect()]


def test_parse_tabbed_reports_first_validation_failure(spark):
    expected = {
        None: ("blank", None),
        " \t \t": ("blank", None),
        "1\t2\t1": ("width", None),
        "1\t2\t1\t1\t": ("width", None),
        "1\t2\t1\t": ("number", 3),
        "x\ty\t0\t1": ("number", 0),
        "1\t2\t0\t1": ("label", None),
        "1\t2\t-1\t-5": (None, None),
    } | {
        format_tabbed_line(1, text, 1, 1): ("number", 1)
        for text in made_up.INVALID_NUMBERS
    }
    parsed_df = parse_tabbed(
        make_lines_df(spark, expected), TabbedLayout(2, labels=(-1.0, 1.0))
    )
    assert (
        dict(zip(expected, collect_rows(parsed_df, "reason", "bad_cell"))) == expected
    )


def test_equivalent_number_formats_parse_to_same_value(spark):
    lines = [
        format_tabbed_line(f" {two}", f"{two}  ", 7)
        for two in made_up.REPRESENTATIONS_OF_TWO
    ]
    parsed_df = parse_tabbed(make_lines_df(spark, lines), TabbedLayout(1))
    assert collect_rows(parsed_df, "features", "label", "weight") == [
        ([2.0], 2.0, 7.0)
    ] * len(lines)

    lines = [f"{two} 3:{two}" for two in made_up.REPRESENTATIONS_OF_TWO]
    parsed_df = parse_sparse(make_lines_df(spark, lines), labels=None)
    assert collect_rows(parsed_df, "reason", "label", "features", "feature_values") == [
        (None, 2.0, [2], [2.0])
    ] * len(lines)


def test_infer_layout_uses_most_common_width(spark):
    lines_df = make_lines_df(
        spark,
        ["a\tb\tc", "a\tb\tc", "a\tb\tc", "1\t2\t3", "1\t2\t3\t4", "5\t6\t7\t8", None],
    )
    assert infer_layout(lines_df) == TabbedLayout(2)
    assert infer_layout(lines_df, labelled=False) == TabbedLayout(4, labelled=False)
    with pytest.raises(NoExamplesError):
        infer_layout(lines_df.limit(3))


def test_parse_sparse_reports_first_validation_failure(spark):
    expected = made_up.EDGE_CASE_SPARSE_LINES | {
        "1e999 1:1": "label",
        "1 1000000:1": None,
        "1 2:1e999 1:1": "entry",
    }
    assert (
        dict(
            collect_rows(parse_sparse(make_lines_df(spark, expected)), "line", "reason")
        )
        == expected
    )


def test_explicit_zeros_only_affect_width(spark):
    parsed_df = parse_sparse(
        make_lines_df(spark, ["1", "0 2:0 5:-1.5 30:0e7", "1 1:1", "0 9:-0", "1"])
    )
    assert collect_rows(parsed_df, "features", "feature_values", "last_index") == [
        ([], [], 0),
        ([4], [-1.5], 30),
        ([0], [1.0], 1),
        ([], [], 9),
        ([], [], 0),
    ]


def test_rejection_reasons_match_sql_for_fuzzed_lines(spark, tmp_path):
    rng = np.random.default_rng(0)

    def corrupt_line(line):
        pos = rng.integers(len(line))
        return (
            line[:pos]
            + "".join(rng.choice(list("0199 \t:.+-eE#d"), rng.integers(4)))
            + line[pos + 1 :]
        )

    def write_fuzzed_table(name, line):
        return made_up.write_line_table(
            tmp_path, name, [corrupt_line(line) for _ in range(3000)]
        )

    sparse_path = write_fuzzed_table("sparse_lines", "1 3:1.5 40:2 9999:1e99")
    dense_path = write_fuzzed_table("score_lines", format_tabbed_line(*[1.5, 1e99] * 8))
    assert_same_rows(
        parse_sparse(read_lines(spark, sparse_path)).select("line", "reason").toArrow(),
        run_sql(f"SELECT line, reason FROM {PARSED_SPARSE}", tmp_path),
    )
    assert_same_rows(
        parse_tabbed(read_lines(spark, dense_path), TabbedLayout(16, labelled=False))
        .select("line", "reason")
        .toArrow(),
        run_sql(f"SELECT line, reason FROM {PARSED['score_lines']}", tmp_path),
    )


def test_valid_sparse_input_matches_spark_libsvm_reader(spark, tmp_path):
    path = made_up.write_text_file(
        tmp_path / "clean.txt", ["1 1:2 7:0.5", "# a comment", "", "0", "0 3:-1e2"]
    )
    vectors_df = as_ml_vectors(
        parse_sparse(read_lines(spark, path)).where(IS_VALID), width=7
    )
    assert vectors_df.collect() == spark.read.format("libsvm").load(path).collect()


def test_rejects_lines_with_invalid_utf8(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"1 1:\xff\xfe\r\n1 1:1\r\n\xc3\t1\t1\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert collect_rows(parse_sparse(lines_df), "reason") == [
        ("entry",),
        (None,),
        ("label",),
    ]
    assert collect_rows(parse_tabbed(lines_df, TabbedLayout(1)), "reason") == [
        ("width",),
        ("width",),
        ("number",),
    ]


def test_line_numbers_are_per_file_for_split_and_compressed_files(spark, tmp_path):
    numbers = [str(number) for number in range(1, 3001)]
    made_up.write_text_file(tmp_path / "a b.txt", numbers)
    made_up.write_text_file(tmp_path / "c.txt", numbers[:5])
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress("\n".join(numbers).encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    rows = read_lines(session, str(tmp_path), numbered=True).collect()
    assert len({row.line_id for row in rows}) == 6005
    assert all(row.line_no == int(row.line) for row in rows)


def test_sparse_export_round_trip_preserves_values(spark, tmp_path):
    vectors = [
        [0.1, 0.0, -3.0],
        [0.0, 0.0, 0.0],
        [1e300, 2.0**-1074, 123456789012345678.0],
    ]
    export_as_sparse(
        made_up.make_training_df(spark, vectors, [-1, 1, 1]),
        3,
        str(tmp_path / "sparse"),
    )
    sparse_df = parse_sparse(read_lines(spark, str(tmp_path / "sparse")))
    export_as_training(sparse_df, [2, 1, 0], str(tmp_path / "dense"))
    dense_df = parse_tabbed(read_lines(spark, str(tmp_path / "dense")), TabbedLayout(3))
    expected = [
        (vector[::-1], label, 1.0) for vector, label in zip(vectors, [0.0, 1.0, 1.0])
    ]
    assert sorted(collect_rows(dense_df, "features", "label", "weight")) == sorted(
        expected
    )
