"""End-to-end tests for batch jobs: outputs, row counts, input validation and recovery after interruption."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from featurelab import InputError, RequestError, cli, predict, select_features
from featurelab.errors import RejectedLinesError
from featurelab.frames import create_local_dataframe
from featurelab.jobs import backlog, current_predictions, ingest
from featurelab.jobs.prediction import ScoringSummary, score_by_model_id
from featurelab.jobs.requests import train_requests
from featurelab.jobs.training import train_sparse_naive_bayes
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.plans.tables import REQUEST_SCHEMA
from featurelab.sources import model_store, storage
from featurelab.sources.lines import read_lines
from featurelab.sources.model_store import load_models
from featurelab.sources.tabbed import TabbedLayout
from featurelab.sources.versions import VersionStore
from tests.helpers import read_json_lines, snapshot
from tests.made_up import (
    START,
    make_training_df,
    write_line_table,
    write_model_table,
    write_text_file,
)

DOUBLING_MODEL = Model("linear", 1, (), [0.0], [[2.0]], model_id=1)
NAIVE_BAYES_MODEL = Model(
    "naive_bayes", 1, (7.0, 3.0), [0.0, 0.0], [[-1.0], [-1.0]], model_id=2
)

# Synthetic input; the last line of each list is intentionally malformed.
SPARSE_LINES = [
    "1 1:1 3:1",
    "1 1:1",
    "1 1:1 2:1",
    "0 2:1",
    "0 3:1",
    "0 2:1",
    "# a comment",
    "1 2:1 1:1",
]
TRAINING_LINES = ["0\t5\t1", "1\t5\t1", "2\t5\t1", "8\t-2\t1", "9\t-2\t1", "9\t-2"]


def run_cli(spark, *args):
    cli.execute(spark, cli.parse(list(map(str, args))))


def test_select_overwrites_report_with_one_line_per_method(spark, tmp_path):
    report_path = tmp_path / "report.tsv"
    report_path.write_text("an earlier report\n" * 9)
    input_path = write_text_file(tmp_path / "lines.txt", SPARSE_LINES)
    selection = select_features(
        spark, input_path, 1, str(report_path), ["mrmr", "lasso", "mim", "mrmr"]
    )
    assert report_path.read_text() == "mrmr\t0\nlasso\t0\nmim\t0\nmrmr\t0\n"
    assert selection.lines == (6, 1)

    run_cli(spark, "select", input_path, 5, report_path, "mim")
    assert report_path.read_text() == "mim\t0\t1\t2\n"


@pytest.mark.parametrize("n_features, methods", [(3, ["mim", "MIM"]), (0, ["mim"])])
def test_select_validates_arguments_before_reading_input(n_features, methods):
    with pytest.raises(RequestError):
        select_features(None, "nowhere", n_features, "nowhere", methods)


def test_train_and_predict_from_text_files(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "featurelab")
    model_args = tmp_path / "model", "tree_classifier", tmp_path / "labels.txt"
    run_cli(
        spark,
        "train",
        write_text_file(tmp_path / "train.tsv", TRAINING_LINES),
        *model_args,
        '{"maxDepth": 1, "note": 1}',
    )
    for lines in (["1"] * 20, ["7", "", "2"]):
        input_path = write_text_file(tmp_path / "score.tsv", lines)
        run_cli(
            spark,
            "predict",
            input_path,
            *model_args,
            tmp_path / "predictions",
            "--line-numbers",
        )

    assert (tmp_path / "labels.txt").read_text() == "5\n-2\n"
    actual = [
        (row["line_no"], row["prediction"], row["probability"])
        for row in read_json_lines(tmp_path / "predictions")
    ]
    assert actual == [(1, -2.0, [1.0, 0.0]), (3, 5.0, [0.0, 1.0])]
    for message in (
        "'note'",
        "on 5 lines",
        "{'width': 1}",
        "scored 2 rows",
        "{'invalid_line': 1}",
    ):
        assert message in caplog.text


@pytest.mark.parametrize(
    "arguments",
    ["", "train a b linear c", "predict a b linear c d e", "fit a b linear c d"],
)
def test_malformed_command_prints_usage(capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
    assert "usage:" in capsys.readouterr().err


def test_rejected_command_prints_reason(spark, capsys):
    assert cli.main(["train", "a", "b", "linear", "c", '{"regParam": -1}']) == 1
    assert "regParam must be" in capsys.readouterr().err


def test_predict_counts_scored_and_rejected_lines(spark, tmp_path):
    input_path = write_line_table(tmp_path, "lines", ["1", "-1", None, "x"])
    models_path = write_model_table(tmp_path, [NAIVE_BAYES_MODEL])
    summary = predict(
        spark, input_path, models_path, "naive_bayes", None, str(tmp_path / "out")
    )
    assert summary == ScoringSummary({2: 1}, {"invalid_line": 2, "negative_feature": 1})
    assert read_json_lines(tmp_path / "out/model_id=2") == [
        {"line_id": 1, "prediction": 7.0, "probability": [0.5, 0.5]}
    ]


def test_predict_rejects_wrong_model_name_or_invalid_label_file(spark, tmp_path):
    input_path = write_line_table(tmp_path, "lines", ["1"])
    models_path = write_model_table(tmp_path, [NAIVE_BAYES_MODEL])
    output_dir = str(tmp_path / "out")
    with pytest.raises(RequestError, match="unknown model name"):
        predict(spark, input_path, models_path, "bayes", None, output_dir)
    with pytest.raises(RequestError, match="only: naive_bayes"):
        predict(spark, input_path, models_path, "logistic", None, output_dir)
    for labels in (["1"], ["1", "1.0"], ["1", "x"]):
        with pytest.raises(InputError, match="label file"):
            predict(
                spark,
                input_path,
                models_path,
                "naive_bayes",
                write_text_file(tmp_path / "labels.txt", labels),
                output_dir,
            )
    assert not (tmp_path / "out").exists()


def test_label_file_does_not_silently_relabel_model_classes(
    spark, tmp_path, monkeypatch
):
    input_path = write_line_table(tmp_path, "lines", ["1"])
    labels_path = write_text_file(tmp_path / "labels.txt", ["3", "7"])

    def run_predict(models, *options):
        models_path = write_model_table(tmp_path, models)
        output_dir = tmp_path / "out"
        run_cli(
            spark,
            "predict",
            input_path,
            models_path,
            "naive_bayes",
            labels_path,
            output_dir,
            *options,
        )
        return [row["prediction"] for row in read_json_lines(output_dir)]

    with pytest.raises(InputError, match="not the one"):
        run_predict([NAIVE_BAYES_MODEL])
    assert run_predict([NAIVE_BAYES_MODEL], "--relabel") == [3.0]
    mixed_models = [
        DOUBLING_MODEL,
        NAIVE_BAYES_MODEL,
        replace(NAIVE_BAYES_MODEL, labels=(3.0, 7.0), model_id=3),
    ]
    mixed_models.append(Model("naive_bayes", 1, (5.0,), [0.0], [[0.0]], model_id=4))
    assert run_predict(mixed_models) == [7.0, 3.0, 5.0]
    for limit_name in ("MAX_MODELS", "MAX_SIZE"):
        monkeypatch.setattr(model_store, limit_name, 2)
        assert run_predict(mixed_models) == [7.0, 3.0, 5.0]


def test_predict_scans_text_once_and_preserves_session_config(
    spark, tmp_path, monkeypatch, capsys
):
    write_folder = storage.write_folder
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        storage,
        "write_folder",
        lambda df, *args: df.explain() or write_folder(df, *args),
    )
    input_path = write_text_file(tmp_path / "a.tsv", ["1", "x", "3"])
    models_path = write_model_table(tmp_path, [DOUBLING_MODEL])
    predict(spark, input_path, models_path, "linear", None, str(tmp_path / "out"))
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    assert [
        (row["block"], row["line_id"]) for row in read_json_lines(tmp_path / "out")
    ] == [(0, 0), (0, 2)]
    predict(
        spark,
        input_path,
        models_path,
        "linear",
        None,
        str(tmp_path / "out"),
        numbered=True,
    )
    assert spark.conf.getAll == original_conf


def test_input_format_is_detected_from_content_not_extension(spark, tmp_path):
    (tmp_path / "000000_0").write_bytes(
        Path(write_line_table(tmp_path, "lines", ["1", "2"])).read_bytes()
    )
    for path in (
        str(tmp_path / "000000_0"),
        write_text_file(tmp_path / "text.parquet", ["1", "2"]),
    ):
        assert [row.line for row in read_lines(spark, path).collect()] == ["1", "2"]
    (tmp_path / "empty.parquet").mkdir()
    assert (
        read_lines(spark, str(tmp_path / "empty.parquet"))
        .select("arrived_at")
        .collect()
        == []
    )


def test_train_excludes_lines_with_unlisted_labels(spark, tmp_path):
    input_path = write_text_file(tmp_path / "train.tsv", [*TRAINING_LINES, "4\t0\t1"])
    run_cli(
        spark,
        "train",
        input_path,
        tmp_path / "model",
        "logistic",
        tmp_path / "labels.txt",
        "{}",
        "--labels",
        -2,
        5,
    )
    assert load_models(spark, str(tmp_path / "model"))[0].gives_log_odds


def test_sparse_naive_bayes_counts_excluded_lines(spark, tmp_path):
    input_path = write_text_file(tmp_path / "lines.txt", [*SPARSE_LINES, "1 9:-1", "0"])
    result, _ = train_sparse_naive_bayes(spark, input_path, str(tmp_path / "model"))
    assert (result.label_counts, result.model.n_features) == ({0.0: 4, 1.0: 3}, 3)
    assert result.left_out == {"skipped": 1, "index": 1, "negative_feature": 1}


def test_request_rejected_by_estimator_does_not_block_other_requests(
    spark, tmp_path, monkeypatch
):
    parse = TrainingConfig.parse
    monkeypatch.setattr(
        TrainingConfig,
        "parse",
        lambda name, params: parse(name, params, with_unlisted=True),
    )
    train_df = make_training_df(spark, [[0], [1], [2], [3]], [1, 1, 1, 5])
    overrides = [
        '{"loss": "huber", "elasticNetParam": 0.5}',
        '{"maxIter": 0, "elasticNetParam": 0.5}',
    ]
    requests_df = create_local_dataframe(
        spark,
        [(i, "linear", params) for i, params in enumerate(overrides)],
        REQUEST_SCHEMA,
    )
    rejected, trained = sorted(
        train_requests(requests_df, {"linear": train_df}, str(tmp_path)).collect()
    )
    assert rejected.status == "refused" and "huber" in rejected.reason
    assert trained[:4] == (1, "trained", 4, pytest.approx(3**0.5))


def test_score_by_model_id_routes_lines_to_model_partition_or_quarantine(
    spark, tmp_path
):
    input_path = write_line_table(
        tmp_path, "score_lines", ["3", "-3", "3", "x"], model_id=[1, 2, 9, 1]
    )
    counts = score_by_model_id(
        spark, input_path, [[DOUBLING_MODEL, NAIVE_BAYES_MODEL]], str(tmp_path / "out")
    )
    assert counts == {
        "scored": 1,
        "negative_feature": 1,
        "no_model": 1,
        "invalid_line": 1,
    }
    assert [
        row["prediction"] for row in read_json_lines(tmp_path / "out/folder=model_1")
    ] == [6.0]
    quarantined = {
        row["line"]: row["status"]
        for row in read_json_lines(tmp_path / "out/folder=quarantine")
    }
    assert quarantined == {
        "-3": "negative_feature",
        "3": "no_model",
        "x": "invalid_line",
    }


def test_ingest_counts_lines_and_overwrites_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    assert ingest.ingest_tsv(
        spark, write_text_file(tmp_path / "dense.tsv", TRAINING_LINES), table_path
    ) == (5, 1)
    assert ingest.ingest_sparse(
        spark, write_text_file(tmp_path / "sparse.txt", SPARSE_LINES), table_path
    ) == (6, 1)
    assert [
        row.width for row in ingest.read_sparse_table(spark, table_path).collect()
    ] == [3] * 6


def test_strict_validation_raises_after_writing_quarantine(spark, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(RejectedLinesError):
        ingest.quarantine_sparse(
            spark,
            write_text_file(tmp_path / "a.txt", SPARSE_LINES),
            quarantine_dir,
            strict=True,
        )
    assert spark.read.parquet(quarantine_dir).select(
        "line_no", "reason", "line"
    ).collect() == [(8, "index", "1 2:1 1:1")]

    valid_sources = {
        "clean": (
            write_text_file(tmp_path / "b.tsv", TRAINING_LINES[:-1]),
            TabbedLayout(1),
        )
    }
    assert ingest.quarantine_tsv(spark, valid_sources, quarantine_dir, strict=True) == 0
    with pytest.raises(RejectedLinesError):
        ingest.quarantine_tsv(
            spark,
            {"wide": (valid_sources["clean"][0], TabbedLayout(2))},
            quarantine_dir,
            strict=True,
        )


def test_train_requests_reports_outcomes_and_is_idempotent(spark, tmp_path):
    train_df = make_training_df(spark, [[0], [1], [-1], [9], ["x"]], [1, 1, 1, 5, 5])
    requests = [(1, "tree_regressor", '{"maxDepth": 0}')] * 2 + [
        (2, "linear", '{"tol": null}'),
        (3, None, "{}"),
    ]

    def run_requests(rows):
        outcomes_df = train_requests(
            create_local_dataframe(spark, rows, REQUEST_SCHEMA),
            dict.fromkeys(MODEL_KINDS, train_df),
            str(tmp_path),
        )
        return sorted(outcomes_df.collect())

    first_run = run_requests(requests)
    assert [row[:4] for row in first_run] == [
        (1, "trained", 4, pytest.approx(3**0.5))
    ] + [(request_id, "refused", None, None) for request_id in (2, 3)]
    assert "tol" in first_run[1].reason and "model name" in first_run[2].reason
    assert (
        load_models(spark, str(tmp_path / "models/1/model"))[0].params["maxDepth"] == 0
    )

    initial_snapshot = snapshot(tmp_path)
    assert run_requests([*requests, (4, "naive_bayes", "{}")]) == [
        *first_run,
        (4, "trained", 3, pytest.approx(1 / 3), None),
    ]
    assert snapshot(tmp_path).items() >= initial_snapshot.items()
    assert (tmp_path / "models/4/labels.txt").read_text() == "1\n5\n"


def test_backlog_skips_completed_days_and_overwrites_partial_partitions(
    spark, tmp_path
):
    arrival_times = [START + timedelta(days=days) for days in (0, 0, 1, 2, 3)]
    lines_df = read_lines(
        spark,
        write_line_table(
            tmp_path, "lines", ["1", "2", "3", "x", "5"], arrived_at=arrival_times
        ),
    )
    output_dir = tmp_path / "out"
    days = [date(2025, 3, day) for day in (8, 9, 10, 11)]
    assert (
        backlog.score_backlog(lines_df, [DOUBLING_MODEL], str(output_dir), days[:1])
        == days[:1]
    )
    initial_snapshot = snapshot(output_dir)
    write_text_file(
        output_dir / "model_id=1/arrival_day=2025-03-09/part-0.json",
        ['{"line_id": 3, "predic'],
    )
    assert (
        backlog.read_backlog(spark, str(output_dir), is_classifier=False).count() == 2
    )

    assert (
        backlog.score_backlog(
            lines_df, [DOUBLING_MODEL], str(output_dir), days_per_write=2
        )
        == days[1:]
    )
    assert backlog.score_backlog(lines_df, [DOUBLING_MODEL], str(output_dir)) == []
    assert snapshot(output_dir).items() >= initial_snapshot.items()
    predictions_df = backlog.read_backlog(
        spark, str(output_dir), is_classifier=False
    ).select("arrival_day", "prediction")
    assert sorted(predictions_df.collect()) == [
        (days[0], 2.0),
        (days[0], 4.0),
        (days[1], 6.0),
        (days[3], 10.0),
    ]
    assert (
        '"n_scored": {"1": 2}' in (output_dir / "_finished/2025-03-08.json").read_text()
    )


def test_current_predictions_handle_replays_late_batches_and_failed_commits(
    spark, tmp_path, monkeypatch
):
    table = current_predictions.open_table(spark, str(tmp_path / "table"))

    def upsert_batch(lines, hours, file_name="a.txt"):
        columns = {
            "arrived_at": [START + timedelta(hours=hours)] * len(lines),
            "file_name": [file_name] * len(lines),
        }
        batch_df = read_lines(
            spark, write_line_table(tmp_path, f"batch_{hours}", lines, **columns)
        )
        current_predictions.apply_batch(table, batch_df, [DOUBLING_MODEL])

    def read_predictions():
        return sorted(
            table.read()
            .where("file_name = 'a.txt'")
            .select("line_no", "prediction")
            .collect()
        )

    for lines, hours in [(["10", "x"], 2), (["1", "2", "3"], 1), (["10", "x"], 2)]:
        upsert_batch(lines, hours)
    assert read_predictions() == [(1, 20.0), (2, 4.0), (3, 6.0)]

    files_before = set(table.read().inputFiles())
    upsert_batch(["4"], 3, "b.txt")
    assert files_before < set(table.read().inputFiles())

    def fail_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(VersionStore, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        upsert_batch(["7", "7", "7"], 4)
    assert read_predictions() == [(1, 20.0), (2, 4.0), (3, 6.0)]


def test_merge_prunes_files_by_key_and_reports_expired_files(spark, tmp_path):
    table = current_predictions.open_table(spark, str(tmp_path / "table"))

    def upsert_batch(file_names, value):
        columns = {
            "file_name": file_names,
            "line_no": [1] * len(file_names),
            "line_id": [value] * len(file_names),
        }
        batch_df = read_lines(
            spark,
            write_line_table(
                tmp_path, f"batch_{value}", [str(value)] * len(file_names), **columns
            ),
        )
        current_predictions.apply_batch(table, batch_df, [DOUBLING_MODEL])
        return {Path(urlparse(url).path) for url in table.read().inputFiles()}

    (pruned_file,) = upsert_batch("m", 1)
    original_bytes = pruned_file.read_bytes()
    # Corrupt the file so that any merge that opens it fails.
    pruned_file.write_bytes(b"broken")
    files_before = upsert_batch("abyz", 2)
    files_after = upsert_batch("bz", 3)
    pruned_file.write_bytes(original_bytes)
    assert files_before & files_after == {pruned_file}
    assert dict(table.read().select("file_name", "prediction").collect()) == {
        "a": 4,
        "b": 6,
        "m": 2,
        "y": 4,
        "z": 6,
    }
    assert {
        Path(urlparse(url).path) for url in table.expired_files()
    } == files_before - files_after
    assert table.expired_files(2) == []
