"""Tests for streaming recovery when a job stops after writing a micro-batch but before committing it."""

import math
from datetime import timedelta

import pytest

from featurelab.models.model import Model
from featurelab.sources.lines import read_lines
from featurelab.sources.model_store import load_models
from featurelab.sources.tabbed import TabbedLayout
from featurelab.streaming.inbox import read_inbox, replay
from featurelab.streaming.naive_bayes import get_latest_model_folder, track_naive_bayes
from featurelab.streaming.predictions import (
    append_predictions,
    count_predictions_by_hour,
    get_hourly_counts_table,
    read_appended_predictions,
)
from featurelab.streaming.relevance import read_latest_relevance, track_relevance
from tests.made_up import START, write_line_table

SIGN_MODEL = Model("logistic", 1, (-1.0, 1.0), [0.0], [[1.0]])


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes lines to the inbox and runs a streaming job until they are processed.

    It then deletes the last checkpoint commit so that the next run reprocesses that micro-batch.
    """
    inbox = tmp_path / "inbox"
    commits_dir = tmp_path / "out/checkpoint/commits"
    inbox.mkdir()

    def run(job, lines):
        batch_id = len(list(inbox.iterdir()))
        write_line_table(inbox, f"delivery_{batch_id}", lines)
        job(read_inbox(spark, str(inbox))).awaitTermination()
        if not (commits_dir / str(batch_id)).exists():
            job(read_inbox(spark, str(inbox))).awaitTermination()
        for commit_file in commits_dir.glob(f"*{batch_id}*"):
            commit_file.unlink()

    return run


def test_each_line_is_appended_exactly_once(spark, deliver, out):
    for lines in (["1", "x"], ["-1"]):
        deliver(lambda stream: append_predictions(stream, [SIGN_MODEL], out), lines)
    appended = (
        read_appended_predictions(spark, out)
        .select("folder", "prediction", "line")
        .collect()
    )
    assert sorted(appended) == [
        ("model_0", -1.0, None),
        ("model_0", 1.0, None),
        ("quarantine", None, "x"),
    ]


def test_interrupted_replay_can_be_rerun(spark, tmp_path, out):
    arrival_times = [START + timedelta(days=day) for day in range(4)]
    lines = read_lines(
        spark, write_line_table(tmp_path, "lines", ["1"] * 4, arrived_at=arrival_times)
    )

    def run_then_fail(stream):
        append_predictions(stream, [SIGN_MODEL], out).awaitTermination()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        replay(lines, str(tmp_path / "inbox"), run_then_fail, n_deliveries=2)
    assert sorted(
        row.line_id for row in read_appended_predictions(spark, out).collect()
    ) == [1, 2]
    replay(
        lines,
        str(tmp_path / "inbox"),
        lambda stream: append_predictions(stream, [SIGN_MODEL], out),
        n_deliveries=2,
    )
    assert sorted(
        row.line_id for row in read_appended_predictions(spark, out).collect()
    ) == [1, 2, 3, 4]


def test_each_line_is_counted_exactly_once(spark, deliver, out):
    for lines in (["1", "2", "x"], ["3", "0"]):
        deliver(
            lambda stream: count_predictions_by_hour(stream, [SIGN_MODEL], out), lines
        )
    hour = START.replace(minute=0)
    assert sorted(get_hourly_counts_table(spark, out).read().collect()) == [
        (0, hour, -1.0, 1),
        (0, hour, 1.0, 3),
    ]


def test_new_feature_is_treated_as_zero_in_earlier_batches(spark, deliver, out):
    deliver(lambda stream: track_relevance(stream, out), ["0 1:1", "0"])
    assert read_latest_relevance(spark, out).collect() == [(0, 1, 0.0)]
    deliver(lambda stream: track_relevance(stream, out), ["1 1:1 2:5", "1 2:5"])
    assert sorted(read_latest_relevance(spark, out).collect()) == [
        (0, 2, 0.0),
        (1, 2, 1.0),
    ]


def test_model_and_label_file_are_updated_together(spark, deliver, out):
    def update_and_load_model(lines):
        deliver(lambda stream: track_naive_bayes(stream, TabbedLayout(1), out), lines)
        folder = get_latest_model_folder(spark, out)
        return (
            folder
            and load_models(spark, folder.model_path, labels_path=folder.labels_path)[0]
        )

    assert update_and_load_model(["-1\t4\t1"]) is None
    assert update_and_load_model(["1\t4\t1"]).labels == (4.0,)
    final_model = update_and_load_model(["1\t9\t1", "2\t9\t1"])
    assert final_model.labels == (9.0, 4.0)
    assert final_model.intercepts == pytest.approx([math.log(3 / 5), math.log(2 / 5)])
