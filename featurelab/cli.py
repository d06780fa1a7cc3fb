"""The command line: ``select`` features, ``train`` a model, or ``predict`` with a saved one."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from featurelab.errors import Refusal
from featurelab.jobs.prediction import predict
from featurelab.jobs.selection import METHODS, select_features
from featurelab.jobs.training import train
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.sources.sparse import BINARY_LABELS
from featurelab.sources.tabbed import TabbedLayout


def parse(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments. Invalid or incomplete arguments print the usage and exit before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="featurelab", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    select_parser = subparsers.add_parser(
        "select", help="choose features of labelled sparse text"
    )
    select_parser.add_argument(
        "input_path",
        help="text files like '1 7:1 52:3', or a Parquet table of such lines",
    )
    select_parser.add_argument(
        "n_features", type=int, help="how many features each method picks"
    )
    select_parser.add_argument(
        "output_path",
        help="the report: one line of features, counted from 0, per method",
    )
    select_parser.add_argument(
        "methods", nargs="*", choices=METHODS, metavar="method", help=", ".join(METHODS)
    )
    select_parser.add_argument(
        "--any-label", action="store_true", help="accept any label, not only 0 and 1"
    )

    train_parser = subparsers.add_parser(
        "train", help="fit a model to lines of features, label and weight"
    )
    predict_parser = subparsers.add_parser(
        "predict", help="score lines of features with a saved model"
    )
    for subparser in (train_parser, predict_parser):
        subparser.add_argument(
            "data_path",
            help="tab-separated text files, or a Parquet table of such lines",
        )
        subparser.add_argument("model_path", help="the folder of the saved model")
        subparser.add_argument(
            "model_name",
            choices=MODEL_KINDS,
            metavar="model_name",
            help=", ".join(MODEL_KINDS),
        )
        subparser.add_argument(
            "labels_path", help="a classifier's label file; not used for a regressor"
        )
    train_parser.add_argument(
        "params",
        help="a JSON object of overrides, such as '{\"maxDepth\": 3}', or '{}'",
    )
    train_parser.add_argument(
        "--features", type=int, help="features per line (default: as in most lines)"
    )
    train_parser.add_argument(
        "--labels",
        type=float,
        nargs="+",
        help="the valid labels; lines with others are left out",
    )
    train_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse overrides that the model does not know",
    )
    predict_parser.add_argument(
        "predictions_path", help="the folder for the JSON lines"
    )
    predict_parser.add_argument(
        "--relabel",
        action="store_true",
        help="rename the classes as the label file says",
    )
    predict_parser.add_argument(
        "--line-numbers",
        action="store_true",
        help="number lines of text, in a second scan",
    )
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given session."""
    if args.command == "select":
        labels = None if args.any_label else BINARY_LABELS
        select_features(
            spark,
            args.input_path,
            args.n_features,
            args.output_path,
            args.methods,
            labels=labels,
        )
        return
    common_args = args.data_path, args.model_path, args.model_name, args.labels_path
    if args.command == "train":
        layout = TabbedLayout(args.features) if args.features else None
        train(
            spark,
            *common_args,
            args.params,
            layout=layout,
            labels=args.labels,
            strict=args.strict,
        )
    else:
        predict(
            spark,
            *common_args,
            args.predictions_path,
            relabel=args.relabel,
            numbered=args.line_numbers,
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and log its counts. The exit status is 1 for a validation error and 2 for a usage error."""
    args = parse(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("featurelab").setLevel(logging.INFO)
    try:
        execute(
            SparkSession.builder.appName(f"featurelab {args.command}").getOrCreate(),
            args,
        )
    except Refusal as error:
        print(f"featurelab {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
