"""Builders for small test tables. All lines are synthetic, and malformed ones are intentional."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from featurelab.frames import create_local_dataframe
from featurelab.models.model import Model, Node, Tree
from featurelab.sources.model_store import format_label_file
from featurelab.sources.sparse import parse_sparse
from featurelab.sources.tabbed import TabbedLayout, parse_tabbed

START = datetime(2025, 3, 8, 22, 30)

LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "arrived_at": pa.timestamp("us"),
        "line": pa.string(),
    }
)
SENDER_SCHEMA = pa.schema(
    {"feed_id": pa.int64(), "model_id": pa.int64(), "written_at": pa.timestamp("us")}
)

INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1,5",
    "NULL",
    "1d",
    "0x1p1",
    "1e",
    ".",
    "+-1",
    "1 2",
]
INVALID_NUMBERS += [
    "1.2.3",
    "\uff13",
    "1\xa0",
    "\u22121",
    "1\x0b",
    "1\x85",
    "1\u2028",
    "1_0",
]
REPRESENTATIONS_OF_TWO = ["2", "2.", "2.0", "+2.00", "2e0", ".2E+1", "20e-1", "002"]

EDGE_CASE_SPARSE_LINES = {
    None: "skipped",
    "": "skipped",
    "   ": "skipped",
    " #1 2:3": "skipped",
    "1": None,
    "  -0   1:2   003:+1.0e0  ": None,
    "1.0 2:0 5:-1.5 30:0e7": None,
    "0 000000000000000000000004:1": None,
    "2 1:1": "label",
    "1:1 2:1": "label",
    "1\t1:1": "label",
    "\ufeff1 1:1": "label",
    "NaN x": "label",
    "1 1:1 # note": "entry",
    "1 +1:1": "entry",
    "1 1:": "entry",
    "1 :1": "entry",
    "1 1:2:3": "entry",
    "1 1.0:2": "entry",
    "1 1:1e999": "entry",
    "1 1:1\u2028": "entry",
    "1 -2147483648:1": "entry",
    "1 0:1 2:NaN": "entry",
    "1 0:1": "index",
    "1 1000001:1": "index",
    "1 4294967297:1": "index",
    "1 1:1 " + "9" * 400 + ":1": "index",
    "1 2:1 2:1": "index",
    "1 3:0 2:1": "index",
}


def format_tabbed_line(*fields) -> str:
    return "\t".join(map(str, fields))


def format_sparse_lines(features, labels) -> list[str]:
    def format_line(vector, label):
        return " ".join(
            [
                str(label),
                *(
                    f"{feature + 1}:{vector[feature]}"
                    for feature in np.flatnonzero(vector)
                ),
            ]
        )

    return list(map(format_line, features, labels))


def make_lines_df(spark, lines):
    rows = [(line_no, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_local_dataframe(
        spark, rows, "line_id bigint, line_no int, line string"
    )


def make_sparse_examples(spark, features, labels):
    return parse_sparse(
        make_lines_df(spark, format_sparse_lines(features, labels)), labels=None
    )


def make_training_df(spark, features, labels, weights=None):
    weights = np.ones(len(labels)) if weights is None else weights
    lines = [
        format_tabbed_line(*vector, label, weight)
        for vector, label, weight in zip(features, labels, weights)
    ]
    return parse_tabbed(make_lines_df(spark, lines), TabbedLayout(len(features[0])))


def write_text_file(path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))
    return str(path)


def write_line_table(output_dir, name, lines, **columns) -> str:
    """Write ``lines`` to a Parquet table. Rows share one file name and arrival time unless ``columns`` overrides them."""
    positions = range(1, len(lines) + 1)
    defaults = {
        "line_id": positions,
        "file_name": ["a.txt"] * len(lines),
        "line_no": positions,
    }
    defaults |= {"arrived_at": [START] * len(lines), "line": lines}
    schema = (
        pa.unify_schemas([LINE_SCHEMA, SENDER_SCHEMA])
        if name == "score_lines"
        else LINE_SCHEMA
    )
    values = {
        field: list((defaults | columns).get(field, [None] * len(lines)))
        for field in schema.names
    }
    pq.write_table(pa.table(values, schema), output_dir / f"{name}.parquet")
    return str(output_dir / f"{name}.parquet")


def write_model_table(output_dir, models) -> str:
    """Write models to a Parquet table using the minimal schema, which omits width and parameters."""
    node_fields = {
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
    }
    vector_type = pa.list_(pa.float64())
    tree_type = pa.struct(
        {
            "weight": pa.float64(),
            "nodes": pa.list_(pa.struct(node_fields | {"leaf": vector_type})),
        }
    )
    trees = [
        [(tree.weight, [node._asdict() for node in tree.nodes]) for tree in model.trees]
        for model in models
    ]
    table = {
        "model_id": pa.array([model.model_id for model in models], pa.int64()),
        "model_name": pa.array([model.name for model in models], pa.string()),
        "label_file": pa.array(
            [format_label_file(model.labels) for model in models], pa.string()
        ),
        "intercepts": pa.array([model.intercepts for model in models], vector_type),
        "weights": pa.array([model.weights for model in models], pa.list_(vector_type)),
        "trees": pa.array(trees, pa.list_(tree_type)),
    }
    pq.write_table(pa.table(table), output_dir / "saved_models.parquet")
    return str(output_dir / "saved_models.parquet")


def random_tree(rng, depth, n_classes, weight=1.0) -> Tree:
    """Build a random tree whose thresholds equal feature values in the data and whose leaves often have tied classes."""
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        values = rng.integers(1, 3, n_classes) if n_classes else rng.normal(size=1)
        nodes.append(Node.of_leaf(map(float, values)))
        if remaining_depth:
            split = int(rng.integers(16)), float(rng.integers(3))
            nodes[node_index] = Node(
                *split,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth // 2),
            )
        return node_index

    build_subtree(depth)
    return Tree(tuple(nodes), weight)


def random_models(seed=0) -> list[Model]:
    """Build all eight model types, covering unsorted labels, 64-bit IDs, a single-leaf tree and always-tied scores."""
    rng = np.random.default_rng(seed)

    def linear_kwargs(n_rows):
        return {
            "intercepts": rng.normal(size=n_rows).tolist(),
            "weights": rng.normal(size=(n_rows, 16)).tolist(),
        }

    def tree_kwargs(n_trees, depth, n_classes=0):
        return {
            "trees": tuple(
                random_tree(rng, depth, n_classes, 1 / (1 + i)) for i in range(n_trees)
            )
        }

    return [
        Model("logistic", 16, (1.0, -1.0), **linear_kwargs(1), model_id=1),
        Model("logistic", 16, (-1.0, 1.0), [0.0], [[0.0] * 16], model_id=2),
        Model("naive_bayes", 16, (2.0, 10.0, -3.0), **linear_kwargs(3), model_id=3),
        Model("naive_bayes", 16, (2.0, 1.0), **linear_kwargs(2), model_id=4),
        Model(
            "tree_classifier", 16, (1.0, 2.0, 0.0), **tree_kwargs(1, 4, 3), model_id=5
        ),
        Model("tree_classifier", 16, (7.0,), **tree_kwargs(1, 0, 1), model_id=-6),
        Model(
            "forest_classifier",
            16,
            (10.0, 9.0, 2.0),
            **tree_kwargs(4, 3, 3),
            model_id=7,
        ),
        Model("linear", 16, **linear_kwargs(1), model_id=8),
        Model("linear", 16, **linear_kwargs(1), model_id=2**40),
        Model("tree_regressor", 16, **tree_kwargs(1, 4), model_id=10),
        Model("forest_regressor", 16, **tree_kwargs(3, 3), model_id=11),
        Model("boosted_regressor", 16, **tree_kwargs(3, 3), model_id=12),
    ]


def write_edge_case_tables(output_dir) -> str:
    """Write all standard tables with every kind of malformed line, ties, nulls and skew.

    A single line and key account for a third of the rows.
    """
    rng = np.random.default_rng(1)

    def pick(options):
        return options[rng.integers(len(options))]

    def make_dense_lines(make_trailing_fields):
        def make_fields():
            features = [
                *rng.integers(0, 4, 12),
                f"{rng.random():.3f}",
                f" {pick(REPRESENTATIONS_OF_TWO)} ",
            ]
            return [
                *features,
                pick(["0", "-0.0", "0e0", "900"]),
                pick([-1, 0, 1, 2, 3, 4]),
                *make_trailing_fields(),
            ]

        malformed = [
            None,
            "",
            " \t ",
            "\t" * (len(make_fields()) - 1),
            format_tabbed_line(*make_fields(), ""),
            format_tabbed_line(*make_fields()[1:]),
        ]
        malformed.append("1\t" * 30_000)
        for text in INVALID_NUMBERS:
            fields = make_fields()
            fields[rng.integers(len(fields))] = text
            malformed.append(format_tabbed_line(*fields))
        return (
            [format_tabbed_line(*make_fields()) for _ in range(90)]
            + malformed
            + [format_tabbed_line(*make_fields())] * 60
        )

    def make_sparse_line():
        label = rng.integers(2)
        values = (
            rng.random(14) < np.linspace(0.1, 0.6, 14) + 0.3 * label
        ) * rng.integers(1, 4, 14)
        values = [*values, values[3], 2 * values[9], 1]
        return " ".join(
            [
                str(label),
                *(f"{index}:{value}" for index, value in enumerate(values, 1) if value),
            ]
        )

    tables = {
        "binary_lines": make_dense_lines(
            lambda: [pick(["-1", "1", "+1.0", "-1e0", "0"]), pick([1, 2.5, 0, -1])]
        ),
        "class_lines": make_dense_lines(
            lambda: [pick(["2", "2.0", "10", "0.5", "-3", "0", "-0"]), pick([1, 0])]
        ),
        "regress_lines": make_dense_lines(
            lambda: [f"{rng.normal(5):.2f}", pick([1, 2.5, 0, -1])]
        ),
        "score_lines": make_dense_lines(list),
        "sparse_lines": [make_sparse_line() for _ in range(90)]
        + list(EDGE_CASE_SPARSE_LINES)
        + [make_sparse_line()] * 60,
    }
    model_ids = [model.model_id for model in random_models()]
    for name, lines in tables.items():
        lines = [lines[i] for i in rng.permutation(len(lines))]
        write_line_table(
            output_dir,
            name,
            lines,
            line_id=(rng.permutation(len(lines)) * 2**33 - 2**35).tolist(),
            file_name=[pick(["a.txt", "a.txt", "A.txt", "b c/é.txt"]) for _ in lines],
            line_no=[pick([1, int(rng.integers(1, 30))]) for _ in lines],
            arrived_at=[
                START + timedelta(hours=7 * int(rng.integers(12))) for _ in lines
            ],
            feed_id=[pick([None, 1, 1, 2, 3]) for _ in lines],
            model_id=[pick([None, 99, *model_ids]) for _ in lines],
            written_at=[
                pick([None, datetime(1969, 12, 31, 23, 59), START + timedelta(hours=4)])
                for _ in lines
            ],
        )
    write_model_table(output_dir, random_models())
    return str(output_dir)


def write_all_invalid_tables(output_dir) -> str:
    """Write tables with no valid lines, plus a model table that covers only some model types."""
    for name in ("binary_lines", "class_lines", "score_lines", "sparse_lines"):
        write_line_table(output_dir, name, [None, "x"])
    write_line_table(output_dir, "regress_lines", [])
    write_model_table(
        output_dir, [model for model in random_models() if "forest" not in model.name]
    )
    return str(output_dir)
