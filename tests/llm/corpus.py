"""Small test corpora. All texts are synthetic."""

import random
import re

from featurelab.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "score",
    "digest",
    "document",
    "salt",
    "found",
    "origin",
    "length",
    "lines",
    "node",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "12 + 34"),
    (904, "Été chaud \U0001f600 中文  é\x00"),
    (905, "a row that is there twice"),
    (905, "a row that is there twice"),
    (906, "an id with one text"),
    (906, "and the same id with another"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
]


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    return (
        create_local_dataframe(spark, rows, schema)
        .selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, n, n_kinds=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n)]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
