"""Parse and format tab-separated numeric input for training (features, label, weight) and scoring (features only)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from featurelab.errors import NoExamplesError
from featurelab.frames import with_columns_evaluated_once
from featurelab.functions.numbers import (
    all_finite,
    format_double,
    to_number,
    normalise_negative_zero,
)
from featurelab.functions.sql import double, transform_indices, is_in, regex_full_match

# Splits ``line`` into fields. Empty fields, including trailing ones, are kept so that the label position never shifts.
CELL_TEXTS = "split(line, '\t', -1)"

# For strings limited to these characters, Spark's cast accepts exactly the valid numbers. Checking a character class
# is much cheaper than matching each field against a regex.
LOOKS_NUMERIC = regex_full_match("line", r"[0-9.\t eE+-]*+")

# The label and weight fields that follow the features.
TRAILING_CELLS = 2

# Validation failure reasons, in the order they are checked.
INVALID_REASONS = ("blank", "width", "number", "label")


@dataclass(frozen=True)
class TabbedLayout:
    """Expected fields of a valid line: ``n_features`` numbers and, if ``labelled``, a label and a weight.

    ``labels`` lists the allowed labels; ``None`` allows any number.
    """

    n_features: int
    labelled: bool = True
    labels: tuple[float, ...] | None = None

    @property
    def n_cells(self) -> int:
        return self.n_features + (TRAILING_CELLS if self.labelled else 0)


def infer_layout(lines: DataFrame, *, labelled: bool = True) -> TabbedLayout:
    """Infer the layout from the most common field count among the numeric lines."""
    numeric_df = lines.where(f"{LOOKS_NUMERIC} AND line RLIKE '[0-9]'")
    widths_df = numeric_df.selectExpr(
        f"size({CELL_TEXTS}) - {TRAILING_CELLS if labelled else 0} AS n_features"
    )
    counts_df = widths_df.where("n_features > 0").groupBy("n_features").count()
    most_common = counts_df.orderBy(desc("count"), desc("n_features")).first()
    if most_common is None:
        raise NoExamplesError("no line holds tab-separated features")
    return TabbedLayout(most_common.n_features, labelled)


def parse_tabbed(lines: DataFrame, layout: TabbedLayout) -> DataFrame:
    """Parse lines, adding ``features``, ``reason``, ``bad_cell`` and, for a labelled layout, ``label`` and ``weight``.

    ``reason`` is null for valid lines. Otherwise it is the first match in ``INVALID_REASONS``, and ``features``
    is null. ``bad_cell`` is the 0-based index of the first non-numeric field.
    """
    label_sql = normalise_negative_zero(f"get(cells, {layout.n_features})")
    is_valid_label = (
        "true"
        if layout.labels is None
        else is_in(label_sql, map(double, layout.labels))
    )
    typed_df = with_columns_evaluated_once(
        lines,
        cells=f"IF({LOOKS_NUMERIC}, try_cast({CELL_TEXTS} AS ARRAY<DOUBLE>), NULL)",
    )
    validated_df = with_columns_evaluated_once(
        typed_df,
        reason=f"""
            CASE WHEN size(cells) = {layout.n_cells} AND {all_finite("cells")} THEN IF({is_valid_label}, NULL, 'label')
                 WHEN line IS NULL OR {regex_full_match("line", r"[ \t]*+")} THEN 'blank'
                 WHEN size({CELL_TEXTS}) != {layout.n_cells} THEN 'width'
                 ELSE 'number' END""",
    )
    first_bad_cell = f"array_position(transform({CELL_TEXTS}, text -> {to_number('text')} IS NULL), true) - 1"
    return validated_df.selectExpr(
        "* EXCEPT (cells)",
        f"IF(reason = 'number', INT({first_bad_cell}), NULL) AS bad_cell",
        f"IF(reason IS NULL, slice(cells, 1, {layout.n_features}), NULL) AS features",
        *(
            [f"{label_sql} AS label", f"get(cells, {layout.n_features + 1}) AS weight"]
            if layout.labelled
            else []
        ),
    )


def training_line_sql(n_features: int, features: str, label: str, weight: str) -> str:
    """Build SQL that formats an example as a tab-separated training line."""
    fields_sql = transform_indices(
        range(n_features), lambda index: format_double(f"get({features}, {index})")
    )
    return f"concat_ws('\t', CAST({fields_sql} AS ARRAY<STRING>), {format_double(label)}, {format_double(weight)})"
