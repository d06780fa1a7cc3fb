"""DuckDB subqueries for the text formats and saved models, shared by the other ``*_sql`` modules.

This reference SQL favours readability over performance and shares no code with the Spark implementation.
"""

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_number_sql(expr: str) -> str:
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, ' *{NUMBER} *') AND isfinite({value}) THEN {value} + 0.0 END"


def _parse_tabbed_sql(
    table: str, n_fields: int, invalid_label_condition: str = "false"
) -> str:
    return rf"""(
        SELECT *, cells[1:16] AS features, cells[17] AS label, cells[18] AS weight,
            CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t]*') THEN 'blank'
                 WHEN len(cells) <> {n_fields} THEN 'width'
                 WHEN list_count(cells) < {n_fields} THEN 'number'
                 WHEN {invalid_label_condition} THEN 'label' END AS reason
        FROM (SELECT *, list_transform(string_split(line, chr(9)), lambda cell: {_parse_number_sql("cell")}) AS cells
              FROM {table}))"""


PARSED = {
    "binary_lines": _parse_tabbed_sql("binary_lines", 18, "cells[17] NOT IN (-1, 1)"),
    "class_lines": _parse_tabbed_sql("class_lines", 18),
    "regress_lines": _parse_tabbed_sql("regress_lines", 18),
    "score_lines": _parse_tabbed_sql("score_lines", 16),
}
VALID = {
    table: f"(SELECT * FROM {parsed} WHERE reason IS NULL)"
    for table, parsed in PARSED.items()
}

PARSED_SPARSE = f"""(
    WITH tokens AS (
        SELECT *, list_filter(string_split(line, ' '), lambda token: token <> '') AS tokens FROM sparse_lines
    ), typed AS (
        SELECT *, {_parse_number_sql("tokens[1]")} AS label,
            list_transform(tokens[2:], lambda token: TRY_CAST(split_part(token, ':', 1) AS DOUBLE)) AS indices,
            list_transform(tokens[2:], lambda token: {_parse_number_sql("regexp_extract(token, '^[0-9]+:(.*)$', 1)")}) AS amounts
        FROM tokens
    )
    SELECT *,
        CASE WHEN coalesce(len(tokens), 0) = 0 OR starts_with(tokens[1], '#') THEN 'skipped'
             WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label'
             WHEN list_count(amounts) < len(amounts) THEN 'entry'
             WHEN len(list_filter(list_zip(indices, list_prepend(0, indices), true),
                                  lambda pair: pair[1] > pair[2] AND pair[1] <= 1000000)) < len(indices) THEN 'index'
        END AS reason
    FROM typed)"""

VALID_SPARSE = f"(SELECT * FROM {PARSED_SPARSE} WHERE reason IS NULL)"

# Two common table expressions: the valid sparse lines, and their non-zero entries.
SPARSE_LINES_AND_ENTRIES = f"""
    lines AS MATERIALIZED (SELECT line_id, line_no, label, indices, amounts FROM {VALID_SPARSE}),
    entries AS MATERIALIZED (
        SELECT * FROM (SELECT line_id, CAST(unnest(indices) - 1 AS INT) AS feature, unnest(amounts) AS x FROM lines)
        WHERE x <> 0)"""


def contingency_sql(context_sql: str) -> str:
    """Build a contingency table of line counts ``n`` by ``feature``, value ``x`` (including 0), ``z`` and ``label``.

    ``context_sql`` supplies ``z`` and ``label`` for each ``line_id``.
    """
    return f"""(
        WITH context AS ({context_sql}),
        written AS (SELECT feature, x, z, label, count(*) AS n FROM entries JOIN context USING (line_id) GROUP BY ALL),
        sizes AS (SELECT z, label, count(*) AS size FROM context GROUP BY ALL)
        SELECT * FROM written
        UNION ALL
        SELECT feature, 0, z, label, CAST(size - coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT * FROM (SELECT DISTINCT feature FROM written), sizes) LEFT JOIN written USING (feature, z, label)
        GROUP BY feature, z, label, size HAVING size > coalesce(sum(n), 0))"""


def mutual_information_sql(
    context_sql: str = "SELECT line_id, 0 AS z, label FROM lines",
) -> str:
    """Build a subquery for H(X), I(X;label), I(X;z) and I(X;z|label) of each feature X in ``contingency_sql``."""
    return f"""(
        SELECT feature, count(DISTINCT x) AS n_values, CAST(sum(n) FILTER (x <> 0) AS BIGINT) AS n_nonzero,
            sum(n / total * log2(total / n_x)) AS entropy,
            greatest(sum(n / total * log2(n_xy * total / (n_x * n_y))), 0) AS relevance,
            greatest(sum(n / total * log2(n_xz * total / (n_x * n_z))), 0) AS mutual,
            greatest(sum(n / total * log2(n * n_y / (n_xy * n_zy))), 0) AS conditional
        FROM (SELECT *, sum(n) OVER (PARTITION BY feature) AS total,
                  sum(n) OVER (PARTITION BY feature, x) AS n_x,
                  sum(n) OVER (PARTITION BY feature, label) AS n_y,
                  sum(n) OVER (PARTITION BY feature, z) AS n_z,
                  sum(n) OVER (PARTITION BY feature, x, label) AS n_xy,
                  sum(n) OVER (PARTITION BY feature, x, z) AS n_xz,
                  sum(n) OVER (PARTITION BY feature, z, label) AS n_zy
              FROM {contingency_sql(context_sql)})
        GROUP BY feature)"""


def predictions_sql(table: str, *model_names: str) -> str:
    """Build a subquery that scores the valid lines of ``table`` with the saved models of the given types.

    Its columns are ``model_id``, ``line_id``, ``margin``, ``prediction`` and ``probability``.
    """
    return f"""(
        WITH RECURSIVE
        lines AS MATERIALIZED (SELECT line_id, features FROM {VALID[table]}),
        models AS MATERIALIZED (
            SELECT *, CAST(string_split(label_file, chr(10))[:-2] AS DOUBLE[]) AS labels
            FROM saved_models WHERE model_name IN ({", ".join(map(repr, model_names))})),
        nodes AS MATERIALIZED (
            SELECT model_id, tree_no, tree.weight, generate_subscripts(tree.nodes, 1) - 1 AS node_no,
                unnest(tree.nodes) AS node
            FROM (SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models)),
        walk AS (
            SELECT model_id, tree_no, node_no, line_id FROM nodes, lines WHERE node_no = 0
            UNION ALL
            SELECT model_id, tree_no,
                IF(features[node.feature + 1] <= node.threshold, node.left_node, node.right_node), line_id
            FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN lines USING (line_id)
            WHERE node.feature >= 0),
        votes AS (
            SELECT model_id, line_id, tree_no, weight, list_sum(node.leaf) AS leaf_total,
                generate_subscripts(node.leaf, 1) AS class_no, unnest(node.leaf) AS vote
            FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE node.feature = -1),
        margins AS (
            SELECT model_id, model_name, line_id, class_no,
                intercepts[class_no] + list_dot_product(weights[class_no], features) AS margin
            FROM (SELECT *, generate_subscripts(intercepts, 1) AS class_no FROM models), lines
            WHERE model_name <> 'naive_bayes' OR list_min(features) >= 0),
        shares AS (
            SELECT model_id, line_id, margin, unnest([1, 2]) AS class_no,
                unnest([1 / (1 + exp(margin)), 1 / (1 + exp(-margin))]) AS share
            FROM margins WHERE model_name = 'logistic'
            UNION ALL
            SELECT model_id, line_id, NULL, class_no, odds / sum(odds) OVER (PARTITION BY model_id, line_id)
            FROM (SELECT *, exp(margin - max(margin) OVER (PARTITION BY model_id, line_id)) AS odds
                  FROM margins WHERE model_name = 'naive_bayes')
            UNION ALL
            SELECT model_id, line_id, NULL, class_no, sum(vote / leaf_total ORDER BY tree_no) / count(*)
            FROM votes JOIN models USING (model_id) WHERE model_name LIKE '%classifier'
            GROUP BY model_id, line_id, class_no)
        SELECT model_id, line_id, any_value(margin) AS margin,
            first(labels[class_no] ORDER BY share DESC, class_no) AS prediction,
            list(share ORDER BY labels[class_no]) AS probability
        FROM shares JOIN models USING (model_id) GROUP BY model_id, line_id
        UNION ALL
        SELECT model_id, line_id, margin, margin, NULL FROM margins WHERE model_name = 'linear'
        UNION ALL
        SELECT model_id, line_id, NULL,
            IF(model_name = 'boosted_regressor', sum(weight * vote ORDER BY tree_no),
               sum(vote ORDER BY tree_no) / count(*)), NULL
        FROM votes JOIN models USING (model_id) WHERE model_name LIKE '%regressor'
        GROUP BY model_id, model_name, line_id)"""


# Multinomial naive Bayes with add-one smoothing on the multi-class lines, excluding those with negative feature values.
NAIVE_BAYES = f"""(
    WITH lines AS MATERIALIZED (SELECT label, features FROM {VALID["class_lines"]} WHERE list_min(features) >= 0),
    classes AS (
        SELECT label, count(*) AS n_lines,
            CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INT) AS class_index,
            ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
        FROM lines GROUP BY label),
    weights AS (
        SELECT label, feature, ln((sum(x) + 1) / sum(sum(x) + 1) OVER (PARTITION BY label)) AS log_weight
        FROM (SELECT label, CAST(generate_subscripts(features, 1) - 1 AS INT) AS feature, unnest(features) AS x
              FROM lines)
        GROUP BY label, feature)
    SELECT * FROM classes JOIN weights USING (label))"""
