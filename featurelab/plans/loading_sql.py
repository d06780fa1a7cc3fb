"""DuckDB reference queries for the plans in ``loading``."""

from featurelab.plans.tables_sql import PARSED, PARSED_SPARSE, VALID, VALID_SPARSE

SPARSE_VECTORS = f"""
    SELECT line_id, label, CAST(coalesce(max(list_max(indices)) OVER (), 0) AS INT) AS width,
        list_transform(kept, lambda entry: CAST(entry[1] - 1 AS INT)) AS features,
        list_transform(kept, lambda entry: entry[2]) AS feature_values
    FROM (SELECT *, list_filter(list_zip(indices, amounts), lambda entry: entry[2] <> 0) AS kept FROM {VALID_SPARSE})
"""

TRAINING_EXAMPLES = (
    f"SELECT line_id, label, weight, features FROM {VALID['regress_lines']}"
)

SCORING_VECTORS = f"SELECT line_id, feed_id, features FROM {VALID['score_lines']}"

INVALID_SPARSE_LINES = f"SELECT line_id, file_name, line_no, reason FROM {PARSED_SPARSE} WHERE reason <> 'skipped'"

INVALID_TABBED_LINES = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, line_id, reason,
        CASE WHEN reason = 'number'
             THEN CAST(list_position(list_transform(cells, lambda cell: cell IS NULL), true) - 1 AS INT) END AS bad_cell
    FROM {parsed_sql} WHERE reason IS NOT NULL
    """ for table, parsed_sql in PARSED.items())

LABEL_DICTIONARY = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INT) AS class_index, label, count(*) AS n_lines
    FROM {VALID["class_lines"]} GROUP BY label
"""

INDEXED_EXAMPLES = f"""
    SELECT line_id, class_index, weight, features FROM {VALID["class_lines"]} JOIN ({LABEL_DICTIONARY}) USING (label)
"""

SPARSE_TEXT = f"""
    SELECT line_id,
        concat(IF(label = 1, '1', '0'),
               string_agg(' ' || position || ':' || trim(text, ' '), '' ORDER BY position) FILTER (x <> 0)) AS line
    FROM (SELECT line_id, label, generate_subscripts(features, 1) AS position, unnest(features) AS x,
              unnest(string_split(line, chr(9))[1:16]) AS text
          FROM {VALID["binary_lines"]})
    GROUP BY line_id, label
"""
