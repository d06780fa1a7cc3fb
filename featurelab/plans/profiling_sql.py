"""DuckDB reference queries for the exact (non-approximate) plans in ``profiling``."""

from featurelab.plans.tables_sql import (
    SPARSE_LINES_AND_ENTRIES,
    contingency_sql,
    mutual_information_sql,
)

VALUE_LABEL_COUNTS = f"""
    WITH {SPARSE_LINES_AND_ENTRIES}
    SELECT feature, x AS value, label, n AS n_lines FROM {contingency_sql("SELECT line_id, 0 AS z, label FROM lines")}
"""

RELEVANCE_RANKING = f"""
    WITH {SPARSE_LINES_AND_ENTRIES},
    scores AS (
        SELECT feature, n_values, round(entropy, 9) AS entropy, round(relevance, 9) AS relevance FROM {mutual_information_sql()})
    SELECT *, CAST(row_number() OVER (ORDER BY relevance DESC, feature) AS INT) AS rank FROM scores
"""

PAIRWISE_MUTUAL_INFORMATION = f"""
    WITH {SPARSE_LINES_AND_ENTRIES},
    best AS (SELECT feature FROM {mutual_information_sql()} ORDER BY round(relevance, 9) DESC, feature LIMIT 50),
    dense AS MATERIALIZED (
        SELECT line_id, label, feature, coalesce(x, 0) AS x
        FROM (SELECT * FROM lines, best) LEFT JOIN entries USING (line_id, feature)),
    cells AS (
        SELECT [a.feature, b.feature] AS pair, a.x, b.x AS z, a.label, count(*) AS n
        FROM dense a JOIN dense b ON a.line_id = b.line_id AND a.feature < b.feature
        GROUP BY a.feature, b.feature, a.x, b.x, a.label),
    margins AS (
        SELECT *, sum(n) OVER (PARTITION BY pair) AS total,
            sum(n) OVER (PARTITION BY pair, x) AS n_x,
            sum(n) OVER (PARTITION BY pair, label) AS n_y,
            sum(n) OVER (PARTITION BY pair, z) AS n_z,
            sum(n) OVER (PARTITION BY pair, x, label) AS n_xy,
            sum(n) OVER (PARTITION BY pair, x, z) AS n_xz,
            sum(n) OVER (PARTITION BY pair, z, label) AS n_zy
        FROM cells)
    SELECT pair[1] AS feature_a, pair[2] AS feature_b,
        round(greatest(sum(n / total * log2(n_xz * total / (n_x * n_z))), 0), 9) AS mutual_information,
        round(greatest(sum(n / total * log2(n * n_y / (n_xy * n_zy))), 0), 9) AS conditional_information
    FROM margins GROUP BY pair
"""

DUPLICATE_FEATURES = f"""
    WITH {SPARSE_LINES_AND_ENTRIES},
    columns AS (
        SELECT feature, count(*) AS n_nonzero, list(row(line_id, x) ORDER BY line_id) AS cells
        FROM entries GROUP BY feature)
    SELECT feature, min(feature) OVER (PARTITION BY cells) AS same_as, n_nonzero FROM columns QUALIFY same_as < feature
"""

ENTRY_PENALTIES = f"""
    WITH {SPARSE_LINES_AND_ENTRIES},
    sums AS (
        SELECT feature, sum(n) AS total, sum(n * x) AS x, sum(n * x * x) AS xx, sum(n * label) AS y,
            sum(n * x * label) AS xy, min(x) < max(x) AS varies
        FROM {contingency_sql("SELECT line_id, 0 AS z, label FROM lines")} GROUP BY feature)
    SELECT feature,
        IF(varies, round(abs(xy - x * y / total) / total / sqrt((xx - x * x / total) / (total - 1)), 9), 0)
            AS entry_penalty
    FROM sums
"""
