"""DuckDB reference queries for the naive Bayes plans in ``training``. The other models have no closed form in SQL."""

from featurelab.plans.tables_sql import NAIVE_BAYES, SPARSE_LINES_AND_ENTRIES

NAIVE_BAYES_WEIGHTS = (
    f"SELECT label, feature, n_lines, log_prior, log_weight FROM {NAIVE_BAYES}"
)

BERNOULLI_WEIGHTS = f"""
    WITH {SPARSE_LINES_AND_ENTRIES},
    classes AS (
        SELECT label, count(*) AS n_lines, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
        FROM lines GROUP BY label),
    present AS (SELECT label, feature, count(*) AS n FROM entries JOIN lines USING (line_id) GROUP BY ALL)
    SELECT label, feature, coalesce(n, 0) AS n_present, log_prior,
        ln((coalesce(n, 0) + 1) / (n_lines + 2)) AS log_weight
    FROM (SELECT * FROM classes, (SELECT DISTINCT feature FROM entries)) LEFT JOIN present USING (label, feature)
"""
