"""DuckDB reference query for the naive Bayes plan in ``end_to_end``."""

from featurelab.plans.tables_sql import NAIVE_BAYES, VALID

MEAN_PROBABILITIES_BY_PREDICTION = f"""
    WITH classes AS (
        SELECT label, class_index, log_prior, list(log_weight ORDER BY feature) AS log_weights
        FROM {NAIVE_BAYES} GROUP BY label, class_index, log_prior),
    scores AS (
        SELECT line_id, label, class_index, log_prior + list_dot_product(log_weights, features) AS score
        FROM classes, (SELECT line_id, features FROM {VALID["score_lines"]} WHERE list_min(features) >= 0)),
    odds AS (
        SELECT line_id, label, exp(score - max(score) OVER (PARTITION BY line_id)) AS odds,
            first_value(label) OVER (PARTITION BY line_id ORDER BY score DESC, class_index) AS prediction
        FROM scores),
    means AS (
        SELECT prediction, label, count(*) AS n_rows, avg(share) AS mean
        FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY line_id) AS share FROM odds) GROUP BY prediction, label)
    SELECT prediction, n_rows, list(mean ORDER BY label) AS mean_probability FROM means GROUP BY prediction, n_rows
"""
