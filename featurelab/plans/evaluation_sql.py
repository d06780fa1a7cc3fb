"""DuckDB reference queries for the plans in ``evaluation`` that use saved models."""

from featurelab.models.catalogue import CLASSIFIERS, REGRESSORS
from featurelab.plans.tables_sql import VALID, predictions_sql

CONFUSION_COUNTS = f"""
    SELECT model_id, label, prediction, count(*) AS n_lines
    FROM {predictions_sql("binary_lines", "logistic")} JOIN {VALID["binary_lines"]} USING (line_id)
    GROUP BY ALL
    UNION ALL
    SELECT model_id, label, prediction, count(*)
    FROM {predictions_sql("class_lines", "naive_bayes", "tree_classifier", "forest_classifier")}
        JOIN {VALID["class_lines"]} USING (line_id)
    GROUP BY ALL
"""

REGRESSION_ERRORS = f"""
    SELECT model_id, count(*) AS n_lines, sqrt(avg((prediction - label) ** 2)) AS rmse,
        avg(abs(prediction - label)) AS mae,
        IF(min(label) < max(label), 1 - avg((prediction - label) ** 2) / var_pop(label), NULL) AS r2
    FROM {predictions_sql("regress_lines", *REGRESSORS)} JOIN {VALID["regress_lines"]} USING (line_id)
    GROUP BY model_id
"""

_LOGISTIC_MARGINS = f"""
    logistic_models AS (
        SELECT model_id, CAST(split_part(label_file, chr(10), 2) AS DOUBLE) AS positive_label
        FROM saved_models WHERE model_name = 'logistic'),
    outcomes AS (
        SELECT model_id, margin, label = positive_label AS is_positive
        FROM {predictions_sql("binary_lines", "logistic")} JOIN logistic_models USING (model_id)
            JOIN {VALID["binary_lines"]} USING (line_id))"""

# Compute AUC from the Mann-Whitney U statistic of the positive rows, using average ranks for ties.
AREA_UNDER_ROC = f"""
    WITH {_LOGISTIC_MARGINS},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY model_id ORDER BY margin)
            + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS mean_rank
        FROM outcomes)
    SELECT model_id, count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative,
        (sum(mean_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM logistic_models LEFT JOIN ranked USING (model_id) GROUP BY model_id
"""

THRESHOLD_SWEEP = f"""
    WITH {_LOGISTIC_MARGINS},
    decisions AS (
        SELECT model_id, CAST(percent AS INT) AS threshold_percent, is_positive,
            1 / (1 + exp(-margin)) > percent / 100 AS is_flagged
        FROM logistic_models LEFT JOIN outcomes USING (model_id), range(5, 100, 5) thresholds(percent))
    SELECT model_id, threshold_percent,
        count(*) FILTER (is_flagged AND is_positive) AS true_positives,
        count(*) FILTER (is_flagged AND NOT is_positive) AS false_positives,
        count(*) FILTER (NOT is_flagged AND is_positive) AS false_negatives,
        count(*) FILTER (NOT is_flagged AND NOT is_positive) AS true_negatives
    FROM decisions GROUP BY model_id, threshold_percent
"""

CALIBRATION_BANDS = f"""
    WITH {_LOGISTIC_MARGINS},
    chances AS (SELECT *, 1 / (1 + exp(-margin)) AS chance FROM outcomes)
    SELECT model_id, CAST(least(floor(10 * chance), 9) AS INT) AS band, count(*) AS n_lines,
        avg(chance) AS mean_probability, count(*) FILTER (is_positive) / count(*) AS positive_share
    FROM chances GROUP BY model_id, band
"""

PREDICTION_CHANGES = f"""
    WITH predictions AS MATERIALIZED (
        SELECT model_id, model_name, line_id, prediction
        FROM {predictions_sql("score_lines", *CLASSIFIERS)} JOIN saved_models USING (model_id))
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.prediction AS prediction_a, b.prediction AS prediction_b,
        count(*) AS n_lines
    FROM predictions a JOIN predictions b USING (model_name, line_id) WHERE a.model_id < b.model_id
    GROUP BY ALL
"""
