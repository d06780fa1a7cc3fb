"""DuckDB reference queries for the plans in ``prediction`` that produce exact results."""

from featurelab.models.catalogue import MODEL_KINDS
from featurelab.plans.tables_sql import PARSED, predictions_sql

_SELECT_CLASS_PREDICTIONS = "SELECT model_id, line_id, prediction, probability FROM"
_SELECT_VALUE_PREDICTIONS = "SELECT model_id, line_id, prediction FROM"

LOGISTIC_PREDICTIONS = (
    f"{_SELECT_CLASS_PREDICTIONS} {predictions_sql('score_lines', 'logistic')}"
)
NAIVE_BAYES_PREDICTIONS = (
    f"{_SELECT_CLASS_PREDICTIONS} {predictions_sql('score_lines', 'naive_bayes')}"
)
TREE_CLASS_PREDICTIONS = (
    f"{_SELECT_CLASS_PREDICTIONS} {predictions_sql('score_lines', 'tree_classifier')}"
)
FOREST_CLASS_PREDICTIONS = (
    f"{_SELECT_CLASS_PREDICTIONS} {predictions_sql('score_lines', 'forest_classifier')}"
)
LINEAR_PREDICTIONS = (
    f"{_SELECT_VALUE_PREDICTIONS} {predictions_sql('score_lines', 'linear')}"
)
TREE_VALUE_PREDICTIONS = (
    f"{_SELECT_VALUE_PREDICTIONS} {predictions_sql('score_lines', 'tree_regressor')}"
)
FOREST_VALUE_PREDICTIONS = (
    f"{_SELECT_VALUE_PREDICTIONS} {predictions_sql('score_lines', 'forest_regressor')}"
)
BOOSTED_PREDICTIONS = (
    f"{_SELECT_VALUE_PREDICTIONS} {predictions_sql('score_lines', 'boosted_regressor')}"
)

REQUESTED_PREDICTIONS = f"""
    SELECT line_id, model_id,
        CASE WHEN reason IS NOT NULL THEN 'invalid_line'
             WHEN model_name IS NULL THEN 'no_model'
             WHEN model_name = 'naive_bayes' AND list_min(features) < 0 THEN 'negative_feature'
             ELSE 'scored' END AS status,
        prediction, probability
    FROM {PARSED["score_lines"]} LEFT JOIN saved_models USING (model_id)
        LEFT JOIN {predictions_sql("score_lines", *MODEL_KINDS)} USING (model_id, line_id)
"""

TOP_LINES_PER_FEED = f"""
    SELECT scored.model_id, feed_id,
        CAST(row_number() OVER (PARTITION BY scored.model_id, feed_id ORDER BY margin DESC, line_id) AS INT) AS rank,
        line_id, 1 / (1 + exp(-margin)) AS probability
    FROM {predictions_sql("score_lines", "logistic")} scored JOIN score_lines USING (line_id)
    QUALIFY rank <= 20
"""

CURRENT_PREDICTIONS = f"""
    SELECT scored.model_id, file_name, line_no, line_id, prediction
    FROM {predictions_sql("score_lines", "linear")} scored JOIN score_lines USING (line_id)
    QUALIFY row_number() OVER (
        PARTITION BY scored.model_id, file_name, line_no ORDER BY arrived_at DESC, line_id DESC) = 1
"""

DAILY_TOTALS = f"""
    SELECT scored.model_id, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS n_scored,
        avg(prediction) AS mean_prediction
    FROM {predictions_sql("score_lines", "tree_regressor")} scored JOIN score_lines USING (line_id)
    GROUP BY ALL
"""
