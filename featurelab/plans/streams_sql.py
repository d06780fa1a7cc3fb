"""DuckDB reference queries for the final results of the stateful plans in ``streams``."""

from featurelab.plans.tables_sql import (
    NAIVE_BAYES,
    SPARSE_LINES_AND_ENTRIES,
    mutual_information_sql,
    predictions_sql,
)

HOURLY_LABEL_COUNTS = f"""
    SELECT scored.model_id, date_trunc('hour', coalesce(written_at, arrived_at)) AS hour_start, prediction,
        count(*) AS n_lines
    FROM {predictions_sql("score_lines", "logistic")} scored JOIN score_lines USING (line_id)
    GROUP BY ALL
"""

FINAL_RELEVANCE = f"""
    WITH {SPARSE_LINES_AND_ENTRIES} SELECT feature, n_nonzero, round(relevance, 9) AS relevance FROM {mutual_information_sql()}
"""

FINAL_NAIVE_BAYES_WEIGHTS = (
    f"SELECT label, feature, class_index, log_prior, log_weight FROM {NAIVE_BAYES}"
)
