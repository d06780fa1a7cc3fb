"""DuckDB reference queries for the information criteria in ``selection``. The greedy loop is unrolled into CTEs."""

from featurelab.plans.tables_sql import (
    SPARSE_LINES_AND_ENTRIES,
    VALID,
    mutual_information_sql,
)

_CHARGES = {
    "mim": "0",
    "mifs": "sum(mutual)",
    "jmi": "avg(mutual - conditional)",
    "mrmr": "avg(mutual)",
    "icap": "sum(greatest(mutual - conditional, 0))",
    "if": "max(mutual - conditional)",
}


def _selection_sql(method: str, k: int) -> str:
    """Build a subquery that greedily selects ``k`` features from the ``lines`` and ``entries`` tables.

    Its columns are ``rank``, ``feature`` and ``score``.
    """
    ctes = [
        f"candidates AS MATERIALIZED (SELECT feature, relevance FROM {mutual_information_sql()})",
        "picks_0 AS (SELECT 0 AS rank, 0 AS feature, 0e0 AS score WHERE false)",
        "pairs_0 AS (SELECT 0 AS feature, 0e0 AS mutual, 0e0 AS conditional WHERE false)",
    ]
    for rank in range(1, k + 1):
        context_sql = f"""
            SELECT line_id, coalesce(x, 0) AS z, label
            FROM lines LEFT JOIN (SELECT * FROM entries JOIN picks_{rank} USING (feature) WHERE rank = {rank})
                USING (line_id)"""
        ctes += [
            f"""picks_{rank} AS MATERIALIZED (
                SELECT * FROM picks_{rank - 1}
                UNION ALL (
                    SELECT {rank}, feature, round(relevance - coalesce({_CHARGES[method]}, 0), 9) + 0.0 AS score
                    FROM candidates ANTI JOIN picks_{rank - 1} USING (feature)
                        LEFT JOIN pairs_{rank - 1} USING (feature)
                    GROUP BY feature, relevance ORDER BY score DESC, feature LIMIT 1))""",
            f"""pairs_{rank} AS MATERIALIZED (
                SELECT * FROM pairs_{rank - 1}
                UNION ALL
                SELECT feature, mutual, conditional FROM {mutual_information_sql(context_sql)})""",
        ]
    return f"(WITH {', '.join(ctes[:-1])} SELECT * FROM picks_{k})"


MIM_PICKS = f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM {_selection_sql('mim', 10)}"
MIFS_PICKS = (
    f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM {_selection_sql('mifs', 10)}"
)
JMI_PICKS = f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM {_selection_sql('jmi', 10)}"
MRMR_PICKS = (
    f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM {_selection_sql('mrmr', 10)}"
)
ICAP_PICKS = (
    f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM {_selection_sql('icap', 10)}"
)
IF_PICKS = f"WITH {SPARSE_LINES_AND_ENTRIES} SELECT * FROM {_selection_sql('if', 10)}"

BINNED_JMI_PICKS = f"""
    WITH lines AS MATERIALIZED (SELECT line_id, label, features FROM {VALID["class_lines"]}),
    cells AS (
        SELECT line_id, CAST(generate_subscripts(features, 1) - 1 AS INT) AS feature, unnest(features) AS x FROM lines),
    ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM cells GROUP BY feature),
    entries AS MATERIALIZED (
        SELECT line_id, feature, 1 + IF(low = high, 0, least(floor(16 * (x - low) / (high - low)), 15)) AS x
        FROM cells JOIN ranges USING (feature))
    SELECT * FROM {_selection_sql("jmi", 8)}
"""

_ALL_PICKS = " UNION ALL ".join(
    f"SELECT {position} AS position, '{method}' AS method, * FROM {_selection_sql(method, 10)}"
    for position, method in enumerate(_CHARGES)
)
VOTES = f"""
    WITH {SPARSE_LINES_AND_ENTRIES}
    SELECT feature, list(method ORDER BY position) AS methods, min(rank) AS best_rank
    FROM ({_ALL_PICKS}) GROUP BY feature
"""

_RANKS_WITHOUT_A_FOLD = " UNION ALL ".join(f"""
    SELECT feature, row_number() OVER (ORDER BY round(relevance, 9) DESC, feature) AS rank
    FROM {mutual_information_sql(f"SELECT line_id, 0 AS z, label FROM lines WHERE line_no % 5 <> {fold}")}
    """ for fold in range(5))
RANK_STABILITY = f"""
    WITH {SPARSE_LINES_AND_ENTRIES}
    SELECT feature, CAST(count(*) AS INT) AS n_runs, CAST(min(rank) AS INT) AS best_rank,
        CAST(max(rank) AS INT) AS worst_rank
    FROM ({_RANKS_WITHOUT_A_FOLD}) WHERE rank <= 30 GROUP BY feature
"""

VALUES_OF_MRMR_PICKS = f"""
    WITH {SPARSE_LINES_AND_ENTRIES},
    chosen AS (SELECT coalesce(list(feature ORDER BY rank), []) AS picks FROM {_selection_sql("mrmr", 10)})
    SELECT line_id, label,
        list_transform(picks, lambda pick: coalesce(amounts[list_position(indices, pick + 1)], 0)) AS features
    FROM lines, chosen
"""
