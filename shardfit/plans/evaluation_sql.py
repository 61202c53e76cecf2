"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`shardfit.plans.evaluation`."""

from shardfit.plans.inputs_sql import DENSE_MODELS, EXAMPLES, MARGIN, SCORES, loss


def auc(scores: str, *group_cols: str) -> str:
    """Build a query for class counts and AUC per group, using the rank sum of the positives."""
    keys = "".join(f"{name}, " for name in group_cols)
    return f"""
    SELECT {keys}count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys}true ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}score) - 1) / 2 AS mid_rank
        FROM {scores}
    ) GROUP BY ({", ".join(group_cols)})
    """


EVALUATE_STORED_MODELS = f"""
WITH scored AS (SELECT model_id, label, {MARGIN} AS score FROM {EXAMPLES}, {DENSE_MODELS} WHERE holdout)
SELECT model_id, count(label) AS n_test, avg(((score > 0) = (label = 1))::DOUBLE) AS accuracy, min(auc) AS auc,
       avg({loss("score")}) AS mean_loss
FROM {DENSE_MODELS} LEFT JOIN scored USING (model_id) LEFT JOIN ({auc("scored", "model_id")}) USING (model_id)
GROUP BY model_id
"""

ACCURACY_BY_MODEL = f"""
SELECT model_id,
       count(*) FILTER (score > 0 AND label = 1) AS true_pos, count(*) FILTER (score > 0 AND label = 0) AS false_pos,
       count(*) FILTER (score <= 0 AND label = 0) AS true_neg, count(*) FILTER (score <= 0 AND label = 1) AS false_neg,
       (true_pos + true_neg) / count(*) AS accuracy, avg({loss("score")}) AS mean_loss
FROM {SCORES} GROUP BY model_id
"""

ROC_AUC_OVERALL = auc(SCORES)

ROC_AUC_BY_MODEL_SITE = auc(SCORES, "model_id", "site_id")

ROC_CURVE = f"""
SELECT DISTINCT model_id, score AS threshold,
       count(*) FILTER (label = 1) OVER above AS true_pos, count(*) FILTER (label = 0) OVER above AS false_pos,
       true_pos / nullif(sum(label) OVER model, 0) AS tpr, false_pos / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM {SCORES}
WINDOW model AS (PARTITION BY model_id), above AS (PARTITION BY model_id ORDER BY score DESC)
"""

BEST_THRESHOLD = f"""
WITH candidates AS (
    SELECT model_id, score, count(label) OVER model AS n_rows,
           count(*) FILTER (label = 0) OVER up_to + count(*) FILTER (label = 1) OVER model
               - count(*) FILTER (label = 1) OVER up_to AS n_right
    FROM (SELECT model_id, score, label FROM {SCORES} UNION ALL SELECT DISTINCT model_id, 0, NULL FROM {SCORES})
    WINDOW model AS (PARTITION BY model_id), up_to AS (PARTITION BY model_id ORDER BY score)
)
SELECT model_id, first(score ORDER BY n_right DESC, score) AS threshold, max(n_right) / n_rows AS accuracy,
       max(n_right) FILTER (score = 0) / n_rows AS default_accuracy, n_rows
FROM candidates GROUP BY model_id, n_rows
"""

AUC_DIFFERENCE_TEST = f"""
WITH held_out AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {EXAMPLES} WHERE holdout),
scored AS (SELECT row_no, model_id, label = 1 AS is_positive, {MARGIN} AS score FROM held_out, {DENSE_MODELS}),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model_id ORDER BY score)
           - rank() OVER (PARTITION BY model_id, is_positive ORDER BY score) AS below,
           count(*) OVER (PARTITION BY model_id, score)
           - count(*) OVER (PARTITION BY model_id, is_positive, score) AS tied,
           count(*) OVER (PARTITION BY model_id) - count(*) OVER (PARTITION BY model_id, is_positive) AS rivals
    FROM scored
),
placed AS (
    SELECT *, if(is_positive, below + tied / 2, rivals - below - tied / 2) / nullif(rivals, 0) AS placement FROM ranked
),
gaps AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.is_positive, a.placement - b.placement AS gap
    FROM placed a JOIN placed b USING (row_no)
),
ids AS (SELECT model_id FROM {DENSE_MODELS})
SELECT model_a, model_b, avg(gap) FILTER (is_positive) AS auc_difference,
       sqrt(var_samp(gap) FILTER (is_positive) / count(gap) FILTER (is_positive)
            + var_samp(gap) FILTER (NOT is_positive) / count(gap) FILTER (NOT is_positive)) AS std_error
FROM (SELECT a.model_id AS model_a, b.model_id AS model_b FROM ids a JOIN ids b ON a.model_id < b.model_id)
LEFT JOIN gaps USING (model_a, model_b)
GROUP BY model_a, model_b
"""
