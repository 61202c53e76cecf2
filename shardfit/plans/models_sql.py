"""DuckDB SQL equivalents of the queries in :mod:`shardfit.plans.models`."""

from shardfit.plans.inputs_sql import (
    DEDUPLICATED_FITS,
    DENSE_MODELS,
    EXAMPLES,
    MARGIN,
    SCORABLE_EXAMPLES,
    SITE_VERSIONS,
    SPARSE_MODELS,
    libsvm_rows,
    loss,
    sigmoid,
)

_SCORED = f"(SELECT model_id, label, list_append(features, 1) AS x, {MARGIN} AS m FROM {EXAMPLES}, {DENSE_MODELS})"

_WEIGHTS = f"""(
    SELECT model_id, is_live, generate_subscripts(weights, 1) AS j, unnest(weights) AS w FROM {DENSE_MODELS}
)"""

_SHARD_COEFFICIENTS = f"""(
    SELECT run_id, penalty, shard, fit_id, unnest(range(16))::INT AS feature_idx, unnest(coef) AS c
    FROM {DEDUPLICATED_FITS}
)"""

_SPARSE_MARGINS = f"""
entries AS (
    SELECT line_id, label, unnest(list_prepend(0, feature_indices)) AS feature_index,
           unnest(list_prepend(1, feature_values)) AS value
    FROM {libsvm_rows("libsvm_lines")} WHERE status = 'ok'
), sparse_weights AS (
    SELECT model_id, is_live, generate_subscripts(weights, 1) % len(weights) AS feature_index, unnest(weights) AS w
    FROM {SPARSE_MODELS}
), terms AS (
    SELECT *, sum(value * w) OVER (PARTITION BY line_id, model_id) AS m
    FROM entries JOIN sparse_weights USING (feature_index)
)"""

SOFT_THRESHOLD_MODELS = f"""
SELECT version_id, feature_idx, site_id, if(c > 0, c - 0.1, c + 0.1) AS coef
FROM (SELECT version_id, site_id, unnest(range(16))::INT AS feature_idx, unnest(coef) AS c FROM {SITE_VERSIONS})
WHERE abs(c) > 0.1
"""

COEFFICIENT_DRIFT = f"""
WITH versions AS (
    SELECT *, lag(version_id) OVER site AS previous_version_id, coalesce(lag(coef) OVER site, coef) AS previous
    FROM {SITE_VERSIONS}
    WINDOW site AS (PARTITION BY site_id ORDER BY published_at, version_id)
)
SELECT version_id, site_id, list_sum(list_transform(coef, lambda c: abs(c))) AS l1_norm,
       sqrt(list_dot_product(coef, coef)) AS l2_norm, previous_version_id,
       CASE WHEN previous_version_id IS NOT NULL THEN list_distance(coef, previous) END AS distance,
       CASE WHEN previous_version_id IS NOT NULL
            THEN list_dot_product(coef, previous) / nullif(l2_norm * sqrt(list_dot_product(previous, previous)), 0)
       END AS cosine
FROM versions
"""

AVERAGE_SHARD_MODELS = f"""
SELECT run_id, penalty, feature_idx, avg(c) AS coef, count(*) AS n_shards, count(*) FILTER (c <> 0) AS n_nonzero
FROM {_SHARD_COEFFICIENTS} GROUP BY ALL
"""

SHARD_DISAGREEMENT = f"""
SELECT run_id, penalty, shard, fit_id, sqrt(sum(gap * gap)) AS distance, max(abs(gap)) AS max_gap
FROM (SELECT *, c - avg(c) OVER (PARTITION BY run_id, penalty, feature_idx) AS gap FROM {_SHARD_COEFFICIENTS})
GROUP BY ALL
"""

LOGISTIC_GRADIENT = f"""
SELECT model_id, (j - 1)::INT AS feature_idx, coalesce(sum(({sigmoid("m")} - label) * x[j]), 0) AS loss_gradient,
       loss_gradient + w AS gradient
FROM {_WEIGHTS} LEFT JOIN {_SCORED} USING (model_id)
GROUP BY model_id, j, w
"""

LOGISTIC_HESSIAN = f"""
SELECT model_id, (a.j - 1)::INT AS row_idx, (b.j - 1)::INT AS col_idx,
       coalesce(sum({sigmoid("m")} * {sigmoid("-m")} * x[a.j] * x[b.j]), 0) + (a.j = b.j)::INT AS hessian
FROM {_WEIGHTS} a JOIN {_WEIGHTS} b USING (model_id) LEFT JOIN {_SCORED} USING (model_id)
WHERE a.is_live
GROUP BY model_id, a.j, b.j
"""

PENALIZED_OBJECTIVE = f"""
SELECT model_id, count(m) AS n_rows, coalesce(sum({loss("m")}), 0) AS nll,
       nll + squares / 2 AS ridge_objective, nll + absolutes AS lasso_objective
FROM (SELECT model_id, sum(w * w) AS squares, sum(abs(w)) AS absolutes FROM {_WEIGHTS} GROUP BY model_id)
LEFT JOIN {_SCORED} USING (model_id)
GROUP BY model_id, squares, absolutes
"""

SPARSE_GRADIENT = f"""
WITH {_SPARSE_MARGINS}
SELECT model_id, feature_index::INT AS feature_index,
       sum(({sigmoid("m")} - label) * value) / (SELECT count(DISTINCT line_id) FROM entries) AS gradient
FROM terms GROUP BY model_id, feature_index
"""

SCORE_EXAMPLES = f"""
SELECT example_id, model_id, m AS margin, {sigmoid("m")} AS probability, (m > 0)::DOUBLE AS prediction
FROM (SELECT example_id, model_id, {MARGIN} AS m FROM {SCORABLE_EXAMPLES}, {DENSE_MODELS} WHERE is_live)
"""

SCORE_SPARSE_LINES = f"""
WITH {_SPARSE_MARGINS}
SELECT line_id, model_id, m AS margin, {sigmoid("m")} AS probability FROM terms WHERE is_live AND feature_index = 0
"""

SCORE_BY_SITE_MODEL = f"""
WITH matched AS (
    SELECT example_id, version_id, features, coalesce(coef, features) AS coef
    FROM (SELECT *, row_number() OVER () AS row_no FROM {SCORABLE_EXAMPLES}) e
    LEFT JOIN {SITE_VERSIONS} v ON e.site_id = v.site_id AND published_at <= observed_at
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY published_at DESC, version_id DESC) = 1
)
SELECT example_id, version_id, CASE WHEN version_id IS NOT NULL THEN list_dot_product(features, coef) END AS margin,
       (margin > 0)::DOUBLE AS prediction
FROM matched
"""
