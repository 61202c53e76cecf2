"""DuckDB SQL equivalents of the queries in :mod:`shardfit.plans.loading`."""

from shardfit.plans.inputs_sql import (
    CSV_FIELDS,
    CSV_ROWS,
    DENSE_MODELS,
    EXAMPLES,
    SPARSE_MODELS,
    all_finite,
    libsvm_rows,
)

CSV_LOAD = f"SELECT * FROM {CSV_ROWS}"

CSV_FILE_CHECK = f"""
WITH lines AS (
    SELECT file_name, row_number() OVER file AS position, first(len(numbers)) OVER file AS n_fields,
           len(numbers) <> n_fields OR NOT {all_finite("numbers")} OR numbers[1] NOT IN (0, 1) AS bad
    FROM {CSV_FIELDS}
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
)
SELECT file_name, (min(n_fields) - 1)::INT AS n_features, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
       min(position) FILTER (bad) AS first_bad_line, n_bad = 0 AS loadable
FROM lines GROUP BY file_name
"""

LIBSVM_LOAD = f"SELECT line_id, status, label, feature_indices, feature_values FROM {libsvm_rows('libsvm_lines')}"

LIBSVM_WIDTH_CHECK = f"""
WITH lines AS (
    SELECT *, coalesce(max(list_max(feature_indices)) OVER (PARTITION BY dataset), 0) AS width
    FROM {libsvm_rows("libsvm_pair_lines")}
)
SELECT dataset, count(*) AS n_lines, count(label) AS n_valid, count(*) FILTER (label = 1) AS n_positive,
       max(width) AS n_features,
       coalesce(sum(len(list_filter(feature_values, lambda v: v <> 0))), 0)::BIGINT AS n_nonzero,
       n_features > 0 AND count(*) FILTER (feature_indices[-1] = width AND feature_values[-1] = 1) = n_valid
           AS last_is_bias
FROM lines GROUP BY dataset
"""

LIBSVM_TO_DENSE = f"""
WITH lines AS (
    SELECT *, coalesce(max(list_max(feature_indices)) OVER (), 0) AS width
    FROM {libsvm_rows("libsvm_pair_lines")} WHERE status = 'ok'
)
SELECT line_id, dataset, label,
       list_transform(range(1, width + 1), lambda i: coalesce(feature_values[list_position(feature_indices, i)], 0))
           AS features
FROM lines
"""

DENSE_TO_LIBSVM_FILES = f"""
WITH lines AS (
    SELECT if(holdout, 'test', 'train') AS dataset, label, if(holdout, features, list_append(features, 1)) AS x
    FROM {EXAMPLES}
), entries AS (
    SELECT dataset, label, generate_subscripts(x, 1)::INT AS feature_index, unnest(x) AS value FROM lines
)
SELECT dataset, feature_index, count(*) AS n_entries, count(*) FILTER (label = 1) AS n_positive,
       min(value) AS min_value, max(value) AS max_value, sum(abs(value)) AS abs_sum
FROM entries WHERE value <> 0 GROUP BY ALL
"""

MODEL_STORE_ROUNDTRIP = f"""
WITH models AS (
    SELECT model_id, model_name, weights[1:16] AS coefs, weights[17] AS intercept FROM {DENSE_MODELS}
    UNION ALL
    SELECT model_id, model_name, weights[1:len(weights) - 1], weights[-1] FROM {SPARSE_MODELS}
)
SELECT model_id, (generate_subscripts(coefs, 1) - 1)::INT AS feature_idx, unnest(coefs) AS coef, intercept, model_name
FROM models
"""

ASSEMBLE_FEATURES = f"""
SELECT row_id, outcome::DOUBLE AS label, [x1, x2, x3, x4, x5] AS features
FROM design_rows WHERE outcome IN (0, 1) AND {all_finite("[x1, x2, x3, x4, x5]")}
"""

EXAMPLE_QUARANTINE = f"""
SELECT * FROM (
    SELECT example_id, site_id,
           CASE WHEN features IS NULL THEN 'no_features'
                WHEN len(features) <> 16 THEN 'width'
                WHEN NOT {all_finite("features")} THEN 'not_finite'
                WHEN label IS NULL THEN 'no_label'
                WHEN label NOT IN (0, 1) THEN 'label' END AS reason
    FROM examples
) WHERE reason IS NOT NULL
"""
