"""DuckDB SQL batch queries that give the expected results of :mod:`shardfit.plans.backfills`."""

from shardfit.plans.evaluation_sql import auc
from shardfit.plans.inputs_sql import CSV_ROWS, READINGS, SCORES, loss
from shardfit.plans.mixtures_sql import POSTERIOR, POWER_SUMS
from shardfit.plans.models_sql import AVERAGE_SHARD_MODELS, SCORE_EXAMPLES

STREAM_CSV_INGEST = f"""
SELECT dataset, count(label) AS n_loaded, count(*) FILTER (label = 1) AS n_positive,
       coalesce(sum(list_sum(list_transform(features, lambda x: abs(x)))), 0) AS abs_sum,
       count(*) FILTER (status <> 'ok') AS n_rejected
FROM {CSV_ROWS} GROUP BY dataset
"""

STREAM_SCORE_EXAMPLES = f"SELECT DISTINCT example_id, model_id, probability, prediction FROM ({SCORE_EXAMPLES})"

STREAM_SHARD_AVERAGE = f"SELECT * EXCLUDE (n_nonzero) FROM ({AVERAGE_SHARD_MODELS})"

STREAM_DAILY_ACCURACY = f"""
SELECT model_id, scored_at::DATE AS scored_day, count(*) AS n_rows,
       avg(((score > 0) = (label = 1))::DOUBLE) AS accuracy, avg({loss("score")}) AS mean_loss
FROM (SELECT DISTINCT * FROM {SCORES} WHERE scored_at IS NOT NULL) GROUP BY ALL
"""

STREAM_RUNNING_AUC = auc(SCORES, "model_id")

STREAM_SENSOR_MOMENTS = f"""
SELECT sensor_id, count(*) AS n_values, avg(reading) AS mean, stddev_pop(reading) AS stddev
FROM (SELECT DISTINCT * FROM {READINGS}) GROUP BY sensor_id
"""

STREAM_DAILY_MIXTURE_STATS = f"""
SELECT measured_at::DATE AS measured_day, mixture_id, component, {POWER_SUMS}
FROM {POSTERIOR} WHERE is_live AND measured_at IS NOT NULL GROUP BY ALL
"""
