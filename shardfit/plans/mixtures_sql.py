"""DuckDB SQL equivalents of the single-pass queries in :mod:`shardfit.plans.mixtures`."""

from shardfit.plans.inputs_sql import COMPONENTS, READINGS

POSTERIOR = f"""(
    WITH scored AS (
        SELECT *, ln(weight) - ln(stddev * sqrt(2 * pi())) - pow((reading - mean) / stddev, 2) / 2 AS score,
               max(score) OVER (PARTITION BY row_no, mixture_id) AS top
        FROM (SELECT *, row_number() OVER () AS row_no FROM {READINGS}), {COMPONENTS}
    )
    SELECT *, sum(exp(score - top)) OVER (PARTITION BY row_no, mixture_id) AS total,
           exp(score - top) / total AS gamma, top + ln(total) AS log_density
    FROM scored
)"""

POWER_SUMS = (
    "sum(gamma) AS s0, sum(gamma * reading) AS s1, sum(gamma * reading * reading) AS s2"
)

MIXTURE_START_BY_SENSOR = f"""
SELECT sensor_id, unnest([1, 2, 3]) AS component, unnest([0.3, 0.3, 0.4])::DOUBLE AS weight,
       avg(reading) + unnest([0, -1, 1]) AS mean, greatest(stddev_pop(reading), 0.001) AS stddev
FROM {READINGS} WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

MIXTURE_RESPONSIBILITIES = (
    f"SELECT reading_id, mixture_id, component, gamma FROM {POSTERIOR} WHERE is_live"
)

MIXTURE_EM_STEP = f"""
SELECT mixture_id, component, s0, s1, s2, s0 / n AS weight, if(s0 < 1e-9, old_mean, s1 / s0) AS mean,
       if(s0 < 1e-9, old_stddev, sqrt(greatest(s2 / s0 - pow(s1 / s0, 2), 1e-6))) AS stddev
FROM (
    SELECT mixture_id, component, mean AS old_mean, stddev AS old_stddev, count(*) AS n, {POWER_SUMS}
    FROM {POSTERIOR} GROUP BY ALL
)
"""

MIXTURE_LIKELIHOOD_BY_SENSOR = f"""
SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY mean_log_density DESC, mixture_id) = 1 AS is_best
FROM (
    SELECT sensor_id, mixture_id, count(*) AS n_values, avg(log_density) AS mean_log_density
    FROM {POSTERIOR} WHERE component = 1 GROUP BY ALL
)
"""
