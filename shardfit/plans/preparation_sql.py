"""DuckDB SQL equivalents of the queries in :mod:`shardfit.plans.preparation` that do not use random sampling."""

from shardfit.plans.inputs_sql import EXAMPLES, all_finite

SHAPE_BY_SITE = f"""
SELECT site_id, count(*) AS n_rows, min(len(features))::INT AS min_width, max(len(features))::INT AS max_width,
       count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (is_valid AND label = 1) AS n_positive
FROM (SELECT *, label IN (0, 1) AND len(features) = 16 AND {all_finite("features")} AS is_valid FROM examples)
GROUP BY site_id
"""

FEATURE_MOMENTS = f"""
SELECT holdout, feature_idx, count(*) AS n_rows, avg(x) AS mean, stddev_pop(x) AS stddev,
       count(*) FILTER (x <> 0) AS n_nonzero
FROM (SELECT holdout, unnest(range(16))::INT AS feature_idx, unnest(features) AS x FROM {EXAMPLES})
GROUP BY ALL
"""

MOMENTS_BY_SENSOR = """
SELECT sensor_id, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS stddev
FROM (SELECT sensor_id, CASE WHEN isfinite(reading) THEN reading END AS x FROM readings)
GROUP BY sensor_id
"""

# Cast through VARCHAR so that rounding applies to the shortest decimal representation.
# Doubles with magnitude >= 1e15 have fewer than four decimal places and need no rounding.
QUANTIZE_READINGS = """
SELECT reading_id,
       CASE WHEN abs(reading) < 1e15 THEN round(reading::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE
            WHEN isfinite(reading) THEN reading END AS rounded
FROM readings
"""

SHARD_BY_ORDER = """
SELECT example_id, least(position // (n // 10), 9)::INT AS shard
FROM (
    SELECT example_id, count(*) OVER () AS n,
           row_number() OVER (ORDER BY observed_at NULLS LAST, example_id) - 1 AS position
    FROM examples
) WHERE n >= 10
"""
