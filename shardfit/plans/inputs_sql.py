"""DuckDB SQL helpers and subqueries that parse and validate the input tables for the other ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def all_finite(array: str) -> str:
    """Build a SQL predicate that is true when a list contains no null, NaN or infinite values."""
    return f"len(list_filter({array}, lambda v: isfinite(v))) = len({array})"


def trimmed(text: str) -> str:
    """Build a SQL expression that strips leading and trailing ASCII whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(text: str) -> str:
    """Build a SQL expression that parses a decimal number, yielding null for any other text."""
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def loss(margin: str) -> str:
    """Build a SQL expression for the logistic loss of the ``label`` column at the given margin."""
    return f"(greatest({margin}, 0) + ln(1 + exp(-abs({margin}))) - label * {margin})"


def sigmoid(margin: str) -> str:
    """Build a SQL expression for the sigmoid of a margin, avoiding overflow."""
    return f"(exp(least({margin}, 0)) / (1 + exp(-abs({margin}))))"


MARGIN = "(list_sum(list_transform(features, lambda x, j: x * weights[j])) + coalesce(weights[17], 0))"

SCORABLE_EXAMPLES = (
    f"(SELECT * FROM examples WHERE len(features) = 16 AND {all_finite('features')})"
)
EXAMPLES = f"(SELECT * FROM {SCORABLE_EXAMPLES} WHERE label IN (0, 1))"
READINGS = "(SELECT * FROM readings WHERE isfinite(reading))"
SCORES = "(SELECT * REPLACE (score + 0.0::DOUBLE AS score) FROM score_log WHERE isfinite(score) AND label IN (0, 1))"
SITE_VERSIONS = (
    f"(SELECT * FROM site_models WHERE len(coef) = 16 AND {all_finite('coef')})"
)

DENSE_MODELS = f"""(
    SELECT * FROM stored_models WHERE input_kind = 'dense' AND len(weights) IN (16, 17) AND {all_finite("weights")}
)"""

SPARSE_MODELS = f"""(
    SELECT * FROM stored_models WHERE input_kind = 'sparse' AND len(weights) > 0 AND {all_finite("weights")}
)"""

DEDUPLICATED_FITS = f"""(
    SELECT * FROM shard_results
    WHERE converged AND len(coef) = 16 AND {all_finite("coef")}
    QUALIFY row_number() OVER (PARTITION BY run_id, penalty, shard ORDER BY finished_at DESC, fit_id DESC) = 1
)"""

COMPONENTS = """(
    SELECT mixture_id, is_live, component::INT AS component, c.mean, c.stddev,
           c.soft_count / sum(c.soft_count) OVER mixture AS weight
    FROM (SELECT *, unnest(components) AS c, generate_subscripts(components, 1) AS component FROM stored_mixtures)
    WINDOW mixture AS (PARTITION BY mixture_id)
    QUALIFY bool_and(coalesce(
        isfinite(c.soft_count) AND isfinite(c.mean) AND isfinite(c.stddev) AND c.soft_count > 0 AND c.stddev > 0,
        false
    )) OVER mixture
)"""

CSV_FIELDS = f"""(
    SELECT *, list_transform(string_split(line_text, ','), lambda f: {number(trimmed("f"))}) AS numbers
    FROM csv_lines
)"""

CSV_ROWS = f"""(
    SELECT line_id, dataset,
           CASE WHEN {trimmed("line_text")} = '' THEN 'blank'
                WHEN len(numbers) <> 17 THEN 'width'
                WHEN NOT {all_finite("numbers")} THEN 'number'
                WHEN numbers[1] NOT IN (0, 1) THEN 'label'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN numbers[1] END AS label,
           CASE WHEN status = 'ok' THEN numbers[2:] END AS features
    FROM {CSV_FIELDS}
)"""


def libsvm_rows(table: str) -> str:
    """Build a subquery that parses each LIBSVM line into a status and, if ``ok``, a label and sparse features."""
    return f"""(
        SELECT * EXCLUDE (text, pieces, y, indices, numbers),
               CASE WHEN text = '' OR starts_with(text, '#') THEN 'skipped'
                    WHEN y IN (0, 1) AND {all_finite("numbers")}
                         AND len(list_filter(indices, lambda i, n: i > if(n = 1, 0, indices[n - 1]))) = len(indices)
                    THEN 'ok' ELSE 'bad' END AS status,
               CASE WHEN status = 'ok' THEN y END AS label,
               CASE WHEN status = 'ok' THEN indices END AS feature_indices,
               CASE WHEN status = 'ok' THEN numbers END AS feature_values
        FROM (
            SELECT *, {number("pieces[1]")} AS y,
                   list_transform(pieces[2:], lambda p: try_cast(regexp_extract(p, '^([0-9]+):', 1) AS INT)) AS indices,
                   list_transform(pieces[2:], lambda p: {number("regexp_replace(p, '^[0-9]+:', '')")}) AS numbers
            FROM (SELECT *, {trimmed("line_text")} AS text, regexp_split_to_array(text, ' +') AS pieces FROM {table})
        )
    )"""
