"""Test per-site queries against reference implementations that loop over the sites."""

import numpy as np
import pytest

from shardfit.plans import inputs_sql, sites
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows

CURRENT_SITE_VERSIONS_SQL = f"""(
    SELECT * FROM {inputs_sql.SITE_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY published_at DESC, version_id DESC) = 1
)"""


def group_by_site(rows) -> dict:
    return {int(site): rows.take(rows.tag == site)[:2] for site in np.unique(rows.tag)}


def get_site_examples(data, where: str = "true") -> dict:
    return group_by_site(
        data.examples(f"site_id IS NOT NULL AND {where}", tag="site_id")
    )


def get_current_models(data) -> dict:
    return {
        site: np.array(coef)
        for site, coef in data.rows(
            f"SELECT site_id, coef FROM {CURRENT_SITE_VERSIONS_SQL}"
        )
    }


def test_ridge_by_site(spark, data):
    expected = [
        (site, j, c, len(y))
        for site, (x, y) in get_site_examples(data).items()
        for j, c in enumerate(plain.ridge(x, y))
    ]
    assert_rows_equal(sites.ridge_by_site(spark, data.path), expected, absolute=1e-9)


def test_lasso_by_site(spark, data):
    result = sorted(collect_rows(sites.lasso_by_site(spark, data.path)))
    examples = get_site_examples(data)
    assert [row[:2] for row in result] == [
        (site, j) for site in examples for j in range(16)
    ]
    for start, (x, y) in zip(range(0, len(result), 16), examples.values()):
        w = np.array([row[2] for row in result[start : start + 16]])
        assert plain.lasso_kkt_violation(x, y, w, 1.0) < 1e-6
        assert result[start][3:] == (
            pytest.approx(plain.loss(x, y, w) + np.abs(w).sum(), rel=1e-10),
            len(y),
        )


def test_newton_step_by_site(spark, data):
    models, expected = get_current_models(data), []
    for site, (x, y) in get_site_examples(data).items():
        if (w := models.get(site)) is not None:
            grad = plain.gradient(x, y, w) + w
            updated_w = w - np.linalg.solve(plain.hessian(x, w) + np.eye(16), grad)
            expected += [(site, j, grad[j], updated_w[j], len(y)) for j in range(16)]
    assert_rows_equal(
        sites.newton_step_by_site(spark, data.path), expected, absolute=1e-9
    )


def test_site_vs_global(spark, data):
    global_w = plain.ridge(*data.examples("NOT holdout")[:2])
    train = get_site_examples(data, "NOT holdout")
    expected = []
    for site, (x, y) in get_site_examples(data, "holdout").items():
        site_train = train.get(site, (x[:0], y[:0]))
        expected.append(
            (
                site,
                len(site_train[1]),
                len(y),
                *(
                    plain.mean_loss(x, y, w)
                    for w in (plain.ridge(*site_train), global_w)
                ),
            )
        )
    assert_rows_equal(sites.site_vs_global(spark, data.path), expected, absolute=1e-9)


def test_site_model_upsert(spark, data):
    source = (
        f"{inputs_sql.EXAMPLES} LEFT JOIN {CURRENT_SITE_VERSIONS_SQL} USING (site_id)"
    )
    where = "WHERE site_id IS NOT NULL AND coalesce(arrived_at > published_at, true)"
    models = get_current_models(data)
    merged = {site: (w, "kept", 0) for site, w in models.items()}
    for site, (x, y) in group_by_site(
        data.dense(source, tag="site_id", rest=where)
    ).items():
        status = "updated" if site in models else "inserted"
        merged[site] = plain.ridge(x, y, 1.0, models.get(site, 0.0)), status, len(y)
    expected = [
        (site, j, c, status, n)
        for site, (w, status, n) in merged.items()
        for j, c in enumerate(w)
    ]
    assert_rows_equal(
        sites.site_model_upsert(spark, data.path), expected, absolute=1e-9
    )
