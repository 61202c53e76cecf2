"""Test secret scanning. All credentials in this file are fake."""

import random
import string

import numpy as np
import pyarrow.compute
import pytest
from pyspark.sql import DataFrame, functions, types

from shardfit.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_secret_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, table

FAKE_HEX_SECRET = "0123456789abcdef01234567"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = table(
        spark,
        [
            *((i, prose(rng, 100)) for i in range(300)),
            *((None, text) for text in EDGE_CASE_TEXTS),
        ],
    )
    return train_secret_model(generate_training_samples(docs_df, max_samples=6000))


def scan(spark, model, texts):
    spans_by_doc = dict(
        find_secrets(table(spark, list(enumerate(texts))), model).collect()
    )
    return [
        [(span.kind, texts[i][span.start : span.end]) for span in spans_by_doc[i]]
        for i in range(len(texts))
    ]


def test_pattern_matches_respect_min_length_and_order(spark, model, any_limits):
    cases = {
        f'é💥 Token = "{FAKE_HEX_SECRET}" end': [
            ("assign", f'Token = "{FAKE_HEX_SECRET}'),
            ("hex", FAKE_HEX_SECRET),
        ],
        "password=abcde PASSWD:abcdef": [("assign", "PASSWD:abcdef")],
        "apikey' : 'x.y-z_1": [("assign", "apikey' : 'x.y-z_1")],
        "secret=token=hunter22": [("assign", "secret=token=hunter22")],
        "token: token: hunter22": [],
        "toKen=hunter22 secret\t=hunter22": [],
        f"{FAKE_AWS_ACCESS_KEY} AKIA{'A' * 5}": [("access", FAKE_AWS_ACCESS_KEY)],
        f"{'1' * 23} {'1' * 24}": [("hex", "1" * 24)],
        f"{'word ' * 100_000}{FAKE_HEX_SECRET}": [("hex", FAKE_HEX_SECRET)],
    }
    assert scan(spark, model, list(cases)) == list(cases.values())


def test_detects_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    namespaces = np, pyarrow.compute, DataFrame, functions, types
    identifiers = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    detections = scan(spark, model, [f"é see {text}." for text in keys + identifiers])
    assert (
        np.mean([spans == [("random", key)] for key, spans in zip(keys, detections)])
        > 0.97
    )
    assert (
        len(identifiers) > 100
        and np.mean([bool(spans) for spans in detections[len(keys) :]]) < 0.03
    )


def test_edge_case_and_duplicate_rows_each_produce_one_row(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, "plain"),
        (50, "twice"),
        (50, "twice"),
    ]
    assert [row.spans for row in find_secrets(table(spark, rows), model).collect()] == [
        []
    ] * len(rows)


def test_untrained_model_reports_only_pattern_matches(spark):
    untrained_model = train_secret_model(generate_training_samples(table(spark, [])))
    assert scan(
        spark, untrained_model, [f"{FAKE_HEX_SECRET} q8Zr2LmX0vTb7NcW4kYh"]
    ) == [[("hex", FAKE_HEX_SECRET)]]
    assert find_secrets(table(spark, []), untrained_model).count() == 0
