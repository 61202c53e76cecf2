"""Test the built-in corpus queries and the pipeline on the shared tables and on synthetic cases."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shardfit.llm import queries, queries_sql
from shardfit.sources.tables import Table
from tests.llm.support import collect_row_counts, prose, table


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_sql(spark, data_dir, database, name):
    expected = Counter(database.sql(getattr(queries_sql, name.upper())).fetchall())
    assert (
        expected
        and collect_row_counts(getattr(queries, name)(spark, data_dir)) == expected
    )


def test_toxicity_scores_predict_held_out_labels(spark, data_dir, database, texts):
    labels = dict(database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: assign_fold(i, 4) == 2 for i in texts
    }
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_language_model_scores_beat_unigram_baseline(spark, data_dir, texts):
    tokens = {i: [*text.encode().lower().split(), b""] for i, text in texts.items()}
    counts = Counter(token for i in texts if assign_fold(i, 10) for token in tokens[i])
    total = counts.total()
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 10) == 0,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        )
        probabilities = [
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in train_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, probabilities)))
    held_out = [row for row in rows if row.held_out]
    assert sum(row.base_score < row.score < 0 for row in held_out) > 0.85 * len(
        held_out
    )


def test_secret_spans_include_all_regex_matches(spark, data_dir, texts):
    patterns = {
        "assign": r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{6,}""",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        matches = [
            (kind, *match.span())
            for kind in patterns
            for match in re.finditer(patterns[kind], texts[row.doc_id])
        ]
        expected_spans = [
            ":".join(map(str, span))
            for span in sorted(matches, key=lambda span: span[1])
        ]
        assert row[1:5] == (
            *(sum(span[0] == kind for span in matches) for kind in patterns),
            sha256(",".join(expected_spans)),
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert sum("random" in row.spans for row in rows) <= 0.005 * len(rows)


def test_piece_round_trip_digests_match_sentencepiece(spark, data_dir, texts):
    reference = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    encoded = zip(texts, reference.encode(list(texts.values())))
    expected = [
        (
            i,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids) or ""),
        )
        for i, ids in encoded
    ]
    assert collect_row_counts(queries.piece_round_trip(spark, data_dir)) == Counter(
        expected
    )


def write_input_tables(spark, input_dir, docs, labels, benchmark_items):
    docs_df = table(spark, docs).selectExpr(
        "*", "cast(length(text) AS long) AS n_chars"
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean, benchmark_text, unique_text = (
        [(i, prose(rng, 150)) for i in range(100)],
        prose(rng, 20),
        prose(rng, 30),
    )
    clean += [(100, None), (101, ""), (None, "no id")]
    # The insults are made up for the test.
    toxic = [
        (200 + i, f"{prose(rng, 40)} grofwick {prose(rng, 9)} quagloch {prose(rng, 9)}")
        for i in range(20)
    ]
    duplicates = [
        (300, clean[0][1]),
        (301, f"{unique_text}\n{clean[1][1]}"),
        (400, f"{clean[2][1]} and a few more"),
        clean[3],
    ]
    labels = [(i, 0) for i in range(100)] + [(200 + i, 1) for i in range(14)]
    write_input_tables(
        spark,
        tmp_path,
        [*clean, *toxic, *duplicates, (500, f"{prose(rng, 99)} {benchmark_text}")],
        labels,
        [(1, benchmark_text)],
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    input_df, removed_ids = queries.load(spark, str(tmp_path), "documents"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = Table(spark, f"{tmp_path}/out/{name}").read()
        assert (
            output_df.dtypes == input_df.dtypes
            and output_df.filter("n_chars != length(text)").count() == 0
        )
        removed_ids.append(
            sorted(
                i
                for (i,) in collect_row_counts(input_df.select("doc_id"))
                - collect_row_counts(output_df.select("doc_id"))
            )
        )
        input_df = output_df
    assert removed_ids == [list(range(200, 220)), [300], [3, 400], [500]]
    assert collect_row_counts(result_df.select("doc_id", "text")) == Counter(
        (i, text or "") for i, text in [*clean, (301, unique_text)]
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        == result_df.count()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
