"""End-to-end tests for the corpus CLI, chaining each command's output into the next."""

import random

import pytest

from shardfit.llm.cli import main
from shardfit.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from shardfit.runtime import create_local_df
from shardfit.sources.tables import Table
from tests.llm.support import collect_row_counts, prose, perturb_words


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(name, rows, schema="doc_id long, text string"):
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}"
        )
        return f"{tmp_path}/{name}"

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *inputs, options=()):
        main([command, *inputs, f"{tmp_path}/{command}", *options])
        return Table(spark, f"{tmp_path}/{command}")

    return run_command


def test_filter_encode_decode_pipeline(stored, run):
    rng = random.Random(0)
    first, second, item = (prose(rng, count) for count in (300, 300, 30))
    texts = [
        first,
        f"{second}\n{first}!",
        perturb_words(rng, first, 2),
        f"{prose(rng, 50)} {item}",
    ]
    labels_path = stored("labels", [(0, 0)], "doc_id long, toxic int")
    filtered_table = run("drop-toxic", stored("docs", enumerate(texts)), labels_path)
    filtered_table = run(
        "drop-repeated-lines", filtered_table.path, options=["--max-edits", "1"]
    )
    filtered_table = run("drop-near-duplicates", filtered_table.path)
    filtered_table = run(
        "drop-contaminated",
        filtered_table.path,
        stored("items", [(7, item)], "item_id long, text string"),
    )
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    assert collect_row_counts(
        run(
            "decode", run("encode", filtered_table.path, model_path).path, model_path
        ).read()
    ) == {(0, first): 1, (1, second): 1}


def test_saved_ngram_model_scores_new_documents(stored, run, tmp_path):
    main(
        [
            "train-ngrams",
            stored("known", [(1, "a b c d")] * 5),
            f"{tmp_path}/model",
            "--order",
            "2",
        ]
    )
    scores_df = run(
        "score-ngrams",
        stored("new", [(1, "a b c d"), (2, "d c b a")]),
        f"{tmp_path}/model",
    ).read()
    forward_row, reversed_row = sorted(scores_df.collect())
    assert (
        forward_row.score > reversed_row.score
        and forward_row.n_known == reversed_row.n_known == 5
    )


def test_recount_tokens_matches_full_count_of_edited_text(stored, run):
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    columns = ["doc_id", "text", "n_tokens"]
    expected = collect_row_counts(
        run("count-tokens", stored("after", [(1, "one and a half three")]), ranks_path)
        .read()
        .select(columns)
    )
    schema = "doc_id long, sequence long, start long, end long, replacement string"
    edits_path = stored(
        "edits", [(1, 0, 4, 7, "and a half"), (None, 0, 0, 0, "no id")], schema
    )
    trees_table = run(
        "count-tokens", stored("before", [(1, "one two three")]), ranks_path
    )
    assert (
        collect_row_counts(
            run("recount-tokens", trees_table.path, edits_path, ranks_path)
            .read()
            .select(columns)
        )
        == expected
    )


def test_warc_round_trip(stored, run, tmp_path):
    rows = [(page_id, "https://example.org/", "<p>") for page_id in (1, 2)]
    pages_path = stored("pages", rows, "page_id long, url string, html string")
    main(["write-warc", pages_path, f"{tmp_path}/archive", "--min-revisit-bytes", "3"])
    records_df = (
        run("read-warc", f"{tmp_path}/archive")
        .read()
        .select("page_id", "refers_to", "payload")
    )
    assert collect_row_counts(records_df) == {(1, 2, None): 1, (2, None, b"<p>"): 1}


def test_scan_secrets_reports_spans(stored, run):
    # The password is a dummy value for this test.
    (span,) = (
        run("scan-secrets", stored("docs", [(1, "use password=sesame42 here")]))
        .read()
        .first()
        .spans
    )
    assert span[:3] == ("assign", 4, 21)


def test_link_embeddings_respects_threshold(stored, run):
    rows = enumerate([[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    vectors_path = stored("vectors", rows, "vec_id long, embedding array<double>")
    clusters_df = run(
        "link-embeddings", vectors_path, options=["--threshold", "0.7"]
    ).read()
    assert collect_row_counts(clusters_df) == {(0, 1, 0): 1, (1, 1, 0): 1, (2, 0, 2): 1}
