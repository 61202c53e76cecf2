"""Predefined corpus queries that take ``(spark, data_dir)`` and apply one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shardfit.llm.decontamination import find_contamination
from shardfit.llm.embedding_dedup import cluster_embeddings
from shardfit.llm.frames import prepare_for_udf
from shardfit.llm.jaccard_join import cluster_by_jaccard
from shardfit.llm.language_model import train_and_score
from shardfit.llm.line_dedup import dedup_lines
from shardfit.llm.piece_codec import encode_documents
from shardfit.llm.piece_model import PieceModel, read_piece_model
from shardfit.llm.secret_scan import (
    RULES,
    find_secrets,
    generate_training_samples,
    train_secret_model,
)
from shardfit.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from shardfit.llm.warc import read_warc, write_warc
from shardfit.runtime import new_run_dir

# Probability threshold for toxicity. It is low because keeping a toxic document costs more than dropping a clean one.
TOXIC_FROM = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table and prepare it for Python UDFs."""
    return prepare_for_udf(load(spark, data_dir, "documents"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model that the queries use for encoding."""
    return read_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labels table, holding out a quarter of the labels for evaluation."""
    return train_toxicity(
        docs, load(spark, data_dir, "labels").filter(~_is_in_fold(2, of=4))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passages."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_in_fold(2, of=4).alias("held_out"), "score", predicted, "passages"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count, its cluster, and whether it is the cluster's representative."""
    clusters = cluster_by_jaccard(documents(spark, data_dir))
    return clusters.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id = class_id AS kept"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 90% of the corpus."""
    is_held_out = _is_in_fold(0, of=10)
    docs = documents(spark, data_dir)
    model, scores = train_and_score(
        docs, ~is_held_out, new_run_dir(spark, "ngram-model")
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    warc_dir = new_run_dir(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = load(spark, data_dir, "documents")
    return find_secrets(
        prepare_for_udf(docs), train_secret_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_documents(
        documents(spark, data_dir), load_piece_model(tokenizer_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line, and count the removed lines per document.

    The maximum distance drops to 2 if the shorter line has under 24 characters, to 1 under 20, and to 0 under 16.
    """
    return dedup_lines(load(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its component, and whether it is kept."""
    clusters, _ = cluster_embeddings(load(spark, data_dir, "embeddings"))
    return clusters.selectExpr("*", "vec_id = component_id AS kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains at least 80% of the item's shingles."""
    return find_contamination(
        documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
