"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Null and empty texts pass every filter and encode to no token
ids, rows with a null ``doc_id`` are never treated as duplicates, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shardfit.llm.decontamination import drop_contaminated
from shardfit.llm.frames import prepare_for_udf
from shardfit.llm.jaccard_join import drop_near_duplicates
from shardfit.llm.line_dedup import drop_repeated_lines
from shardfit.llm.piece_codec import encode_documents
from shardfit.llm.queries import (
    TOXIC_FROM,
    load,
    load_piece_model,
    build_toxicity_model,
)
from shardfit.llm.toxicity import drop_toxic
from shardfit.runtime import new_run_dir
from shardfit.sources.tables import Table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the ``labels`` table in ``sf_dir`` and drop the documents it flags."""
    docs = prepare_for_udf(docs)
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir), TOXIC_FROM)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that contain only duplicate lines, and update ``n_chars`` if present."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, and one copy of any duplicate rows."""
    return drop_near_duplicates(prepare_for_udf(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(prepare_for_udf(docs), load(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id, ids, n_tokens, text``, with ``text`` decoded from ``ids``."""
    encoded_df = encode_documents(
        prepare_for_udf(docs), load_piece_model(), round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "cast(size(ids) AS long) AS n_tokens", "decoded AS text"
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Tables are written under ``output_dir``, which defaults to a new shared directory. Rerunning with the
    ``output_dir`` of an interrupted run reuses the stages that already completed.
    """
    output_dir = output_dir or new_run_dir(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output_dir}/{name}")
        docs = (
            table if table.exists() else table.replace(stage(spark, docs, sf_dir))
        ).read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data_dir, arguments.output_dir)
