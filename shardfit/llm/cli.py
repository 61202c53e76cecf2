"""One subcommand per corpus operator. Cluster settings come from ``spark-submit``.

An input is a Parquet file or folder, or the output of another command. A result is published as a table under
``output``, where a failed or repeated run leaves the earlier one readable.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from shardfit.llm import (
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    token_trees,
    toxicity,
    warc,
)
from shardfit.llm.embedding_dedup import Closeness, cluster_embeddings
from shardfit.llm.frames import prepare_for_udf
from shardfit.llm.piece_codec import decode_documents, encode_documents
from shardfit.llm.piece_model import read_piece_model
from shardfit.llm.queries import TOXIC_FROM
from shardfit.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_secret_model,
)
from shardfit.sources.tables import Table

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn from labels (doc_id, toxic) and keep the documents whose probability is below the threshold."""
    docs = _read_texts(spark, args.docs)
    return toxicity.drop_toxic(
        docs,
        toxicity.train_toxicity(docs, _read_input(spark, args.labels)),
        args.threshold,
    )


def drop_repeated_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut the lines that are within a few edits of an earlier one, and drop the documents that have no other."""
    return line_dedup.drop_repeated_lines(
        _read_input(spark, args.docs), _settings_from_args(line_dedup.Tolerance, args)
    )


def drop_near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each class whose word shingles reach a Jaccard similarity."""
    return jaccard_join.drop_near_duplicates(
        _read_texts(spark, args.docs),
        _settings_from_args(jaccard_join.Similarity, args),
    )


def drop_contaminated(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that contain no benchmark item (item_id, text)."""
    containment = _settings_from_args(decontamination.Containment, args)
    return decontamination.drop_contaminated(
        _read_texts(spark, args.docs), _read_input(spark, args.items), containment
    )


def link_embeddings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give each vector (vec_id, embedding) its number of near copies and its component."""
    classes, audits = cluster_embeddings(
        _read_input(spark, args.vectors), _settings_from_args(Closeness, args)
    )
    log.info(
        "the lowest audited recall of any shard is %s",
        audits.selectExpr("min(recall)").first()[0],
    )
    return classes


def scan_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each document's credentials. Without samples (sample, is_secret), some are derived from the documents."""
    docs = _read_input(spark, args.docs)
    samples = (
        _read_input(spark, args.samples)
        if args.samples
        else generate_training_samples(docs)
    )
    return find_secrets(prepare_for_udf(docs), train_secret_model(samples))


def train_ngrams(spark: SparkSession, args: Namespace) -> None:
    """Write an n-gram model of all documents to a new folder."""
    model = language_model.train_model(
        _read_texts(spark, args.docs), args.model, args.order
    )
    log.info(
        "learnt %d tokens into %d shards", model.vocabulary.n_tokens, model.n_shards
    )


def score_ngrams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give each document its log10 probability under a model of train-ngrams."""
    return language_model.score_documents(
        _read_texts(spark, args.docs), language_model.NgramModel.load(args.model)
    )


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn texts into the ids of a SentencePiece model file."""
    return encode_documents(_read_texts(spark, args.docs), read_piece_model(args.model))


def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the output of encode back into texts."""
    return decode_documents(
        _read_texts(spark, args.encoded), read_piece_model(args.model)
    )


def count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each document's tokens under a .tiktoken file, and keep the trees that recount-tokens needs."""
    return token_trees.build_trees(
        _read_texts(spark, args.docs), token_trees.read_ranks(args.ranks)
    )


def recount_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply edits (doc_id, sequence, start, end, replacement) to the output of count-tokens or of this command."""
    pending = token_trees.with_edit_log(
        _read_texts(spark, args.trees), _read_input(spark, args.edits)
    )
    return token_trees.apply_edits(pending, token_trees.read_ranks(args.ranks))


def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Archive pages (page_id, url, html) in a folder."""
    manifest = warc.write_warc(
        _read_input(spark, args.pages),
        args.archive,
        _settings_from_args(warc.ArchiveLayout, args),
    )
    log.info(
        "wrote %d records to %d files",
        *manifest.selectExpr("nvl(sum(n_records), 0)", "count(*)").first(),
    )


def read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the records of an archive of write-warc, checking every digest."""
    return warc.read_warc(spark, args.archive)


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _read_texts(spark: SparkSession, path: str) -> DataFrame:
    return prepare_for_udf(_read_input(spark, path))


def _settings_from_args(kind: type, args: Namespace):
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


_OPTIONS = {
    "date": "WARC-Date of all records",
    "file_bytes": "compressed size at which a new file begins",
    "full_length": "characters from which two lines may differ by all the edits",
    "max_edits": "edits within which two lines match",
    "min_length": "characters below which two lines must be equal",
    "min_revisit_bytes": "size from which a repeated payload is stored once",
    "miss_rate": "greatest chance of missing a contained item",
    "order": "words per n-gram",
    "recall": "least share of the links at the threshold to find",
    "samples": "table of labelled strings",
    "seed": "seed of all draws",
    "shard_bytes": "page bytes per task",
    "shingle_words": "words per shingle",
    "threshold": "probability or similarity that counts as a hit",
}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each takes its paths as positional arguments."""
    parser = argparse.ArgumentParser("shardfit.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, positional: str, **defaults) -> None:
        name = run.__name__.replace("_", "-")
        formatter = argparse.ArgumentDefaultsHelpFormatter
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=formatter
        )
        command.set_defaults(run=run)
        for argument in positional.split():
            command.add_argument(argument)
        for option, default in defaults.items():
            kind = str if default is None else type(default)
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                type=kind,
                help=_OPTIONS[option],
            )

    add(drop_toxic, "docs labels output", threshold=TOXIC_FROM)
    add(drop_repeated_lines, "docs output", **asdict(line_dedup.Tolerance()))
    add(drop_near_duplicates, "docs output", **asdict(jaccard_join.Similarity()))
    add(drop_contaminated, "docs items output", **asdict(decontamination.Containment()))
    add(link_embeddings, "vectors output", **asdict(Closeness()))
    add(scan_secrets, "docs output", samples=None)
    add(train_ngrams, "docs model", order=3)
    add(score_ngrams, "docs model output")
    add(encode, "docs model output")
    add(decode, "encoded model output")
    add(count_tokens, "docs ranks output")
    add(recount_tokens, "trees edits ranks output")
    add(write_warc, "pages archive", **asdict(warc.ArchiveLayout()))
    add(read_warc, "archive output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and publish its rows, if it has any to return."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shardfit").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"shardfit.llm {args.run.__name__}"
    ).getOrCreate()
    if (rows := args.run(spark, args)) is not None:
        log.info(
            "published %d rows under %s",
            Table(spark, args.output).replace(rows).read().count(),
            args.output,
        )
