"""Jobs that fit logistic models per shard and publish the averaged models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

from shardfit.jobs.progress import CheckpointTable
from shardfit.kernels.newton import Stopping
from shardfit.operators.logistic import fit_ridge
from shardfit.operators.models import average_models
from shardfit.operators.objectives import PENALTIES
from shardfit.operators.sampling import DEFAULT_SEED
from shardfit.operators.scoring import evaluate_models
from shardfit.operators.sharded import (
    SHARD_MODELS,
    fit_shards,
    fit_shards_newton,
    count_feature_votes,
)
from shardfit.operators.sharding import shard_by_order, shard_shuffled
from shardfit.runtime import checkpoint, run_concurrently, create_local_df
from shardfit.sources import csv
from shardfit.sources.tables import Table, publish_tables
from shardfit.sources.text import (
    get_accepted_lines,
    cache_parsed,
    with_sampling_key,
    read_lines,
)


def _publish_averaged_models(
    shard_models: DataFrame, by: Sequence[str], width: int, output_dir: str
) -> dict[str, Table]:
    return publish_tables(
        output_dir,
        shard_models=shard_models,
        models=average_models(shard_models, by, width, strict=False),
    )


def train_sharded(
    sharded_df: DataFrame,
    width: int,
    n_shards: int,
    output_dir: str,
    penalties: Sequence[str],
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
) -> dict[str, Table]:
    """Publish ``shard_models`` with their convergence status, and the averaged ``models`` with ``n_unconverged``."""
    shard_models = fit_shards(sharded_df, width, n_shards, penalties, weight, stopping)
    return _publish_averaged_models(shard_models, ["penalty"], width, output_dir)


def train_sharded_by_newton(
    rows: DataFrame,
    width: int,
    order_by: Sequence[str],
    output_dir: str,
    stopping_by_setting: Mapping[str, Stopping],
    n_shards: int = 10,
    penalty: str = "l2",
    weight: float = 1.0,
) -> dict[str, Table]:
    """Like :func:`train_sharded`, but run plain Newton steps on contiguous shards for each named ``setting``."""
    sharded_df = shard_by_order(
        rows.select(*order_by, "label", "features"), n_shards, order_by
    )
    shard_models = fit_shards_newton(
        sharded_df, width, n_shards, penalty, weight, stopping_by_setting
    )
    return _publish_averaged_models(
        shard_models, ["setting", "penalty"], width, output_dir
    )


def train_sharded_from_lines(
    lines: DataFrame,
    width: int,
    order_by: Sequence[str],
    output_dir: str,
    n_shards: int = 10,
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
) -> dict[str, Table]:
    """Run :func:`train_sharded` for ridge and lasso on contiguous shards of CSV lines.

    Rejected lines are published to ``quarantine``.
    """
    with cache_parsed(csv.parse_csv(lines, width)) as parsed_df:
        publish_tables(output_dir, quarantine=csv.get_rejected_lines(parsed_df))
        sharded_df = shard_by_order(get_accepted_lines(parsed_df), n_shards, order_by)
        return train_sharded(
            sharded_df, width, n_shards, output_dir, PENALTIES, weight, stopping
        )


def select_and_refit(
    train_df: DataFrame,
    test_df: DataFrame,
    width: int,
    order_by: Sequence[str],
    output_dir: str,
    n_shards: int = 10,
    lasso_weight: float = 0.01,
    ridge_weight: float = 1.0,
) -> DataFrame:
    """Select features by strict majority vote of the per-shard lasso fits, then refit and evaluate a ridge model.

    Publishes the ``features`` with their votes, the ``model`` and its ``metrics``. Returns the features with
    ``coef``, ``accuracy`` and ``auc``, or no rows if there are fewer training rows than shards.
    """
    spark = train_df.sparkSession
    train_df = train_df.select(*order_by, "label", "features")
    votes = count_feature_votes(
        shard_by_order(train_df, n_shards, order_by), width, n_shards, lasso_weight
    )
    selected = [j for j, n_votes in enumerate(votes) if 2 * n_votes > n_shards]
    projected_df = train_df.withColumn(
        "features", array(*(col("features")[j] for j in selected))
    )
    coef_by_index = (
        dict(zip(selected, fit_ridge(projected_df, len(selected), ridge_weight).coef))
        if selected
        else {}
    )
    coef = [coef_by_index.get(j, 0.0) for j in range(width)]

    records = [
        (j, n_votes, j in coef_by_index, coef[j]) for j, n_votes in enumerate(votes)
    ]
    features = create_local_df(
        spark, records, "feature_idx int, n_votes int, is_selected boolean, coef double"
    )
    model = create_local_df(spark, [(coef,)] if votes else [], "weights array<double>")
    tables = publish_tables(
        output_dir,
        features=features,
        model=model,
        metrics=evaluate_models(test_df, model, width),
    )
    return features.withColumns(
        {
            name: tables["metrics"].read().select(name).scalar()
            for name in ("accuracy", "auc")
        }
    )


def train_sharded_from_csv(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    n_shards: int = 10,
    weight: float = 1.0,
    n_features: int | None = None,
    seed: int = DEFAULT_SEED,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Average ridge and lasso fits over shuffled shards of CSV files, and evaluate both averaged models.

    Publishes ``quarantine``, the ``assignment`` of each ``line_key`` to a shard, ``shard_models``,
    ``models`` and ``metrics``, and returns the metrics. If ``n_features`` is not set, it is inferred
    from the most common width of the training lines.
    """
    width = (
        csv.infer_most_common_width(spark, train_path)
        if n_features is None
        else n_features
    )
    with cache_parsed(csv.parse_csv(read_lines(spark, test_path), width)) as test_df:
        with cache_parsed(
            csv.parse_csv(read_lines(spark, train_path), width)
        ) as train_df:
            sharded_df, _ = run_concurrently(
                spark,
                lambda: shard_shuffled(
                    checkpoint(with_sampling_key(get_accepted_lines(train_df))),
                    n_shards,
                    "line_key",
                    seed,
                ),
                lambda: publish_tables(
                    output_dir,
                    quarantine=csv.get_rejected_lines(train_df.unionByName(test_df)),
                ),
            )
        tables, _ = run_concurrently(
            spark,
            lambda: train_sharded(
                sharded_df, width, n_shards, output_dir, PENALTIES, weight, stopping
            ),
            lambda: publish_tables(
                output_dir, assignment=sharded_df.select("line_key", "shard")
            ),
        )
        models = (
            tables["models"]
            .read()
            .selectExpr("penalty", "n_rows AS n_train", "coef AS weights")
        )
        metrics = evaluate_models(
            get_accepted_lines(test_df), models, width
        ).selectExpr(
            "penalty",
            "weights AS coef",
            "n_train",
            "n_rows AS n_test",
            "accuracy",
            "auc",
            "mean_loss",
        )
        return publish_tables(output_dir, metrics=metrics)["metrics"].read()


def train_sharded_resumably(
    rows: DataFrame,
    width: int,
    order_by: Sequence[str],
    output_dir: str,
    n_shards: int = 10,
    weight: float = 1.0,
    shards_per_save: int = 5,
    stop_after: int | None = None,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Fit ridge and lasso on contiguous shards of valid rows, checkpointing after each batch of shards.

    The first run writes the sharded rows, so that a later run on the same ``output_dir`` sees the
    same shards and reads only the pending ones. A run fits at most ``stop_after`` shards. The
    averaged ``models`` are published once every shard is saved. Returns the saved shard models.
    """
    spark = rows.sparkSession
    checkpoint_table = CheckpointTable(
        spark,
        f"{output_dir}/shard_models",
        SHARD_MODELS,
        (width, list(order_by), n_shards, weight),
    )
    completed_shards = set()
    if checkpoint_table.last("shard") is not None:
        completed_shards = {
            row.shard for row in checkpoint_table.read().select("shard").collect()
        }

    schema = StructType.fromDDL("label double, features array<double>, shard int")
    shards_table = Table(
        spark,
        f"{output_dir}/shards_of_{n_shards}",
        schema=schema,
        partition_by=["shard"],
    )
    if not shards_table.exists():
        shards_table.replace(
            shard_by_order(rows, n_shards, order_by).select(schema.names)
        )

    pending_shards = [
        shard for shard in range(n_shards) if shard not in completed_shards
    ]
    shards_to_fit = pending_shards[:stop_after]
    for start in range(0, len(shards_to_fit), shards_per_save):
        batch_shards = shards_to_fit[start : start + shards_per_save]
        batch_df = shards_table.read().filter(col("shard").isin(batch_shards))
        checkpoint_table.save(
            fit_shards(batch_df, width, len(batch_shards), PENALTIES, weight, stopping)
        )

    models_table = Table(spark, f"{output_dir}/models")
    if shards_to_fit == pending_shards and not models_table.exists():
        models_table.replace(
            average_models(checkpoint_table.read(), ["penalty"], width, strict=False)
        )
    return checkpoint_table.read()
