"""Streaming jobs that incrementally update a model from each batch and a fixed-size saved state.

Each batch starts from the state saved before it, so reprocessing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shardfit.kernels.mixture import EmSettings, sketch_sample
from shardfit.operators.em import SKETCH_BINS, PartitionedSample
from shardfit.operators.mixture_fits import fit_sketch, components_to_mixture
from shardfit.operators.online import OnlineModel, update_online_model
from shardfit.operators.validation import filter_finite_values, filter_valid_rows
from shardfit.runtime import run_concurrently, create_local_df
from shardfit.sources.tables import Table
from shardfit.streaming.job import StreamJob

_LOGISTIC_STATE_SCHEMA = (
    "coef array<double>, curvature array<double>, memory array<double>, n_rows bigint"
)
_SKETCH_SCHEMA = "value double, count double"


def learn_logistic(
    stream: DataFrame,
    width: int,
    output_dir: str,
    weight: float = 1.0,
    memory_per_feature: int = 256,
) -> StreamJob:
    """Maintain ``model``: a zero-initialized ridge logistic model that approximates a fit on all valid rows so far.

    The state holds a uniform sample of previous rows, about ``memory_per_feature`` per feature.
    """
    spark = stream.sparkSession
    model_table = Table(
        spark, f"{output_dir}/model", schema=StructType.fromDDL(_LOGISTIC_STATE_SCHEMA)
    )

    def save_state(state: OnlineModel, version: int) -> None:
        record = state.coef, state.curvature.ravel(), state.memory.ravel(), state.n_rows
        model_table.replace(
            create_local_df(spark, [record], _LOGISTIC_STATE_SCHEMA), version
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        coef, curvature, memory, n_rows = model_table.read(before=batch_id + 1).first()
        state = OnlineModel(
            np.array(coef),
            np.reshape(curvature, (-1, width)),
            np.reshape(memory, (-1, width)),
            n_rows,
        )
        save_state(update_online_model(state, batch, memory_per_feature), batch_id + 1)

    if not model_table.exists():
        save_state(OnlineModel.blank(width, weight), 0)
    return StreamJob(
        filter_valid_rows(stream, width).select("label", "features"),
        on_batch,
        output_dir,
        {"model": model_table},
    )


def learn_mixtures(
    stream: DataFrame,
    column: str,
    initial_mixtures: DataFrame,
    output_dir: str,
    settings: EmSettings = EmSettings(),
) -> StreamJob:
    """Maintain ``mixtures``: each of ``initial_mixtures`` refitted to all finite values so far, with ``n_values``.

    The state is a ``sketch`` of the values, into which each batch is merged. Each mixture is then refitted on
    the sketch from its initial parameters to convergence, so early batches cannot permanently bias the fit.
    """
    spark = stream.sparkSession
    sketch_table = Table(
        spark, f"{output_dir}/sketch", schema=StructType.fromDDL(_SKETCH_SCHEMA)
    )
    mixtures_table = Table(
        spark,
        f"{output_dir}/mixtures",
        schema=StructType(list(initial_mixtures.schema)).add("n_values", "long"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with PartitionedSample(batch, column) as sample:
            batch_sketches, saved_sketch = run_concurrently(
                spark,
                lambda: sample.sketches,
                sketch_table.read(before=batch_id).toArrow,
            )
        merged = np.hstack(
            [
                [field.to_numpy() for field in saved_sketch.columns],
                *batch_sketches.values(),
            ]
        )
        if not merged.size:
            return
        sketch = sketch_sample(merged, SKETCH_BINS)
        run_concurrently(
            spark,
            lambda: sketch_table.replace(
                create_local_df(spark, sketch.T.tolist(), _SKETCH_SCHEMA), batch_id
            ),
            lambda: mixtures_table.replace(
                _refit_mixtures(initial_mixtures, sketch, settings), batch_id
            ),
        )

    return StreamJob(
        filter_finite_values(stream, column).select(column),
        on_batch,
        output_dir,
        {"mixtures": mixtures_table},
    )


def _refit_mixtures(
    initial_mixtures: DataFrame, sketch: np.ndarray, settings: EmSettings
) -> DataFrame:
    def refit(components) -> list[dict]:
        fitted = fit_sketch(sketch, components_to_mixture(components), settings)[
            0
        ].mixture
        return [
            dict(zip(("weight", "mean", "stddev"), component)) for component in fitted.T
        ]

    def refit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(components=batch["components"].map(refit))

    n_values = lit(round(sketch[1].sum())).cast("long")
    return initial_mixtures.mapInPandas(
        refit_batches, initial_mixtures.schema
    ).withColumn("n_values", n_values)
