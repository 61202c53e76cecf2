"""Logistic regression on sparse rows with too many features to form a Hessian.

Rows are ``label, feature_indices, feature_values``. Only observed indices get a weight, so the
cost scales with the number of entries rather than the maximum index. Each loss evaluation is one pass,
shared by all objectives and shards. Weights are counted before they are sent to the tasks; if there
are too many, :mod:`~shardfit.operators.sparse_joined` runs the same optimizer with them in a DataFrame.
Shards too large for a single task are fitted by :mod:`~shardfit.operators.sparse_pieces`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    lit,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shardfit.functions.vectors import INTERCEPT_INDEX
from shardfit.kernels.logistic import SparseRows
from shardfit.kernels.quasi_newton import QuasiNewton, SearchSettings
from shardfit.operators.blocks import (
    CachedBlocks,
    split_by_part,
    labels_to_signs,
    deserialize_blocks,
)
from shardfit.operators.objectives import Objective, SparseFit, report
from shardfit.operators.sparse_joined import fit_by_joins, joined_margins
from shardfit.operators.sparse_pieces import (
    SHARD_WEIGHTS_SCHEMA,
    Shard,
    fit_split_shards,
)
from shardfit.runtime import create_local_df, union_all

# Maximum number of weights sent to the tasks at once.
MAX_WEIGHTS = 2**22
# A shard with at most this many entries is fitted in one task; larger shards are divided into splits of this size.
TASK_ENTRIES = 2**21
# Maximum number of optimizer state values (weights and step history) held by one process.
MAX_REMEMBERED_CELLS = 2**26

_COLUMNS = ["label", "feature_indices", "feature_values"]
_ROW_COUNT = -1


def _flatten_entries(
    table: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row lengths and the flattened feature indices and values."""
    lengths, value_lengths = (
        pc.list_value_length(table[name]).to_numpy(False) for name in _COLUMNS[1:]
    )
    index, value = (
        pc.list_flatten(table[name]).to_numpy(False) for name in _COLUMNS[1:]
    )
    if (lengths != value_lengths).any() or not (
        np.isfinite(value).all() and (index > 0).all()
    ):
        raise ValueError(
            "sparse rows need one finite value per positive index; validate the rows first"
        )
    return lengths, index, value


def _signed_entries(
    table: pa.Table, bias: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, index, value = _flatten_entries(table)
    if bias:
        starts = np.cumsum(lengths) - lengths
        lengths = lengths + 1
        index = np.insert(index, starts, INTERCEPT_INDEX)
        value = np.insert(value, starts, 1.0)
    return lengths, index, value * np.repeat(labels_to_signs(table["label"]), lengths)


def _to_signed_sparse_rows(table: pa.Table, bias: bool) -> SparseRows:
    lengths, index, value = _signed_entries(table, bias)
    unique_indices = pa.array(index).unique().sort()
    indices = unique_indices.to_numpy()
    column = pc.index_in(index, unique_indices).to_numpy()
    is_dense = (lengths == len(indices)).all() and (
        index.reshape(len(table), len(indices)) == indices
    ).all()
    return SparseRows(lengths, indices, None if is_dense else column, value)


class _PartitionSummary(NamedTuple):
    """A logical partition's row count and feature indices, with its gradient and Hessian diagonal at zero weights."""

    n_rows: int
    indices: np.ndarray
    gradient: np.ndarray
    diagonal: np.ndarray


def _summarize_partitions(
    blocks: CachedBlocks, max_weights: int
) -> dict[int, _PartitionSummary] | None:
    """Summarize each non-empty partition, or return None if they have more than ``max_weights`` indices in total."""

    def compute_initial_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part, block in (
            block for batch in batches for block in deserialize_blocks(batch)
        ):
            rows = SparseRows(*block)
            _, gradient, diagonal = rows.sums(np.zeros(len(rows.indices)))
            # Store the row count as the gradient of a sentinel index that no feature uses.
            index = np.append(rows.indices, _ROW_COUNT)
            gradient = np.append(gradient, len(rows.lengths))
            columns = [
                np.full(len(index), part),
                index,
                gradient,
                np.append(diagonal, 0),
            ]
            yield pa.record_batch(columns, ["part", "index", "g", "h"])

    partial_sums_df = blocks.frame.mapInArrow(
        compute_initial_derivatives, "part long, index long, g double, h double"
    )
    totals = (
        partial_sums_df.groupBy("part", "index")
        .sum("g", "h")
        .limit(max_weights + 1)
        .toArrow()
    )
    if len(totals) > max_weights:
        return None
    summaries = {}
    for part, part_totals in split_by_part(totals.sort_by("index")):
        _, indices, gradient, diagonal = (
            column.to_numpy() for column in part_totals.columns
        )
        summaries[part] = _PartitionSummary(
            int(gradient[0]), indices[1:], gradient[1:], diagonal[1:]
        )
    return summaries


def _init_optimizer(
    part: _PartitionSummary, objective: Objective, settings: SearchSettings
) -> QuasiNewton:
    optimizer = QuasiNewton(
        np.zeros(len(part.indices)),
        *objective.sparse_penalties(part.indices, part.n_rows),
        settings,
    )
    optimizer.update(part.n_rows * np.log(2), part.gradient, part.diagonal)
    return optimizer


def _advance(
    blocks: CachedBlocks,
    parts: dict[int, _PartitionSummary],
    optimizers: list[tuple[int, QuasiNewton]],
) -> None:
    """Evaluate all trial points in one pass and update each optimizer with its result."""
    indices = {part: parts[part].indices for part, _ in optimizers}
    trials = [(part, optimizer.trial) for part, optimizer in optimizers]
    *starts, buffer_size = accumulate(
        (1 + 2 * len(trial) for _, trial in trials), initial=0
    )

    def evaluate_block(part: int, block: tuple):
        rows = SparseRows(*block)
        positions = np.searchsorted(indices[part], rows.indices)
        for start, (trial_part, trial) in zip(starts, trials):
            if trial_part == part:
                yield from zip(
                    (start, start + 1 + positions, start + 1 + len(trial) + positions),
                    rows.sums(trial[positions]),
                )

    for (_, optimizer), sums in zip(
        optimizers,
        np.split(
            blocks.scattered_total(evaluate_block, buffer_size, list(indices)),
            starts[1:],
        ),
    ):
        optimizer.update(sums[0], *np.split(sums[1:], 2))


def _optimize_in_shared_passes(
    blocks: CachedBlocks,
    parts: dict[int, _PartitionSummary],
    objectives: Sequence[Objective],
    settings: SearchSettings,
) -> dict[int, list[SparseFit]]:
    optimizers = {
        part_id: [_init_optimizer(part, o, settings) for o in objectives]
        for part_id, part in parts.items()
    }
    while active := [
        (part_id, opt)
        for part_id, group in optimizers.items()
        for opt in group
        if not opt.finished
    ]:
        _advance(blocks, parts, active)

    def build_fit(
        part: _PartitionSummary, objective: Objective, optimizer: QuasiNewton
    ) -> SparseFit:
        weights = pa.table(
            {"feature_index": part.indices.astype("i4"), "weight": optimizer.weights}
        )
        return SparseFit.of(
            blocks.frame.sparkSession.createDataFrame(weights),
            optimizer,
            objective,
            part.n_rows,
        )

    return {
        part_id: [build_fit(parts[part_id], *pair) for pair in zip(objectives, group)]
        for part_id, group in optimizers.items()
    }


def _fit_partitions(
    rows: DataFrame,
    part: Column,
    objectives: Sequence[Objective],
    settings: SearchSettings,
) -> dict[int, list[SparseFit]]:
    bias_flags = {objective.intercept != "none" for objective in objectives}
    if len(bias_flags) != 1 or any(
        len(o.center) or o.parts is not None for o in objectives
    ):
        raise ValueError(
            "sparse objectives take plain penalties, and all or none of them has an intercept"
        )
    bias = bias_flags.pop()
    with CachedBlocks(
        rows, part, _COLUMNS, lambda table: tuple(_to_signed_sparse_rows(table, bias))
    ) as blocks:
        max_weights = min(
            MAX_WEIGHTS, MAX_REMEMBERED_CELLS // settings.cells_per_weight
        )
        if (
            parts := _summarize_partitions(blocks, max_weights // len(objectives))
        ) is not None:
            fits = _optimize_in_shared_passes(blocks, parts, objectives, settings)
        else:
            fits = fit_by_joins(blocks, objectives, settings)
    for fit in (fit for part_fits in fits.values() for fit in part_fits):
        report(fit)
    return fits


def fit_sparse(
    rows: DataFrame,
    objectives: Sequence[Objective],
    settings: SearchSettings = SearchSettings(),
) -> list[SparseFit]:
    """Minimise each objective with a quasi-Newton method starting from zero. Returns an empty list for empty input."""
    return _fit_partitions(rows, lit(0), objectives, settings).get(0, [])


def fit_quasi_newton(
    rows: DataFrame,
    width: int,
    objectives: Sequence[Objective],
    settings: SearchSettings = SearchSettings(),
) -> list[SparseFit]:
    """Run :func:`fit_sparse` on dense ``features`` that are too wide for Newton's method; feature j has index j + 1."""
    indices = sequence(lit(1), lit(width))
    return fit_sparse(
        rows.select("label", indices, "features").toDF(*_COLUMNS), objectives, settings
    )


def fit_sparse_shards(
    rows: DataFrame, objective: Objective, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Fit each ``shard`` independently and return ``shard, feature_index, weight, converged``.

    Shard sizes are computed first. If all are small enough, each shard is fitted in a single task; otherwise
    shards are split across tasks and share each pass. In both cases the optimizers run on executors and no
    weights are collected. Shards with too many features for one task fall back to :func:`_fit_partitions`.
    """
    sizes_df = rows.groupBy("shard").agg(
        count("*").alias("n_rows"), expr("sum(size(feature_indices) + 1) AS entries")
    )
    n_shards, max_entries = sizes_df.agg(count("*"), F.max("entries")).first()
    max_width = min(MAX_WEIGHTS, MAX_REMEMBERED_CELLS // settings.cells_per_weight)
    if (
        n_shards
        and max_entries > max_width
        and _estimate_max_shard_width(rows) > max_width
    ):
        return union_all(
            fit.weights.select(
                lit(shard).alias("shard"), "*", lit(fit.converged).alias("converged")
            )
            for shard, (fit,) in _fit_partitions(
                rows, col("shard"), [objective], settings
            ).items()
        )
    if n_shards and max_entries > TASK_ENTRIES:
        return _fit_large_shards(rows, sizes_df.collect(), objective, settings)

    def fit_shard(table: pa.Table) -> pa.Table:
        shard = _to_signed_sparse_rows(table, objective.intercept != "none")
        width = len(shard.indices)
        summary = _PartitionSummary(
            len(table), shard.indices, *shard.sums(np.zeros(width))[1:]
        )
        optimizer = _init_optimizer(summary, objective, settings)
        while not optimizer.finished:
            optimizer.update(*shard.sums(optimizer.trial))
        columns = (
            pa.repeat(table["shard"][0], width),
            shard.indices,
            optimizer.weights,
            np.full(width, optimizer.converged),
        )
        return pa.table(
            list(columns), ["shard", "feature_index", "weight", "converged"]
        )

    partitioned_df = rows.select("shard", *_COLUMNS).repartitionById(
        max(n_shards, 1), "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(fit_shard, SHARD_WEIGHTS_SCHEMA)


def _fit_large_shards(
    rows: DataFrame, sizes: list[Row], objective: Objective, settings: SearchSettings
) -> DataFrame:
    split_offsets = accumulate(
        (math.ceil(size.entries / TASK_ENTRIES) for size in sizes), initial=0
    )
    shards = [
        Shard(size.shard, size.n_rows, range(*bounds))
        for size, bounds in zip(sizes, pairwise(split_offsets))
    ]
    records = [
        (shard.number, shard.pieces.start, len(shard.pieces)) for shard in shards
    ]
    split_ranges_df = create_local_df(
        rows.sparkSession, records, "number int, first_piece int, n_pieces int"
    )
    joined_df = rows.select("shard", *_COLUMNS).join(
        broadcast(split_ranges_df), expr("shard <=> number")
    )
    # Salt the hash with the input partition id so that duplicate rows do not all land in the same split.
    split_id = col("first_piece") + pmod(
        xxhash64(spark_partition_id(), *_COLUMNS), "n_pieces"
    )
    with CachedBlocks(
        joined_df,
        split_id,
        _COLUMNS,
        lambda table: _signed_entries(table, objective.intercept != "none"),
    ) as blocks:
        return fit_split_shards(blocks, shards, objective, settings)


def _estimate_max_shard_width(rows: DataFrame) -> int:
    entries_df = rows.select("shard", explode_outer("feature_indices").alias("index"))
    return (
        entries_df.groupBy("shard")
        .agg(approx_count_distinct("index").alias("width"))
        .agg(F.max("width"))
        .first()[0]
    )


def average_sparse_models(weights: DataFrame, n_shards: int) -> DataFrame:
    """Average weights over all shards into ``feature_index, coef, n_shards``; the last counts shards with that index."""
    checked_weight = when(col("converged"), col("weight")).otherwise(
        raise_error("a shard's fit did not converge")
    )
    mean_weight = F.sum(checked_weight) / n_shards
    shard_count = count("*").cast("int")
    return weights.groupBy("feature_index").agg(
        mean_weight.alias("coef"), shard_count.alias("n_shards")
    )


def score_with_weights(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the feature columns with ``score``, the margin under a ``feature_index, weight`` model.

    Indices missing from the model have weight 0.
    """
    nonzero_weights = model.filter("weight != 0").limit(MAX_WEIGHTS + 1).toArrow()
    if len(nonzero_weights) > MAX_WEIGHTS:
        zero_intercept_df = create_local_df(
            rows.sparkSession,
            [(INTERCEPT_INDEX, 0.0)],
            "feature_index int, weight double",
        )
        joined_df = joined_margins(
            rows, model.unionByName(zero_intercept_df).withColumn("model_no", lit(0))
        )
        return joined_df.drop("model_no", *_COLUMNS[1:]).withColumnRenamed(
            "margin", "score"
        )
    # Append 0 as the default weight for indices missing from the model.
    indices = nonzero_weights["feature_index"].combine_chunks()
    weights = np.append(nonzero_weights["weight"], 0.0)
    intercept = weights[pc.index(indices, INTERCEPT_INDEX).as_py()]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, index, value = _flatten_entries(batch)
            positions = pc.index_in(index, indices).fill_null(len(indices)).to_numpy()
            margin = (
                np.bincount(
                    np.repeat(np.arange(len(batch)), lengths),
                    value * weights[positions],
                    len(batch),
                )
                + intercept
            )
            yield batch.drop_columns(_COLUMNS[1:]).append_column(
                "score", pa.array(margin, pa.float64())
            )

    return rows.mapInArrow(
        score_batches,
        rows.drop(*_COLUMNS[1:]).withColumn("score", lit(None).cast("double")).schema,
    )
