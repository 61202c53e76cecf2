"""Join-based training and scoring for sparse models too large for one machine. Weights stay in a distributed table.

Training uses the same optimizer as for smaller models. Weights and step history are stored in slices
of bounded size, and only their dot products are collected to the driver. Row blocks are partitioned
once; each evaluation shuffles one weight in, and one pair of sums out, per distinct index per block.
All parts and objectives share these joins.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from shardfit.functions.vectors import INTERCEPT_INDEX, sparse_entries
from shardfit.kernels.logistic import SparseRows
from shardfit.kernels.quasi_newton import (
    SearchAction,
    SliceReport,
    LineSearch,
    SearchSettings,
    WeightSlice,
)
from shardfit.operators.blocks import CachedBlocks, deserialize_blocks, vectors
from shardfit.operators.joins import lookup_join
from shardfit.operators.objectives import Objective, SparseFit
from shardfit.runtime import cached, checkpoint, create_local_df, new_run_dir
from shardfit.sources.tables import Table

# Target number of values per weight slice, including step history, across all objectives.
SLICE_CELLS = 2**22

# Sentinel index, unused by any feature, whose gradient entry stores the loss.
_LOSS_INDEX = -1
_STATE_SCHEMA = "part long, slice int, state binary, reports binary"
_REPORTS_SCHEMA = "part long, reports binary"
_SLICE_KEYS = "part", "slice"


def joined_margins(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per sparse input row and model, with ``model_no`` and ``margin`` added.

    ``weights`` has columns ``model_no, feature_index, weight`` and must include an intercept for every model, even if 0.
    """
    active_weights = weights.filter(
        (col("weight") != 0) | (col("feature_index") == INTERCEPT_INDEX)
    )
    lookup_df = checkpoint(
        active_weights.groupBy("feature_index").agg(
            expr("collect_list(struct(model_no, weight)) AS models")
        )
    )
    # Checkpoint to keep the row IDs stable, since they are the key of the final join.
    indexed_df = checkpoint(
        df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    entries = indexed_df.select(
        "row_no", inline(sparse_entries("row.feature_indices", "row.feature_values"))
    )
    terms = lookup_join(entries, lookup_df, ["feature_index"]).select(
        "row_no", "value", inline("models")
    )
    margins = terms.groupBy("row_no", "model_no").agg(
        expr("sum(value * weight) AS margin")
    )
    return indexed_df.join(margins, "row_no").select("row.*", "model_no", "margin")


def fit_by_joins(
    blocks: CachedBlocks, objectives: Sequence[Objective], settings: SearchSettings
) -> dict[int, list[SparseFit]]:
    """Minimise each objective on each part of the blocks, starting from zero weights."""
    spark = blocks.frame.sparkSession
    # Writing to tables keeps block IDs stable and, unlike checkpointing, resets the size estimates that joins multiply.
    blocks_table, state_table = (
        Table(spark, new_run_dir(spark, name))
        for name in ("sparse_blocks", "weight_slices")
    )
    blocks_table.replace(
        blocks.frame.withColumn("block_no", monotonically_increasing_id())
    )
    blocks.frame.unpersist()
    with (
        cached(
            blocks_table.read().repartition(blocks.n_tasks, "block_no")
        ) as partitioned_blocks,
        cached(
            blocks_table.read().mapInArrow(
                _explode_block_indices,
                "block_no long, part long, index long, n_rows long",
            )
        ) as block_indices,
    ):
        sizes = (
            block_indices.groupBy("part")
            .agg(F.sum("n_rows"), approx_count_distinct("index"))
            .collect()
        )
        n_rows = {part: n for part, n, _ in sizes}
        max_indices = max(n_indices for *_, n_indices in sizes)
        n_slices = math.ceil(
            max_indices * len(objectives) * settings.cells_per_weight / SLICE_CELLS
        )
        searches = {part: [LineSearch(settings) for _ in objectives] for part in n_rows}
        state, actions = create_local_df(spark, [], _STATE_SCHEMA), {}
        trials = block_indices.withColumn(
            "weights", array_repeat(lit(0.0), len(objectives))
        )
        while active := {
            (p, i)
            for p, part_searches in searches.items()
            for i, search in enumerate(part_searches)
            if not search.finished
        }:
            sums = _sums(
                partitioned_blocks,
                trials.repartition(blocks.n_tasks, "block_no"),
                active,
                len(objectives),
            )
            sums = sums.withColumn("slice", pmod(F.hash("index"), lit(n_slices)))
            cogrouped = sums.groupBy(*_SLICE_KEYS).cogroup(state.groupBy(*_SLICE_KEYS))
            report_slice = _make_slice_reporter(
                objectives, settings, n_rows, actions, active
            )
            state = state_table.replace(
                cogrouped.applyInArrow(report_slice, _STATE_SCHEMA)
            ).read()
            totals = (
                state.select("part", "reports")
                .groupBy("part")
                .applyInArrow(_aggregate_reports, _REPORTS_SCHEMA)
            )
            reports = {
                part: pickle.loads(serialized) for part, serialized in totals.collect()
            }
            actions = {}
            for part, i in active:
                loss, fields = reports[part][i]
                actions[part, i] = searches[part][i].decide(
                    loss, [SliceReport(*fields)]
                )
            trials = block_indices.join(
                _extract_weights(state, actions, "trial"), ["part", "index"]
            )

    weights = checkpoint(
        _extract_weights(state, actions, "weights").filter(col("index") != _LOSS_INDEX)
    )

    def build_fit(part: int, i: int) -> SparseFit:
        fit_weights = weights.filter(col("part") == part).selectExpr(
            "int(index) AS feature_index", f"weights[{i}] AS weight"
        )
        return SparseFit.of(fit_weights, searches[part][i], objectives[i], n_rows[part])

    return {
        part: [build_fit(part, i) for i in range(len(objectives))] for part in searches
    }


def _explode_block_indices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_no, (part, block) in zip(
            batch["block_no"].to_pylist(), deserialize_blocks(batch)
        ):
            rows = SparseRows(*block)
            index = np.append(_LOSS_INDEX, rows.indices)
            columns = np.stack(
                np.broadcast_arrays(
                    block_no, part, index, (index == _LOSS_INDEX) * len(rows.lengths)
                )
            )
            yield pa.record_batch(
                list(columns), ["block_no", "part", "index", "n_rows"]
            )


def _sums(
    partitioned_blocks: DataFrame, trials: DataFrame, active: set, n_objectives: int
) -> DataFrame:
    """Compute each objective's gradient and Hessian diagonal at its trial weights, as ``sums`` per ``part`` and ``index``."""

    def evaluate_block(blocks: pa.Table, block_trials: pa.Table) -> pa.Table:
        ((part, block),), block_trials = deserialize_blocks(
            blocks
        ), block_trials.sort_by("index")
        weights = (
            block_trials["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block_trials), -1)
        )
        sums = np.zeros((len(block_trials), n_objectives, 2))
        for i in range(n_objectives):
            if (part, i) in active:
                sums[0, i, 0], sums[1:, i, 0], sums[1:, i, 1] = SparseRows(*block).sums(
                    weights[1:, i]
                )
        return block_trials.select(["part", "index"]).append_column(
            "sums", vectors(sums.reshape(len(block_trials), -1))
        )

    cogrouped = partitioned_blocks.groupBy("block_no").cogroup(
        trials.groupBy("block_no")
    )
    elementwise_sum = array(
        *(F.sum(col("sums")[pos]) for pos in range(2 * n_objectives))
    )
    block_sums = cogrouped.applyInArrow(
        evaluate_block, "part long, index long, sums array<double>"
    )
    return block_sums.groupBy("part", "index").agg(elementwise_sum.alias("sums"))


def _apply_updates(
    state: pa.Scalar, part: int, actions: dict[tuple[int, int], SearchAction]
) -> tuple[np.ndarray, list[WeightSlice]]:
    """Deserialize a slice, apply pending search actions, and return its indices and each objective's weights."""
    index, slice_fields = pickle.loads(state.as_buffer())
    slices = [WeightSlice(**fields) for fields in slice_fields]
    for i, weight_slice in enumerate(slices):
        if (part, i) in actions:
            weight_slice.follow(actions[part, i])
    return index, slices


def _make_slice_reporter(
    objectives: Sequence[Objective],
    settings: SearchSettings,
    n_rows: dict,
    actions: dict,
    active: set,
):
    """Build the cogroup function that updates a slice from its sums and serializes it with each active search's loss and report."""

    def report_slice(sums: pa.Table, prev_state: pa.Table) -> pa.Table:
        sums, part = sums.sort_by("index"), sums["part"][0].as_py()
        index = sums["index"].to_numpy()
        values = (
            sums["sums"].combine_chunks().flatten().to_numpy().reshape(len(sums), -1, 2)
        )
        losses, values = values[index == _LOSS_INDEX, :, 0].sum(axis=0), np.where(
            index[:, None, None] == _LOSS_INDEX, 0, values
        )
        if len(prev_state):
            slices = _apply_updates(prev_state["state"][0], part, actions)[1]
        else:
            penalties = (
                objective.sparse_penalties(index, n_rows[part])
                for objective in objectives
            )
            slices = [
                WeightSlice.at(np.zeros(len(index)), *penalty, settings.corrections)
                for penalty in penalties
            ]
        reports = {
            i: (losses[i], tuple(slices[i].report(*values[:, i].T)))
            for search_part, i in active
            if search_part == part
        }
        serialized = {
            "state": [pickle.dumps((index, list(map(vars, slices))))],
            "reports": [pickle.dumps(reports)],
        }
        return pa.table({name: sums[name][:1] for name in _SLICE_KEYS} | serialized)

    return report_slice


def _aggregate_reports(slices: pa.Table) -> pa.Table:
    """Reduce a part's slices to one loss and report per active search, so the collected size is independent of the slice count."""
    totals = {}
    for serialized in slices["reports"]:
        for i, (loss, fields) in pickle.loads(serialized.as_buffer()).items():
            if i in totals:
                loss = totals[i][0] + loss
                fields = tuple(SliceReport.total([totals[i][1], fields]))
            totals[i] = loss, fields
    return pa.table({"part": slices["part"][:1], "reports": [pickle.dumps(totals)]})


def _extract_weights(
    state: DataFrame, actions: dict[tuple[int, int], SearchAction], attr_name: str
) -> DataFrame:
    """Apply the actions and return each objective's ``trial`` or accepted ``weights`` as ``part, index, weights``."""

    def explode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, serialized in (
            row
            for batch in batches
            for row in zip(batch["part"].to_pylist(), batch["state"])
        ):
            index, slices = _apply_updates(serialized, part, actions)
            weights = vectors(
                np.column_stack(
                    [getattr(weight_slice, attr_name) for weight_slice in slices]
                )
            )
            yield pa.record_batch(
                {"part": np.full(len(index), part), "index": index, "weights": weights}
            )

    return state.select("part", "state").mapInArrow(
        explode_slices, "part long, index long, weights array<double>"
    )
