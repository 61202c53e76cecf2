"""Training and batch scoring jobs, decoupled by a model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, size

from shardfit.functions.scalar import predicted_class, sigmoid
from shardfit.functions.vectors import INTERCEPT_INDEX
from shardfit.kernels.newton import Stopping
from shardfit.operators.logistic import fit_objectives
from shardfit.operators.models import merge_intercept
from shardfit.operators.objectives import PENALTIES, Fit, Objective, SparseFit
from shardfit.operators.scoring import score
from shardfit.operators.sparse import score_with_weights
from shardfit.operators.validation import filter_scorable_rows, filter_valid_rows
from shardfit.runtime import create_local_df, union_all
from shardfit.sources import csv, libsvm
from shardfit.sources.model_store import read_models, write_models
from shardfit.sources.tables import Table, publish_tables
from shardfit.sources.text import get_accepted_lines, cache_parsed

DEFAULT_OBJECTIVE = Objective(l2=1.0, intercept="penalized", mean_loss=True)

_MODEL_SCHEMA = "model_id bigint, coef array<double>, intercept double, n_rows bigint, n_iter int, converged boolean"


def build_fit_report(spark: SparkSession, fit: Fit | SparseFit) -> DataFrame:
    """Return a one-row summary of a fit: row count, iteration count, convergence and objective."""
    record = fit.n_rows, fit.n_iter, fit.converged, fit.objective
    return create_local_df(
        spark,
        [record],
        "n_rows bigint, n_iter int, converged boolean, objective double",
    )


def train_and_save(
    df: DataFrame,
    width: int,
    store_path: str,
    objective: Objective = DEFAULT_OBJECTIVE,
    model_id: int = 0,
    stopping: Stopping = Stopping(),
) -> Fit:
    """Fit a model on the valid rows and save its coefficients and intercept under ``model_id``."""
    (fit,) = fit_objectives(filter_valid_rows(df, width), width, [objective], stopping)
    record = model_id, fit.coef, fit.intercept, fit.n_rows, fit.n_iter, fit.converged
    write_models(create_local_df(df.sparkSession, [record], _MODEL_SCHEMA), store_path)
    return fit


def score_with_saved_model(
    df: DataFrame, width: int, store_path: str, output_path: str, model_id: int = 0
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the scorable rows and their ``margin, probability, prediction``.

    Raises ``ValueError`` before reading any input rows if the model was not trained on ``width`` features.
    """
    spark = df.sparkSession
    model_row = (
        read_models(spark, store_path)
        .filter(col("model_id") == model_id)
        .select("coef", "intercept")
        .first()
    )
    if model_row is None:
        raise LookupError(f"{store_path} holds no model {model_id}")
    if len(model_row.coef) != width:
        raise ValueError(
            f"model {model_id} has {len(model_row.coef)} coefficients, but the rows have {width} features"
        )
    model_df = merge_intercept(
        create_local_df(spark, [model_row], "coef array<double>, intercept double")
    )
    predictions_df = score(filter_scorable_rows(df, width), model_df, width).drop(
        "features"
    )
    return Table(spark, output_path).replace(predictions_df).read()


def score_csv(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score CSV lines with the averaged ``models`` published under ``model_dir`` by any sharded job.

    Publishes ``quarantine`` and ``predictions``, and returns the latter: one row per valid line and model,
    with ``penalty, margin, probability, prediction``. The expected feature count is inferred from the models.
    """
    saved_df = Table(lines.sparkSession, f"{model_dir}/models").read()
    models_df = saved_df.selectExpr(
        *(name for name in ("setting", "penalty") if name in saved_df.columns),
        "coef AS weights",
    )
    width = models_df.agg(F.max(size("weights"))).first()[0] or 1
    with cache_parsed(csv.parse_csv(lines, width)) as parsed_df:
        predictions_df = score(get_accepted_lines(parsed_df), models_df, width).drop(
            "features"
        )
        return publish_tables(
            output_dir,
            predictions=predictions_df,
            quarantine=csv.get_rejected_lines(parsed_df),
        )["predictions"].read()


def score_libsvm(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score LIBSVM lines like :func:`score_csv`, using the ``coefficients`` and ``intercept`` of any LIBSVM job.

    ``model_dir`` contains a single model, or one subdirectory per penalty. Features missing from a model contribute 0.
    """
    spark = lines.sparkSession
    model_paths = [model_dir, *(f"{model_dir}/{penalty}" for penalty in PENALTIES)]
    model_paths = [
        path for path in model_paths if Table(spark, f"{path}/intercept").exists()
    ]
    if not model_paths:
        raise LookupError(f"{model_dir} holds no sparse model")

    def score_with_model(path: str) -> DataFrame:
        coefficients_df, metadata_df = (
            Table(spark, f"{path}/{name}").read()
            for name in ("coefficients", "intercept")
        )
        intercept_df = metadata_df.select(
            lit(INTERCEPT_INDEX), nvl("intercept", lit(0.0))
        )
        weights_df = coefficients_df.selectExpr(
            "feature_index", "coef AS weight"
        ).union(intercept_df)
        margins_df = score_with_weights(
            get_accepted_lines(parsed_df), weights_df
        ).withColumnRenamed("score", "margin")
        return margins_df.withColumn("penalty", lit(metadata_df.first().penalty))

    with cache_parsed(libsvm.parse_libsvm(lines)) as parsed_df:
        prediction_cols = {
            "probability": sigmoid("margin"),
            "prediction": predicted_class("margin"),
        }
        predictions_df = union_all(map(score_with_model, model_paths)).withColumns(
            prediction_cols
        )
        return publish_tables(
            output_dir,
            predictions=predictions_df,
            quarantine=libsvm.rejected(parsed_df),
        )["predictions"].read()
