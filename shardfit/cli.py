"""The command line: one subcommand per job. Cluster settings come from ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shardfit import plans
from shardfit.jobs import descent, mixture, serving, sharded, sites, sparse, studies
from shardfit.kernels.mixture import EmSettings, Start
from shardfit.kernels.newton import Stopping
from shardfit.kernels.quasi_newton import SearchSettings
from shardfit.operators.descent import DescentSettings
from shardfit.operators.mixture_fits import explode_components
from shardfit.operators.mixtures import valid_mixtures
from shardfit.operators.models import is_dense_model
from shardfit.operators.objectives import PENALTIES, Objective
from shardfit.operators.sampling import DEFAULT_SEED
from shardfit.operators.validation import filter_valid_rows
from shardfit.runtime import union_all
from shardfit.sources.catalog import N_FEATURES, SCHEMAS
from shardfit.sources.csv import infer_most_common_width
from shardfit.sources.model_store import read_models
from shardfit.sources.tables import Table
from shardfit.sources.text import with_sampling_key, read_lines, stream_lines
from shardfit.streaming import learners, monitors
from shardfit.streaming import serving as streamed
from shardfit.streaming.job import StreamJob


def sharded_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Average ridge and lasso over shuffled shards of CSV files, and test both."""
    return sharded.train_sharded_from_csv(
        spark,
        args.train,
        args.test,
        args.output,
        args.shards,
        args.weight,
        args.features,
        args.seed,
        _stopping_criteria_from_args(args),
    )


def sharded_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit ridge and lasso on consecutive shards of a table; run it again to resume."""
    rows = filter_valid_rows(_read_input(spark, args), args.features)
    limits = dict(
        stop_after=args.stop_after, stopping=_stopping_criteria_from_args(args)
    )
    return sharded.train_sharded_resumably(
        rows,
        args.features,
        args.order_by,
        args.output,
        args.shards,
        args.weight,
        **limits,
    )


def sharded_newton(spark: SparkSession, args: Namespace) -> DataFrame:
    """Average plain Newton fits over consecutive shards of a table, and count those that did not converge."""
    rows = filter_valid_rows(_read_input(spark, args), args.features)
    stoppings = {"given": _stopping_criteria_from_args(args)}
    return sharded.train_sharded_by_newton(
        rows,
        args.features,
        args.order_by,
        args.output,
        stoppings,
        args.shards,
        args.penalty,
        args.weight,
    )["models"].read()


def train_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save ridge and lasso averaged over shuffled shards of CSV files, for the score command."""
    lines = with_sampling_key(read_lines(spark, args.input))
    width = args.features or infer_most_common_width(spark, args.input)
    return sharded.train_sharded_from_lines(
        lines,
        width,
        ["line_key"],
        args.output,
        args.shards,
        args.weight,
        _stopping_criteria_from_args(args),
    )["models"].read()


def train_libsvm(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save ridge and lasso models of LIBSVM files that end in a bias column, for the score command."""
    weights = {"l2": args.weight, "l1": args.lasso_weight}
    if not sparse.train_from_libsvm_lines(
        read_lines(spark, args.input),
        args.output,
        weights,
        _search_settings_from_args(args),
    ):
        raise SystemExit(f"nothing to train on; see {args.output}/quarantine")
    return union_all(
        Table(spark, f"{args.output}/{penalty}/intercept").read() for penalty in weights
    )


def libsvm_ridge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit ridge on LIBSVM training files that end in a bias column, and test it."""
    run = sparse.train_ridge_from_libsvm(
        spark,
        args.train,
        args.test,
        args.output,
        args.weight,
        _search_settings_from_args(args),
    )
    return _read_metrics(run, spark, args)


def libsvm_lasso(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split LIBSVM files at random, fit the lasso, and test it."""
    run = sparse.train_lasso_from_libsvm(
        spark,
        args.input,
        args.output,
        args.weight,
        args.seed,
        args.train_share,
        _search_settings_from_args(args),
    )
    return _read_metrics(run, spark, args)


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare sharded ridge and lasso from CSV files with whole-set ridge from LIBSVM files."""
    paths = (args.csv_train, args.csv_test), (args.libsvm_train, args.libsvm_test)
    return studies.holdout_study(
        spark, *paths, args.output, args.shards, args.weight, args.features
    )


def gradient_descent(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit ridge by gradient descent; run it again to resume."""
    settings = DescentSettings(
        args.step_size, args.weight, args.max_iter, args.tol, args.fraction, args.seed
    )
    return descent.train_gradient_descent(
        _read_input(spark, args), args.features, args.output, settings, args.stop_after
    ).model


def fit_mixture(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a Gaussian mixture to one column by EM; run it again to resume."""
    start = Start(tuple(args.start_weights), tuple(args.start_offsets))
    settings = EmSettings(args.tol, args.max_iter)
    run = mixture.train_mixture(
        _read_input(spark, args),
        args.column,
        args.output,
        start,
        settings,
        args.digits,
        args.stop_after,
    )
    return explode_components(run.mixture)


def by_group(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one logistic model for every group of a table."""
    rows = filter_valid_rows(_read_input(spark, args), args.features)
    return sites.train_by_group(
        rows,
        args.by,
        args.features,
        args.output,
        args.penalty,
        args.weight,
        _stopping_criteria_from_args(args),
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one logistic model on a table and save it in a model store."""
    objective = Objective.of(
        args.penalty,
        args.weight,
        intercept=args.intercept,
        mean_loss=args.loss == "mean",
    )
    serving.train_and_save(
        _read_input(spark, args),
        args.features,
        args.store,
        objective,
        args.model_id,
        _stopping_criteria_from_args(args),
    )
    return read_models(spark, args.store)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table with a stored model, or CSV or LIBSVM files with the output of a job that trained on such."""
    if args.format != "table":
        score_lines = (
            serving.score_csv if args.format == "csv" else serving.score_libsvm
        )
        return score_lines(read_lines(spark, args.input), args.store, args.output)
    return serving.score_with_saved_model(
        _read_input(spark, args), args.features, args.store, args.output, args.model_id
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in a folder; run it again to resume."""
    job = _STREAM_JOBS[args.job](_StreamInputs(spark, args), args.output)
    job.start(
        **({"processingTime": args.every} if args.every else {"availableNow": True})
    ).awaitTermination()
    return next(iter(job.tables.values())).read()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    result = plans.all_queries()[args.name](spark, args.data)
    return Table(spark, args.output).replace(result).read() if args.output else result


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    published = Table(spark, args.input)
    return (
        published.read() if published.exists() else spark.read.parquet(args.input)
    ).filter(args.where)


def _stopping_criteria_from_args(args: Namespace) -> Stopping:
    return Stopping(args.max_iter, args.eps_abs, args.eps_rel)


def _search_settings_from_args(args: Namespace) -> SearchSettings:
    return SearchSettings(args.max_iter, args.tol, args.corrections)


def _read_metrics(
    run: sparse.SparseRun | None, spark: SparkSession, args: Namespace
) -> DataFrame:
    if run is None:
        raise SystemExit(f"nothing to train on; see {args.output}/quarantine")
    return Table(spark, f"{args.output}/metrics").read()


class _StreamInputs:
    """What the streaming jobs read, opened only when a job asks for it."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.width = args.features

    def lines(self) -> DataFrame:
        return stream_lines(self.spark, self.args.input)

    def rows(self, table: str) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(
            self.args.input, recursiveFileLookup=True
        )

    def models(self) -> DataFrame:
        return (
            self._live()
            .filter(is_dense_model(self.width))
            .select("model_id", "weights")
        )

    def mixtures(self) -> DataFrame:
        return valid_mixtures(self._live()).select("mixture_id", "components")

    def _live(self) -> DataFrame:
        if self.args.models is None:
            raise SystemExit(f"the job {self.args.job} needs --models")
        return self.spark.read.parquet(self.args.models).filter("is_live")


_STREAM_JOBS: dict[str, Callable[[_StreamInputs, str], StreamJob]] = {
    "ingest-csv": lambda s, out: streamed.ingest_csv(s.lines(), s.width, out),
    "score": lambda s, out: streamed.score_stream(
        s.rows("examples"), "example_id", s.models(), s.width, out
    ),
    "shard-average": lambda s, out: streamed.average_shard_fits(
        s.rows("shard_results"), s.width, out
    ),
    "daily-accuracy": lambda s, out: monitors.daily_accuracy(s.rows("score_log"), out),
    "running-auc": lambda s, out: monitors.running_auc(
        s.rows("score_log"), ["model_id"], out
    ),
    "sensor-moments": lambda s, out: monitors.sensor_moments(s.rows("readings"), out),
    "mixture-stats": lambda s, out: monitors.track_daily_mixture_statistics(
        s.rows("readings"), s.mixtures(), out
    ),
    "learn-logistic": lambda s, out: learners.learn_logistic(
        s.rows("examples"), s.width, out
    ),
    "learn-mixtures": lambda s, out: learners.learn_mixtures(
        s.rows("readings"), "reading", s.mixtures(), out
    ),
}

_OPTIONS: dict[str, dict] = {
    "by": dict(nargs="+", help="columns that form a group"),
    "column": dict(help="the column to fit"),
    "corrections": dict(type=int, help="past steps that L-BFGS remembers"),
    "digits": dict(type=int, help="decimals to which values are rounded"),
    "eps_abs": dict(
        type=float,
        help="a fit ends once a step is shorter than this times the root of the width",
    ),
    "eps_rel": dict(
        type=float,
        help="a fit also ends once a step is shorter than this share of the weights",
    ),
    "every": dict(
        help="keep running, with a batch at this interval, such as '1 minute'"
    ),
    "features": dict(
        type=int,
        help="features per row; CSV commands can infer it, at the cost of a scan",
    ),
    "format": dict(choices=("table", "csv", "libsvm"), help="what the input is"),
    "fraction": dict(type=float, help="share of the rows in each step's batch"),
    "intercept": dict(
        choices=("none", "penalized", "free"), help="how the intercept is treated"
    ),
    "lasso_weight": dict(type=float, help="penalty weight of the lasso model"),
    "loss": dict(
        choices=("mean", "sum"),
        help="whether the penalty is added to the mean or the summed loss",
    ),
    "max_iter": dict(type=int, help="iteration cap"),
    "model_id": dict(type=int, help="the model's key in the store"),
    "models": dict(
        help="Parquet table of stored models or mixtures, of which the live ones are used"
    ),
    "order_by": dict(nargs="+", help="columns that order the rows"),
    "output": dict(help="folder to publish the result in"),
    "penalty": dict(choices=PENALTIES, help="ridge or lasso"),
    "seed": dict(type=int, help="seed of the random draws"),
    "shards": dict(type=int, help="number of shards"),
    "start_offsets": dict(
        type=float, nargs="+", help="starting means, relative to the sample's mean"
    ),
    "start_weights": dict(
        type=float, nargs="+", help="starting weights of the components"
    ),
    "step_size": dict(type=float, help="size of the first step"),
    "stop_after": dict(
        type=int, help="stop this run after so many more iterations or shards"
    ),
    "tol": dict(type=float, help="convergence tolerance"),
    "train_share": dict(type=float, help="share of the lines to train on"),
    "weight": dict(type=float, help="penalty weight"),
    "where": dict(help="SQL condition that selects the input rows"),
}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each takes its paths as positional arguments."""
    parser = argparse.ArgumentParser("shardfit", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    choices = {"job": list(_STREAM_JOBS), "name": list(plans.all_queries())}

    def add(run: Callable, positional: str, **defaults) -> None:
        name = run.__name__.replace("_", "-")
        formatter = argparse.ArgumentDefaultsHelpFormatter
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=formatter
        )
        command.set_defaults(run=run)
        for argument in positional.split():
            allowed = choices.get(argument)
            command.add_argument(
                argument,
                choices=allowed,
                metavar=argument,
                help=allowed and ", ".join(allowed),
            )
        for option, default in defaults.items():
            command.add_argument(
                f"--{option.replace('_', '-')}", default=default, **_OPTIONS[option]
            )

    table = dict(features=N_FEATURES, where="true")
    steps = DescentSettings()
    start = Start()
    em = EmSettings()
    newton = Stopping()._asdict()
    add(
        sharded_csv,
        "train test output",
        shards=10,
        weight=1.0,
        features=None,
        seed=DEFAULT_SEED,
        **newton,
    )
    consecutive = dict(
        **table, order_by=["example_id"], shards=10, weight=1.0, **newton
    )
    add(sharded_table, "input output", **consecutive, stop_after=None)
    add(sharded_newton, "input output", **consecutive, penalty="l2")
    add(train_csv, "input output", shards=10, weight=1.0, features=None, **newton)
    add(
        train_libsvm,
        "input output",
        weight=1.0,
        lasso_weight=0.1,
        **SearchSettings()._asdict(),
    )
    add(libsvm_ridge, "train test output", weight=1.0, **SearchSettings()._asdict())
    add(
        libsvm_lasso,
        "input output",
        weight=0.1,
        seed=DEFAULT_SEED,
        train_share=0.6,
        **sparse.LASSO_SEARCH._asdict(),
    )
    add(
        study,
        "csv_train csv_test libsvm_train libsvm_test output",
        shards=10,
        weight=1.0,
        features=None,
    )
    schedule = dict(
        step_size=steps.step_size,
        max_iter=steps.max_iter,
        tol=steps.tol,
        fraction=steps.fraction,
    )
    add(
        gradient_descent,
        "input output",
        **table,
        **schedule,
        weight=steps.l2,
        seed=steps.seed,
        stop_after=None,
    )
    search = dict(
        start_weights=start.weights,
        start_offsets=start.offsets,
        tol=em.tol,
        max_iter=em.max_iter,
    )
    values = dict(column="reading", where="true", digits=mixture.DEFAULT_DIGITS)
    add(fit_mixture, "input output", **values, **search, stop_after=None)
    penalised = dict(**table, penalty="l2", weight=1.0, **newton)
    add(by_group, "input output", **penalised, by=["site_id"])
    add(
        train,
        "input store",
        **penalised,
        intercept="penalized",
        loss="mean",
        model_id=0,
    )
    add(score, "input store output", **table, model_id=0, format="table")
    add(stream, "job input output", models=None, features=N_FEATURES, every=None)
    add(query, "name data", output=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shardfit").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"shardfit {args.run.__name__}").getOrCreate()
    args.run(spark, args).show(truncate=60)
