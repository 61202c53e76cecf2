"""Small sample datasets generated with fixed seeds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.brute_force import probability

# Four rows, small enough to compute the expected fits by hand.
TINY_DATASET = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]]), np.array(
    [1.0, 0.0, 1.0, 0.0]
)


def frame(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from one array per column; a matrix becomes an array column."""
    return spark.createDataFrame(
        pa.table(
            {name: np.asarray(values).tolist() for name, values in columns.items()}
        )
    )


def labelled(spark: SparkSession, x, y, **columns) -> DataFrame:
    return frame(spark, features=x, label=y, **columns)


def make_logistic_sample(
    n_rows: int, width: int = 4, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, width))
    return x, 1.0 * (rng.random(n_rows) < probability(x[:, 0] - 0.5 * x[:, 1] + 0.3))


def make_mixture_sample(n_values: int, seed: int = 0) -> np.ndarray:
    """Sample from a Gaussian mixture with means 0, 10 and 22 and weights 0.54, 0.10 and 0.36."""
    rng = np.random.default_rng(seed)
    component = rng.choice(3, n_values, p=[0.54, 0.10, 0.36])
    return rng.normal(
        np.array([0, 10, 22])[component], np.array([1, 2, np.sqrt(5)])[component]
    )
