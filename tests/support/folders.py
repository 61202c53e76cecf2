"""Write test data folders and read them with DuckDB and NumPy, without Spark."""

from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shardfit.plans import inputs_sql
from tests.support.brute_force import SparseMatrix

_ID = pa.int64()
_TIME = pa.timestamp("us")
_TEXT = pa.string()
_REAL = pa.float64()
_FLAG = pa.bool_()
_VECTOR = pa.list_(_REAL)
_COMPONENT = pa.struct({"soft_count": _REAL, "mean": _REAL, "stddev": _REAL})
_LINE_COLUMNS = dict(line_id=_ID, file_name=_TEXT, dataset=_TEXT, line_text=_TEXT)

COLUMNS = {
    "examples": dict(
        example_id=_ID,
        site_id=_ID,
        observed_at=_TIME,
        arrived_at=_TIME,
        holdout=_FLAG,
        label=_REAL,
        features=_VECTOR,
    ),
    "csv_lines": _LINE_COLUMNS,
    "libsvm_pair_lines": _LINE_COLUMNS,
    "libsvm_lines": dict(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "design_rows": dict(
        row_id=_ID, outcome=pa.int32(), x1=_REAL, x2=_REAL, x3=_REAL, x4=_REAL, x5=_REAL
    ),
    "readings": dict(
        reading_id=_ID,
        sensor_id=_ID,
        measured_at=_TIME,
        arrived_at=_TIME,
        reading=_REAL,
    ),
    "score_log": dict(
        score_id=_ID,
        model_id=_ID,
        site_id=_ID,
        scored_at=_TIME,
        arrived_at=_TIME,
        score=_REAL,
        label=_REAL,
    ),
    "shard_results": dict(
        fit_id=_ID,
        run_id=_ID,
        penalty=_TEXT,
        shard=pa.int32(),
        finished_at=_TIME,
        n_rows=_ID,
        converged=_FLAG,
        coef=_VECTOR,
    ),
    "site_models": dict(version_id=_ID, site_id=_ID, published_at=_TIME, coef=_VECTOR),
    "stored_models": dict(
        model_id=_ID, model_name=_TEXT, input_kind=_TEXT, is_live=_FLAG, weights=_VECTOR
    ),
    "stored_mixtures": dict(
        mixture_id=_ID, is_live=_FLAG, components=pa.list_(_COMPONENT)
    ),
}


class Labelled(NamedTuple):
    """A dense or sparse design matrix with its labels and a per-row tag, such as an ID or grouping key."""

    x: np.ndarray | SparseMatrix
    y: np.ndarray
    tag: np.ndarray

    def take(self, rows) -> "Labelled":
        return Labelled(*(field[rows] for field in self))


class DataFolder:
    def __init__(self, path: Path):
        self.path, self.name = str(path), path.name
        self._db = duckdb.connect()
        for table in COLUMNS:
            table_path = path / f"{table}.parquet"
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            self._db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")

    @classmethod
    def write(cls, path: Path, tables: dict[str, list[tuple]]) -> "DataFolder":
        """Write each table as three Parquet files, so Spark reads it in multiple tasks."""
        for table, columns in COLUMNS.items():
            (path / f"{table}.parquet").mkdir()
            for part in range(3):
                records = [
                    dict(zip(columns, row)) for row in tables.get(table, [])[part::3]
                ]
                arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
                pq.write_table(
                    arrow_table, path / f"{table}.parquet" / f"part-{part}.parquet"
                )
        return cls(path)

    def table(self, sql: str) -> pa.Table:
        return self._db.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return self._db.execute(sql).fetchall()

    def dense(
        self, source: str, width: int = 16, tag: str = "0", rest: str = ""
    ) -> Labelled:
        rows = self.rows(f"SELECT features, label, {tag} FROM {source} {rest}")
        x, y, tags = zip(*rows) if rows else ([], [], [])
        return Labelled(np.reshape(x, (-1, width)), np.array(y), np.array(tags))

    def examples(self, where: str = "true", tag: str = "example_id") -> Labelled:
        """Load valid examples ordered by ID."""
        return self.dense(
            inputs_sql.EXAMPLES, tag=tag, rest=f"WHERE {where} ORDER BY example_id"
        )

    def csv(self, dataset: str) -> Labelled:
        """Load valid CSV lines in file order."""
        return self.dense(
            inputs_sql.CSV_ROWS,
            rest=f"WHERE status = 'ok' AND dataset = '{dataset}' ORDER BY line_id",
        )

    def libsvm(self, table: str, where: str = "true", bias: bool = False) -> Labelled:
        """Load valid LIBSVM lines in file order; ``bias`` adds a constant 1 at index 0."""
        rows = self.rows(
            f"SELECT feature_indices, feature_values, label FROM {inputs_sql.libsvm_rows(table)} "
            f"WHERE status = 'ok' AND {where} ORDER BY line_id"
        )
        sparse_rows = [
            dict(zip([0] * bias + indices, [1.0] * bias + values))
            for indices, values, _ in rows
        ]
        return Labelled(
            SparseMatrix(sparse_rows),
            np.array([row[2] for row in rows]),
            np.zeros(len(rows)),
        )

    def mixtures(self, where: str = "true") -> dict[int, np.ndarray]:
        """Load each valid stored mixture as rows of weights, means and standard deviations."""
        components_sql = "list([weight, mean, stddev] ORDER BY component)"
        rows = self.rows(
            f"SELECT mixture_id, {components_sql} FROM {inputs_sql.COMPONENTS} WHERE {where} GROUP BY ALL"
        )
        return {mixture_id: np.array(components).T for mixture_id, components in rows}

    def readings(self) -> np.ndarray:
        return self.table(f"SELECT reading FROM {inputs_sql.READINGS}")[
            "reading"
        ].to_numpy()
