"""Small tables of edge cases that still conform to their schemas.

All data is synthetic, including the deliberately malformed lines. Besides containing nulls and
non-finite values, most tables are skewed: one key or one set of duplicates makes up about a third of the rows.
"""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support.brute_force import probability

_START = datetime(2024, 11, 1)
_TRUE_COEFFICIENTS = np.array([0.9, -0.7, 0.5, 0.3, -0.2, 0.1] + [0.0] * 10)
_ONES = [1.0] * 16
_INVALID_VECTORS = [
    None,
    [],
    _ONES[1:],
    _ONES + _ONES,
    *([invalid, *_ONES[1:]] for invalid in (None, nan, inf, -inf)),
]
_INVALID_LABELS = [None, nan, -1.0, 2.0, 0.5, inf]
_TRAILING_CSV_FIELDS = ",0.5" * 15

VALID_CSV_LINES = [
    f" 1 ,\t+.5 {_TRAILING_CSV_FIELDS}\r",
    f"1.0,5.{_TRAILING_CSV_FIELDS}",
    f"-0,-1E-2{_TRAILING_CSV_FIELDS}\x0b\x0c",
    f"10e-1,0.1234567890123456789{_TRAILING_CSV_FIELDS}",
    f"0,1e-999\n{_TRAILING_CSV_FIELDS}",
]
INVALID_CSV_LINES = [
    *[
        "",
        " \t\r",
        ",",
        "1",
        "\N{BYTE ORDER MARK}label,a,b",
        f"\N{BYTE ORDER MARK}1,1{_TRAILING_CSV_FIELDS}",
        f"1;1{_TRAILING_CSV_FIELDS}",
    ],
    *(
        f"1,{field}{_TRAILING_CSV_FIELDS}"
        for field in ["", '"1"', "NA", "NaN", "Infinity", "1e999", "1d", "0x1p3"]
    ),
    *(
        f"1,{field}{_TRAILING_CSV_FIELDS}"
        for field in ["1 1", ".", "1e", "e1", "1.2.3", "+", "1e1.5", "1-"]
    ),
    *(
        f"1,{field}{_TRAILING_CSV_FIELDS}"
        for field in [
            "\N{ARABIC-INDIC DIGIT ONE}",
            "\N{NO-BREAK SPACE}1",
            "1\x00",
            "1_0",
            "--1",
        ]
    ),
    *[
        f"2,1{_TRAILING_CSV_FIELDS}",
        f"0.5,1{_TRAILING_CSV_FIELDS}",
        f"1,1{_TRAILING_CSV_FIELDS},",
        "1" + ",1.5" * 20_000,
    ],
]
VALID_LIBSVM_LINES = [
    "1",
    " 0 \r",
    "+1   1:.5  007:0 ",
    "1.0 2:-0 3:1e-1\t",
    "\t-0 4:5.",
]
INVALID_LIBSVM_LINES = [
    *[
        "",
        " \r",
        "# note",
        "  #1 1:1",
        "1\t1:1",
        "1 1:1\t2:1",
        "1 \t 1:1",
        "-1 1:1",
        "2",
        "1:1 2:1",
        "1 qid:7 1:1",
    ],
    *(
        f"1 {pairs}"
        for pairs in [
            "0:1",
            "-1:1",
            "+1:1",
            "1.5:1",
            "2:1 2:1",
            "3:1 2:1",
            "2147483648:1",
            "1:1 # note",
        ]
    ),
    *(
        f"0 {pairs}"
        for pairs in [
            "1:",
            ":1",
            "1:nan",
            "1:1e999",
            "1:1:1",
            "1: 1",
            "1:1f",
            "9" * 30 + ":1",
        ]
    ),
    "\N{BYTE ORDER MARK}1 1:1",
]


class _EdgeCaseGenerator:
    def __init__(self):
        self.rng = np.random.default_rng(5)

    def pick(self, *options):
        return options[self.rng.integers(len(options))]

    def moment(self, days: int = 120) -> datetime:
        """Return a random timestamp, often at midnight (to produce ties) or the last microsecond of a day."""
        return _START + timedelta(
            days=int(self.rng.integers(days)), microseconds=self.pick(0, 0, -1, 123_456)
        )

    def vector(self, width: int = 16, scale: float = 1.0) -> list[float]:
        return (scale * self.rng.normal(size=width)).round(3).tolist()

    def labelled(self) -> tuple[float, list[float]]:
        x = self.vector()
        return float(self.rng.random() < probability(_TRUE_COEFFICIENTS @ x)), x

    def examples(self) -> list[tuple]:
        def make_row(index, site_id, label, features):
            observed_at = self.pick(None, self.moment(), self.moment())
            example_id = 2**62 - 7 * index if index % 2 else -index
            return (
                example_id,
                site_id,
                observed_at,
                self.moment(),
                index % 4 == 0,
                label,
                features,
            )

        site_ids = (
            self.pick(1, 1, 1, 2, 2, None, int(self.rng.integers(3, 25)))
            for _ in range(600)
        )
        rows = [
            make_row(i, site_id, *self.labelled()) for i, site_id in enumerate(site_ids)
        ]
        rows += [
            make_row(601, 90, 1.0, [0.0] * 16),
            make_row(602, 91, -0.0, self.vector(scale=10)),
        ]
        rows += [make_row(604, 92, *self.labelled())] + [
            make_row(610 + i, 93, 1.0, self.vector()) for i in range(6)
        ]
        rows += [
            make_row(620 + i, self.pick(1, 94), 1.0, features)
            for i, features in enumerate(_INVALID_VECTORS)
        ]
        rows += [
            make_row(640 + i, self.pick(1, None), label, self.vector())
            for i, label in enumerate(_INVALID_LABELS)
        ]
        return rows + rows[::9] + [make_row(651, 2, 1.0, self.vector(scale=0.3))] * 340

    def csv_lines(self) -> list[tuple]:
        def make_line() -> str:
            label, features = self.labelled()
            return ",".join(map(str, [int(label), *features]))

        files = {
            ("a.csv", "train"): [make_line() for _ in range(500)]
            + VALID_CSV_LINES
            + INVALID_CSV_LINES
            + [make_line()] * 250,
            ("A.csv", "test"): [make_line() for _ in range(100)] + VALID_CSV_LINES,
            ("blank first.csv", "test"): ["", "1", make_line()],
            ("narrow.csv", "Train "): ["1,2,3", "0,4,5", make_line(), "1,x,3"],
            ("other.csv", "a/b=%41+\N{SNOWMAN}*"): [INVALID_CSV_LINES[5], make_line()],
            ("unnamed.csv", ""): [make_line()],
        }
        lines = [
            (*file_key, text) for file_key, texts in files.items() for text in texts
        ]
        return [(3 * i**2 - 1000, *line) for i, line in enumerate(lines)]

    def sparse_line(self, n_rare_features: int) -> str:
        label, features = self.labelled()
        rare_indices = sorted(
            {
                7 + int(n_rare_features * self.rng.random() ** 3)
                for _ in range(self.rng.integers(5))
            }
        )
        pairs = [*enumerate(features[:5], 1), *((index, 1) for index in rare_indices)]
        return " ".join(
            [str(int(label)), *(f"{index}:{value}" for index, value in pairs)]
        )

    def libsvm_pair_lines(self) -> list[tuple]:
        lines = [("train", f"{self.sparse_line(20)} 40:1") for _ in range(200)]
        lines += [("test", self.sparse_line(60)) for _ in range(80)] + [
            ("test", "1 40:3 41:2"),
            ("spare", "# nothing"),
        ]
        lines += (
            [("train", text) for text in INVALID_LIBSVM_LINES]
            + [("test", text) for text in VALID_LIBSVM_LINES]
            + lines[:1] * 100
        )
        return [
            (i, f"{dataset}.libsvm", dataset, text)
            for i, (dataset, text) in enumerate(lines)
        ]

    def libsvm_lines(self) -> list[tuple]:
        texts = (
            [self.sparse_line(300) for _ in range(400)]
            + VALID_LIBSVM_LINES
            + INVALID_LIBSVM_LINES
            + ["0 1:0.25"] * 200
        )
        texts += [
            "1 30:1 31:2 2147483647:1",
            "0 " + " ".join(f"{j}:0.01" for j in range(1, 6000)),
        ]
        return [(-5 * i, "all.txt", text) for i, text in enumerate(texts)]

    def design_rows(self) -> list[tuple]:
        rows = [(self.pick(0, 1, 0, 1, None, 9), *self.vector(5)) for _ in range(400)]
        rows += [
            (1, edge_value, *self.vector(4))
            for edge_value in (None, nan, inf, -inf, 0.0, -0.0)
        ] + rows[:1] * 201
        return [(2**60 * (i % 3 - 1) + i, *row) for i, row in enumerate(rows)]

    def readings(self) -> list[tuple]:
        def sample_reading() -> float:
            return round(
                float(self.rng.normal(*self.pick((0, 1), (0, 1), (8, 1.5), (15, 2)))), 6
            )

        values = [
            (self.pick(1, 1, 2, 2, None, 3), sample_reading()) for _ in range(700)
        ]
        values += [
            (1, edge_value)
            for edge_value in (None, nan, inf, -0.0, 1.00005, -2.34565, 0.00015, 41.5)
        ]
        values += [(4, 2.5)] * 7 + [(5, 7.1), (6, nan), (7, 1.0), (7, 4.0)]
        rows = [
            (i, sensor_id, self.pick(None, *[self.moment(4)] * 5), self.moment(), value)
            for i, (sensor_id, value) in enumerate(values)
        ]
        return rows + rows[::11] + [(9000, 8, _START, _START, 3.25)] * 380

    def score_log(self) -> list[tuple]:
        def make_entry() -> tuple:
            model_id = self.pick(1, 1, 2, None)
            score = float(self.rng.normal())
            return (
                model_id,
                round(score, 1 if model_id == 2 else 9),
                float(self.rng.random() < probability(score)),
            )

        entries = [make_entry() for _ in range(600)] + [
            (3, self.pick(0.0, -0.0), self.pick(0.0, 1.0)) for _ in range(20)
        ]
        entries += [
            (4, 0.5, 1.0),
            (4, 1.5, 1.0),
            (5, -2.0, -0.0),
            (6, -3.0, 1.0),
            (6, -1.0, 1.0),
            (7, nan, 1.0),
        ]
        entries += [
            (1, score, 0.0) for score in (None, inf, -inf, 900.0, -900.0, 5e-324)
        ]
        entries += [(2, 0.3, label) for label in _INVALID_LABELS]
        rows = [
            (
                i,
                model_id,
                self.pick(1, 1, 2, None, i),
                self.pick(None, *[self.moment(4)] * 5),
                self.moment(),
                score,
                label,
            )
            for i, (model_id, score, label) in enumerate(entries)
        ]
        return rows + rows[::13] + [(9000, 1, 1, _START, _START, 0.25, 1.0)] * 340

    def shard_results(self) -> list[tuple]:
        rows = [
            (
                *(
                    int(fit_id),
                    self.pick(1, 1, 2, 3),
                    self.pick("l1", "l2", "L2"),
                    int(self.rng.integers(4)),
                ),
                *(
                    self.moment(2),
                    self.pick(None, 10, 90),
                    self.pick(True, True, True, False, None),
                ),
                self.pick(
                    self.vector(),
                    self.vector(),
                    [0.0, -0.0] * 8,
                    self.pick(*_INVALID_VECTORS),
                ),
            )
            for fit_id in self.rng.permutation(150)
        ]
        return rows + [(900, 4, "l1", 0, _START, 5, True, self.vector())] * 70

    def site_models(self) -> list[tuple]:
        return [
            (
                *(
                    int(version_id) - 40,
                    self.pick(1, 1, 2, int(self.rng.integers(10, 40))),
                    self.moment(),
                ),
                self.pick(
                    *[self.vector(scale=0.4)] * 6,
                    [0.0] * 16,
                    [0.1, -0.1] * 8,
                    self.pick(*_INVALID_VECTORS),
                ),
            )
            for version_id in self.rng.permutation(160)
        ]

    def stored_models(self) -> list[tuple]:
        models = [
            ("plain", "dense", True, self.vector(16, 0.4)),
            (' Zähler, "x"\n', "dense", True, self.vector(17, 0.4)),
            (None, "dense", True, self.vector(16, 300)),
            ("", "dense", None, [0.0] * 16),
            ("wide", "sparse", True, self.vector(31)),
            ("intercept only", "sparse", True, [0.7]),
            ("narrow", "sparse", False, self.vector(16)),
            ("unknown kind", "Dense", True, self.vector()),
            *(("broken", "dense", True, weights) for weights in _INVALID_VECTORS),
            *(
                ("broken", "sparse", True, weights)
                for weights in (None, [], [1.0, nan], [None])
            ),
        ]
        return [(2**40 - i, *model) for i, model in enumerate(models)]

    def stored_mixtures(self) -> list[tuple]:
        mixtures = [
            (True, [(20.0, 0.5, 1.2), (10.0, 7.0, 2.0), (15.0, 14.0, 2.0)]),
            (True, [(3.0, 1.0, 0.01), (1.0, 12.0, 0.02)]),
            (False, [(5.0, 6.0, 6.0)]),
            (
                None,
                [(4.0, 0.0, 1.0), (4.0, 8.0, 3.0), (1.0, 30.0, 5.0), (1.0, 500.0, 1.0)],
            ),
            *(
                (True, invalid)
                for invalid in (
                    None,
                    [],
                    [None],
                    [(1.0, 0.0, 0.0)],
                    [(0.0, 0.0, 1.0)],
                    [(1.0, nan, 1.0)],
                )
            ),
            (True, [(1.0, 0.0, 1.0), (1.0, 1.0, None)]),
        ]
        return [(-i, *mixture) for i, mixture in enumerate(mixtures)]


def tables() -> dict[str, list[tuple]]:
    """Generate every table, with its rows in random order."""
    generator = _EdgeCaseGenerator()
    builders = [
        *[
            generator.examples,
            generator.csv_lines,
            generator.libsvm_pair_lines,
            generator.libsvm_lines,
            generator.design_rows,
        ],
        *[
            generator.readings,
            generator.score_log,
            generator.shard_results,
            generator.site_models,
        ],
        *[generator.stored_models, generator.stored_mixtures],
    ]
    rows_by_table = {build.__name__: build() for build in builders}
    return {
        name: [rows[i] for i in generator.rng.permutation(len(rows))]
        for name, rows in rows_by_table.items()
    }


def unusable_tables() -> dict[str, list[tuple]]:
    """Generate tables with valid stored models but no valid input rows to score."""
    model_tables = {
        name: rows
        for name, rows in tables().items()
        if name.startswith(("stored", "site"))
    }
    return model_tables | {
        "examples": [
            (i, 1, _START, _START, i % 2 == 0, 1.0, features)
            for i, features in enumerate(_INVALID_VECTORS)
        ],
        "csv_lines": [
            (i, "a.csv", "train", text) for i, text in enumerate(INVALID_CSV_LINES)
        ],
        "libsvm_pair_lines": [
            (i, "a.libsvm", "train", text)
            for i, text in enumerate(INVALID_LIBSVM_LINES)
        ],
        "libsvm_lines": [
            (i, "a.txt", text) for i, text in enumerate(INVALID_LIBSVM_LINES)
        ],
        "design_rows": [(1, 1, None, 1.0, 1.0, 1.0, 1.0)],
        "readings": [(1, 1, _START, _START, nan)],
        "score_log": [(1, 1, 1, _START, _START, inf, 1.0)],
    }
