"""Small edge-case test tables. All values, including the malformed text, are fabricated."""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabletwin.layout import AMOUNT, CSV_HEADER, FEATURES, LABEL, TIME
from tabletwin.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The generated timestamps span a daylight saving gap in the test session's time zone.
_START_TIMESTAMP = np.datetime64("2024-03-09T00:00:00", "us")


def table(name: str, **columns) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.table(
        {
            column: pa.array(
                list(columns.get(column, [None] * n_rows)), _ARROW_TYPES[dtype]
            )
            for column, dtype in fields
        }
    )


def write_tables(tables: Mapping[str, pa.Table], folder: Path) -> None:
    for name, rows in tables.items():
        pq.write_table(rows, table_path(str(folder), name))


def awkward_tables() -> dict[str, pa.Table]:
    """Build tables with skewed keys, duplicates, constant/null columns, bad labels and run IDs."""
    rng = np.random.default_rng(7)
    return {
        **_make_payment_tables(rng),
        "synth_runs": table(
            "synth_runs",
            run_id=[1, 2, 3, 4, 9],
            epochs=[300, 20, 5, 1, 0],
            batch_size=[256] * 5,
        ),
        "csv_lines": _make_csv_lines(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "real_auths": _make_authorisations(rng, "real_auths", 900),
        "synth_auths": _make_authorisations(rng, "synth_auths", 300),
        "sample_requests": _make_sample_requests(),
    }


def scant_tables() -> dict[str, pa.Table]:
    """Build tables with three rows each, except `synth_auths`, which is empty."""
    tables = awkward_tables()
    return {
        name: rows[: 0 if name == "synth_auths" else 3] for name, rows in tables.items()
    }


def empty_tables() -> dict[str, pa.Table]:
    return {name: rows[:0] for name, rows in awkward_tables().items()}


DATASET_BUILDERS = {
    "awkward": awkward_tables,
    "scant": scant_tables,
    "empty": empty_tables,
}


def _random_choices(rng: np.random.Generator, options: list, n_rows: int) -> np.ndarray:
    return rng.choice(np.array(options, dtype=object), n_rows)


def _random_timestamps(rng: np.random.Generator, n_rows: int) -> list:
    return (_START_TIMESTAMP + rng.integers(0, 3 * 86_400 * 10**6, n_rows)).tolist()


def _make_features(rng: np.random.Generator, labels: np.ndarray) -> np.ndarray:
    n_rows = len(labels)
    latent = rng.normal(size=(n_rows, 1)) + 4 * (labels == 1)[:, None]
    columns = dict(zip(FEATURES, (latent + rng.normal(size=(n_rows, len(FEATURES)))).T))
    columns[TIME] = rng.integers(-4000, 20_000, n_rows).astype(float)
    columns[AMOUNT] = np.where(
        rng.random(n_rows) < 0.2, 1, np.exp(columns[AMOUNT]).round(2)
    )
    columns["v3"] = np.full(n_rows, 0.1)
    columns["v4"] = _random_choices(rng, [None, np.nan], n_rows)
    columns["v5"] = _random_choices(rng, [-0.0, 0.0, 1.0], n_rows)
    columns["v7"] = columns["v7"].round().clip(-4, 4)
    columns["v8"] = np.where(rng.random(n_rows) < 0.01, 1e12, columns["v8"])
    columns["v9"] = 1e6 + columns["v9"]
    columns["v10"] = -columns["v11"]
    columns["v12"] = np.where(
        rng.random(n_rows) < 0.4, 50 + columns["v12"], columns["v12"] / 9
    )
    matrix = np.array(list(columns.values()), dtype=object).T
    matrix[n_rows // 4 :, FEATURES.index("v4")] = rng.normal(size=n_rows - n_rows // 4)
    is_missing = rng.random(matrix.shape) < 0.004
    matrix[is_missing] = _random_choices(
        rng, [None, np.nan, np.inf, -np.inf], is_missing.sum()
    )
    return matrix


def _make_payment_tables(rng: np.random.Generator) -> dict[str, pa.Table]:
    real_labels = np.array(
        [1, 0, 0, *_random_choices(rng, [0] * 30 + [1] * 5 + [None], 894), 2, -1, 0]
    )
    real = _make_features(rng, real_labels)
    real[300:600], real_labels[300:600] = np.linspace(0.1, 3, len(FEATURES)), 0
    real[300:600, 3], real[300:600, 9], real[-1] = 0.1, 1e6, None

    run_ids = np.array([1] * 200 + [2] * 120 + [3] * 78 + [4, -5])
    labels = np.array(
        [
            *_random_choices(rng, [0] * 9 + [1, 1, None, 7], 200),
            *[0] * 120,
            *[1] * 79,
            None,
        ]
    )
    synthetic = _make_features(rng, labels)
    synthetic[200:320, FEATURES.index("v20")] = 0.25
    synthetic[320:398, FEATURES.index("v21")] = None
    synthetic[100:120], synthetic[120:150], synthetic[150] = (
        real[700:720],
        real[300],
        np.nan,
    )
    synthetic[160:190] = real[720:750]
    synthetic[160:190, 1] = real[720:750, 1].astype(float) + np.linspace(0.01, 0.3, 30)

    issuer_ids = [1] * 8 + [2, 3, 4, 5, None]
    return {
        "real_txns": table(
            "real_txns",
            row_id=rng.permutation(900) * 10**15 - 5,
            issuer_id=_random_choices(rng, [*issuer_ids, 6], 900),
            arrived_at=_random_timestamps(rng, 900),
            **dict(zip(FEATURES, real.T), **{LABEL: real_labels}),
        ),
        "synth_txns": table(
            "synth_txns",
            row_id=rng.permutation(400) - 5,
            run_id=run_ids,
            issuer_id=_random_choices(rng, [*issuer_ids, 7], 400),
            **dict(zip(FEATURES, synthetic.T), **{LABEL: labels}),
        ),
    }


def _make_csv_lines(rng: np.random.Generator) -> pa.Table:
    header = ",".join(CSV_HEADER)

    def make_line(first_field: str = "12", label: str = "0") -> str:
        return ",".join(
            [first_field, "7", *map(str, rng.normal(size=28).round(3)), label]
        )

    numbers = [
        " 1.5\t",
        '"2"',
        '" 2"',
        "+.5e-3",
        "5.",
        "1e999",
        "0x10",
        "1d",
        "Infinity",
        "١٢",
    ]
    missing_or_invalid = [
        "",
        '""',
        "NA",
        "n/a",
        "NaN",
        "null",
        "NONE",
        "-",
        ".",
        '"',
        "1" * 19,
    ]
    labels = ["1", '"1"', "1.0", "1e0\r", "-0", "2", "0.5", "yes", "NA"]
    files = [
        [
            "\ufeff" + ",".join(f'"{name}"' for name in CSV_HEADER) + "\r",
            *(
                make_line(first_field)
                for first_field in [*numbers, *missing_or_invalid]
            ),
            *(make_line(label=label) for label in labels),
            *(
                None,
                "",
                " \t\r",
                header,
                make_line()[:40],
                make_line() + ",1",
                "," * 30,
            ),
        ],
        [
            ",".join(reversed(CSV_HEADER)),
            make_line("1", "3"),
            make_line("0", "4"),
            make_line("3", "0"),
        ],
        [
            f"note,{header},note",
            f"é 中,{make_line()},",
            f"{'x' * 5000},{make_line()},\"\"",
        ],
        [header.replace("V9", "v9").replace(",Class", ""), make_line()[:-2]],
        [header + ",Time", make_line() + ",1"],
        [make_line(), make_line()],
        [" ", make_line()],
        [header],
    ]
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
    rows += [(20, 2, make_line()), (1, 0, make_line()), *rows[::4]]
    file_ids, line_nos, texts = zip(
        *rows[:3], *(rows[i] for i in rng.permutation(len(rows)))
    )
    file_names = [f"export-{file_id}.csv" for file_id in file_ids]
    return table(
        "csv_lines",
        file_id=file_ids,
        file_name=file_names,
        line_no=line_nos,
        line_text=texts,
    )


def _make_holdout_scores(rng: np.random.Generator) -> pa.Table:
    edge_cases = [
        None,
        np.nan,
        -1.0,
        1.5,
        np.inf,
        -0.0,
        0.0,
        0.5,
        1.0,
        0.07,
        0.29,
        0.57,
        0.5700001,
    ]
    models = [
        (1, "real"),
        (1, "synthetic"),
        (2, "real"),
        (2, "synthetic"),
        (3, "Real"),
        (3, ""),
    ]
    rows = [
        (
            case_id,
            run_id,
            trained_on,
            label,
            0.2 if (run_id, trained_on) == (2, "real") else score,
        )
        for run_id, trained_on in models
        for case_id, label, score in zip(
            range(80),
            _random_choices(rng, [0, 0, 0, 1, 1, None, 2], 80),
            _random_choices(rng, [*edge_cases, *rng.random(20).round(2)], 80),
        )
    ]
    rows += [(0, 4, "a/b=c ", 0, 0.9), (0, 5, "real", None, 0.9), *rows[::7]]
    column_names = ("case_id", "run_id", "trained_on", LABEL, "fraud_prob")
    columns = dict(zip(column_names, zip(*rows)))
    return table(
        "holdout_scores", **columns, scored_at=[_START_TIMESTAMP.item()] * len(rows)
    )


def _make_authorisations(rng: np.random.Generator, name: str, n_rows: int) -> pa.Table:
    wealth = rng.normal(size=n_rows)
    amounts = np.exp(3 + wealth + rng.normal(size=n_rows) / 2).round(2).astype(object)
    amounts[5::40] = _random_choices(
        rng, [None, np.nan, np.inf, -0.0], len(amounts[5::40])
    )
    entry_modes = _random_choices(
        rng, ["chip"] * 4 + ["web"] * 3 + ["Chip", "chip ", "", None], n_rows
    )
    return table(
        name,
        auth_id=range(n_rows),
        auth_ts=[*_random_timestamps(rng, n_rows - 20), *[None] * 20],
        amount=amounts,
        credit_limit=(np.exp(wealth / 2) * 10).astype(int) * 500,
        installments=_random_choices(rng, [1, 1, 1, 3, 12, None, n_rows], n_rows),
        merchant_name=[f"shop {number}" for number in rng.zipf(1.5, n_rows)],
        merchant_category=_random_choices(
            rng, ["café", "cafe\u0301", "null", None, name], n_rows
        ),
        entry_mode=entry_modes,
        is_online=np.where(rng.random(n_rows) < 0.05, None, entry_modes == "web"),
        memo=_random_choices(
            rng, [None] * 8 + ["", 'a "note"\non two lines' * 900], n_rows
        ),
        **{LABEL: _random_choices(rng, [0] * 20 + [1, None, 2], n_rows)},
    )


def _make_sample_requests() -> pa.Table:
    requests = [
        (None, 40, None, None),
        (0, 30, np.nan, np.inf),
        (1, 600, 20.0, None),
        (0, 6000, None, None),
        (0, 200, 1.0, 1.0),
        (None, 300, 3.0, 3.0),
        (0, 300, 2.9, 3.1),
        (None, 500, 5.0, 1e300),
        (0, 100, 0.2, 0.3),
        (0, 5, 9.0, 2.0),
        (0, 5, 1e9, None),
        (0, 5, np.inf, None),
        (2, 5, None, None),
        (9, 5, None, None),
        *((0, n_rows, None, None) for n_rows in (None, 0, -3, 1)),
    ]
    rows = list(enumerate(requests))
    request_ids, requests = zip(*rows, *rows[::3])
    columns = dict(zip((LABEL, "n_rows", "min_amount", "max_amount"), zip(*requests)))
    timestamps = [_START_TIMESTAMP.item()] * len(requests)
    return table(
        "sample_requests", request_id=request_ids, requested_at=timestamps, **columns
    )
