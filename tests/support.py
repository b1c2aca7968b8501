"""Helpers shared by the tests: DuckDB views over a table folder and frame comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLE_NAMES = ["loan", "loan_lender", "loan_borrower", "loan_snapshots", "loan_details",
               "partner"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) of the test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(base_dir: str, sql: str) -> pd.DataFrame:
    return duck(base_dir).sql(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            return value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     ordered: bool = False, tol: float = 1e-6) -> None:
    """Rows match as multisets (or in order), floats within ``tol`` relative/absolute."""
    columns = columns or list(expected.columns)
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} col {c}: {va} != {ve}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=tol, abs_tol=tol), \
                        f"row {i} col {c}: {va} != {ve}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
