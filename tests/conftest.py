"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import datetime
import json
import math
import os
import tempfile

import numpy as np
import pandas as pd

import duckdb
import pytest
from pyspark.sql import SparkSession

from fareline import tables
from fareline.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session(app_name="fareline-tests", master="local[4]", shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="fareline-"))
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables.SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables.table_path(tables_dir, name)}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def _parse_json(v):
    if v is None:
        return None
    return json.loads(v)


def assert_same_rows(spark_df, con, sql: str, float_tol: float = 1e-6, json_columns: tuple[str, ...] = ()):
    """The Spark result and the SQL result hold the same multiset of rows;
    ``json_columns`` are compared parsed."""
    got_pdf = spark_df.toPandas()
    cols = list(got_pdf.columns)
    exp_pdf = con.execute(sql).df()
    assert list(exp_pdf.columns) == cols, (list(exp_pdf.columns), cols)
    for c in json_columns:
        got_pdf[c] = got_pdf[c].map(_parse_json)
        exp_pdf[c] = exp_pdf[c].map(_parse_json)
    got = rows_of(got_pdf.astype(object).where(got_pdf.notna(), None).to_dict("records"), cols)
    exp = rows_of(exp_pdf.astype(object).where(exp_pdf.notna(), None).to_dict("records"), cols)
    assert len(got) == len(exp), (len(got), len(exp))
    mism = [(g, e) for g, e in zip(got, exp) if not _close(g, e, float_tol)]
    assert not mism, mism[:5]


def _close(g, e, tol):
    if len(g) != len(e):
        return False
    for a, b in zip(g, e):
        if isinstance(a, float) and isinstance(b, (float, int)):
            if abs(a - b) > tol * max(1.0, abs(b)):
                return False
        elif hasattr(a, "to_pydatetime"):
            if a.to_pydatetime().replace(tzinfo=None) != b.to_pydatetime().replace(tzinfo=None):
                return False
        elif a != b:
            return False
    return True


def assert_same_frames(got_df, exp_df, float_tol: float = 1e-6):
    """Two Spark DataFrames hold the same multiset of rows (columns by name)."""
    cols = exp_df.columns
    got_pdf = got_df.select(*cols).toPandas()
    exp_pdf = exp_df.toPandas()
    got = rows_of(got_pdf.astype(object).where(got_pdf.notna(), None).to_dict("records"), cols)
    exp = rows_of(exp_pdf.astype(object).where(exp_pdf.notna(), None).to_dict("records"), cols)
    assert len(got) == len(exp), (len(got), len(exp))
    mism = [(g, e) for g, e in zip(got, exp) if not _close(g, e, float_tol)]
    assert not mism, mism[:5]
