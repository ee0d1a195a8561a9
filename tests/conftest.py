"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from cohortlane.session import build_session

TABLES = ["person", "observation_period", "condition_occurrence", "drug_exposure",
          "procedure_occurrence", "concept", "concept_ancestor", "concept_set_item",
          "drug_regimen", "drug_class", "negative_control", "comparison"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "cohortlane-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ckpt-", dir="/tmp")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(location, sql, columns, digits=6):
    con = duck(location)
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    got = con.sql(f"SELECT {cols} FROM rel").fetchall()
    return Counter(tuple(_norm(v, digits) for v in r) for r in got)


def assert_same_rows(df, location, sql, digits=6):
    a = rows_of_spark(df, digits)
    b = rows_of_sql(location, sql, df.columns, digits)
    only_spark = a - b
    only_sql = b - a
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}")
