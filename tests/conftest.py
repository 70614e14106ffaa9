"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from mercato.session import JOB_SETTINGS


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]").appName("mercato-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.conf.set("mercato.store.dir", f"{scratch}/store")
    yield session


# Tables that the streams read.
STREAMED = ("change_log", "sync_queue", "customer_activity")
PIECES = 4


@pytest.fixture(scope="session")
def split_root(data_dir):
    """A copy of the odd tables whose streamed tables are split into several files."""
    src = f"{data_dir}/odd"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        table = name[:-len(".parquet")]
        if table not in STREAMED:
            shutil.copy(f"{src}/{name}", f"{root}/{name}")
            continue
        data = pq.read_table(f"{src}/{name}")
        os.makedirs(f"{root}/{name}")
        step = -(-data.num_rows // PIECES)
        for i in range(PIECES):
            pq.write_table(data.slice(i * step, step), f"{root}/{name}/part-{i:05d}.parquet")
    return root


def in_store(spark, run):
    """Run ``run`` with a fresh store, so stream state starts empty."""
    before = spark.conf.get("mercato.store.dir")
    spark.conf.set("mercato.store.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        return run()
    finally:
        spark.conf.set("mercato.store.dir", before)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table under ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v):
    import datetime
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
