"""Shared fixtures: one local session, the scale folders from TEST_DATA_DIR, and
helpers to compare job output with SQL run by DuckDB over the same tables."""

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))
# Python workers start from this environment: let them import the package and test helpers.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(ROOT), str(Path(__file__).resolve().parent), os.environ.get("PYTHONPATH", "")])


TABLES = ["topic_records", "keyed_records", "keyed_store", "event_archive", "committed_offsets", "board_ticks", "record_repairs"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pulseboard.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "pulseboard-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def dataset_dirs():
    root = data_root()
    return [str(root / "sf0.01"), str(root / "odd")]


@pytest.fixture(params=dataset_dirs(), ids=["sf0.01", "odd"])
def data_dir(request):
    return request.param


@pytest.fixture(scope="session")
def small_dir():
    return str(data_root() / "sf0.001")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            if isinstance(v, float):
                v = round(v, 9)
            if isinstance(v, bytearray):
                v = bytes(v)
            if isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def rows_of(df):
    return normalize(tuple(r) for r in df.collect())
