import os
import tempfile

import duckdb
import pytest

from logbrook.session import build_session

TABLES = ["topic_records", "group_commits", "landed_files", "ip_ranges", "client_verdicts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logbrook-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_small}/{t}.parquet'")
    return con


def normalize(v):
    import datetime as dt
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def rows(df_or_result, columns=None):
    from collections import Counter
    if hasattr(df_or_result, "collect"):
        df = df_or_result.select(*columns) if columns else df_or_result
        data = df.collect()
    else:
        data = df_or_result
    return Counter(tuple(normalize(x) for x in r) for r in data)
