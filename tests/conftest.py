import os
import tempfile

import duckdb
import pytest

from curbside.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "curbside-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str):
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("request_feed", "loaded_requests", "tract_shapes", "address_book"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def data_root_dir() -> str:
    """The largest scale, where daily series are long and dense enough to score forecasts."""
    return os.path.join(data_root(), "sf0.1")
