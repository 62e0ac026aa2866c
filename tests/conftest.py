import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tripsight.session import build_session  # the package lives beside tests/


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tripsight-test-ckpt-")
    s = build_session("local[8]", shuffle_partitions=8,
                      conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck_for(data_root):
    """DuckDB connection with the raw tables of one data folder as views (one per folder)."""
    import duckdb
    cons = {}

    def connect(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            d = data_root / folder
            for t in ("ride_bookings", "location_zones", "ride_requests"):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]
    return connect


@pytest.fixture(scope="session")
def duck(duck_for):
    return duck_for("sf0.01")
