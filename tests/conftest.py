import os
import tempfile

import pytest

from plantilla.session import build_session


def data_dir(sf: str = "sf0.01") -> str:
    """A table set under TEST_DATA_DIR; ``odd`` is a sibling of that folder."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plantilla-tests-")
    session = build_session(
        "local[*]",
        "plantilla-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.plantilla.tables.dir": os.path.join(scratch, "tables"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="plantilla-run-")
