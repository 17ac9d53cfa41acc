import os
from pathlib import Path

import pytest

from tests.made_up import generate_tables
from tests.support import start_spark, write_tables


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.getbasetemp())


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return generate_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables, []))
