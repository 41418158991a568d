import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from pesoledger.jobs import JOBS
from pesoledger.operators import skew
from pesoledger.session import build_session
from pesoledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.cases import CODES
from tests.support import write_extracts

# Each example runs a Spark job over a whole list of values, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    # The function-scoped fixtures only change settings, so examples can safely share them.
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "50",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample extracts at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root: Path) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_extracts(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def extracts(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes the given tables to a new directory; other tables are empty."""
    return lambda **tables: write_extracts(tmp_path_factory.mktemp("extracts"), tables)


@pytest.fixture
def run(spark: SparkSession, extracts: Callable[..., str]) -> Callable[..., DataFrame]:
    """Return a function that runs a job on the given rows and the shared test lookup codes."""

    def run_job(name, parameters=None, more_codes=(), **tables):
        data_dir = extracts(catalogo=[*CODES, *more_codes], **tables)
        return JOBS[name](spark, data_dir, **parameters or {})

    return run_job


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), "owner")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_table_paths(configure: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table code paths: disable auto-broadcast and treat common keys as hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
