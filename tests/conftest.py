import os
import shutil
from pathlib import Path

import pytest

from causebridge.operators.joins import BROADCAST_LIMIT_SETTING
from causebridge.operators.resolver import build_resolver
from causebridge.operators.skew import HOT_KEY_SETTING
from causebridge.plans.build import run_build
from causebridge.plans.warehouse import Warehouse
from causebridge.queries.inputs import SHEET, InputTables
from causebridge.schema import RECORD_SCHEMA
from causebridge.session import create_session
from causebridge.sources.dictionary import bundled_dictionary
from causebridge.sources.scratch import materialize
from causebridge.sources.tables import FOLDER_BYTES_SETTING
from tests import awkward
from tests.support import record, settings, write_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> InputTables:
    """Return small edge-case versions of all input tables, with nulls, ties and duplicates."""
    input_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(input_dir)
    return InputTables(spark, str(input_dir))


@pytest.fixture(scope="session")
def resolver(spark):
    """Return a materialized resolver built from the bundled dictionary."""
    return materialize(build_resolver(bundled_dictionary(spark)))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def finished_build(spark, odd, tmp_path_factory) -> Path:
    build_dir = tmp_path_factory.mktemp("build")
    raw_dir = build_dir / "raw"
    write_file(raw_dir / "a.parquet", RECORD_SCHEMA, [record(1), record(1), record(2)])
    write_file(
        raw_dir / "b.parquet", RECORD_SCHEMA, [record(3, "IRA Alta"), record(4, "Tos")]
    )
    run_build(Warehouse(spark, str(build_dir / "out")), odd.path(SHEET), str(raw_dir))
    return build_dir / "out"


@pytest.fixture
def built(finished_build, warehouse) -> Warehouse:
    """Return an isolated warehouse with records 1, 1 and 2 in one file, and 3 and 4 in another."""
    shutil.copytree(finished_build, warehouse.root)
    return warehouse


@pytest.fixture
def small_folders(spark):
    """Set the target partition size to 2 KB, or 128 IDs, for tables that are updated by key."""
    with settings(spark, {FOLDER_BYTES_SETTING: 2048}):
        yield


@pytest.fixture(params=["broadcast", "shuffle", "hot keys"])
def any_route(request, spark):
    """Run a test with each join strategy: broadcast, shuffle, and shuffle with hot key handling."""
    no_broadcast = {
        BROADCAST_LIMIT_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    strategy_configs = {
        "broadcast": {},
        "shuffle": no_broadcast,
        "hot keys": no_broadcast | {HOT_KEY_SETTING: 5},
    }
    with settings(spark, strategy_configs[request.param]):
        yield
