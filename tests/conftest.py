import itertools
import os
from pathlib import Path

import pytest

from ferryline.session import create_session_builder
from ferryline.storage.folders import Folder
from ferryline.storage.workspace import Workspace
from tests.support import stop

# Most tests run many jobs on a few rows, where query optimization and codegen cost more than they save.
# Query plan and end-to-end tests re-enable these features.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers must be able to import the library and the test transports.
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = (
        create_session_builder("ferryline-tests")
        # Retry a failed task once, since a cluster would also retry it.
        .master("local[*,2]")
        .config(map=TEST_SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a half-hour offset with daylight saving time to catch code that assumes a UTC session.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_export():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.at(spark, str(tmp_path / "workspace"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Use several shuffle partitions so that small inputs are distributed like large ones."""
    configure({"spark.sql.shuffle.partitions": "8"})


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that crashes a job once just before each step or table write commits, then restarts it."""
    original_create_json = Folder.create_json
    seen_commits = set()

    def fail_on_first_attempt(folder, name, content):
        is_bookkeeping = folder.path.endswith("leases") or name.startswith("labels/")
        if (folder.path, name) not in seen_commits and not is_bookkeeping:
            seen_commits.add((folder.path, name))
            stop()
        return original_create_json(folder, name, content)

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_json", fail_on_first_attempt)
            for restart_count in itertools.count():
                try:
                    result = job()
                except Exception as exc:
                    # Streaming queries wrap the exception, so match on its message rather than its type.
                    if "stopped by the test" not in str(exc):
                        raise
                else:
                    assert restart_count > 0
                    return result

    return run_with_restarts
