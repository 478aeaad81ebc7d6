import os

import pytest
from pyspark.sql import SparkSession

from skyledger.sources.files import HadoopFiles
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a half-hour UTC offset to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Tests run many short queries, so the optimizing JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_inputs(
        tmp_path_factory.mktemp("odd"), **samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def short_slices():
    with samples.simulate_large_tables():
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a table's next ``times`` writes fail after writing data but before committing."""
    original_write_text = HadoopFiles.write_text

    def inject_failure(table: str, times: int = 1) -> list[str]:
        failed_paths = []

        def write_or_fail(files, path, text=""):
            if (
                f"/{table}/_versions/commit=" in path
                and "_COMMITTED" in path
                and len(failed_paths) < times
            ):
                failed_paths.append(path)
                raise samples.Stopped(path)
            original_write_text(files, path, text)

        monkeypatch.setattr(HadoopFiles, "write_text", write_or_fail)
        return failed_paths

    return inject_failure
