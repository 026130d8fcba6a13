import pytest

from pipekit.sources.storage import generate_unique_name
from pipekit.sources.tables import create_literal_df
from pipekit.streaming.run import StreamRun, Until
from tests.support import FolderTopic, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def path(tmp_path):
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def stored(spark, path):
    """Return a function that reads a Parquet folder from the test's temporary directory."""
    return lambda name: spark.read.parquet(path(name))


@pytest.fixture
def table():
    """The name of a table in a dataset that does not exist yet."""
    return f"{generate_unique_name('dataset')}.results"


@pytest.fixture
def feed(tmp_path):
    """Return a function that creates a file-backed topic for the test to publish to."""
    return lambda schema, name="topic": FolderTopic(tmp_path / name, schema)


@pytest.fixture
def run_job(spark, path):
    """Return a function that runs a streaming job, by default until caught up. All calls share one checkpoint."""

    def run_once(job, *args, until=Until.CAUGHT_UP, limits=None, **kwargs):
        with StreamRun(spark, path("checkpoint"), until, limits) as run:
            job(run, *args, **kwargs)
        return run

    return run_once
