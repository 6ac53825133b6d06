import pytest

from starcast.session import build_session, session_settings
from starcast.workspace import scratch_scope
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture
def spread_out(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs execute like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small input tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
