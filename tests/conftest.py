import pytest
from daymill.session import local_mode_settings, start_session
from daymill.workspace import scratch_database
from tests.awkward import make_edge_case_datasets
from tests.support import data_dir, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session in a time zone with DST, to verify that results do not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **local_mode_settings(cores=8),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return start_session("daymill tests", settings)


@pytest.fixture
def database(spark):
    return scratch_database(spark, "test")


@pytest.fixture
def table(database):
    return f"{database}.subject"


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def datasets(request, tmp_path_factory):
    """Return a directory containing the sample, synthetic edge-case or empty version of every dataset."""
    if request.param.startswith("sf"):
        return data_dir(request.param)
    rows_by_dataset = make_edge_case_datasets() if request.param == "awkward" else {}
    return write_datasets(tmp_path_factory.mktemp(request.param), rows_by_dataset)
