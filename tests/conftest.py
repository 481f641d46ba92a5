import pytest

from leadlens.runtime import BROADCAST_LIMIT_SETTING
from tests.awkward_tables import write_edge_case_tables, write_null_filled_tables
from tests.support import data_folder, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def bare_dir(tiny_dir, tmp_path_factory):
    return write_null_filled_tables(tiny_dir, tmp_path_factory.mktemp("bare"), rows=12)


@pytest.fixture
def setting(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def lookup_path(request, setting):
    """Run a test twice: with the default config, and with broadcasting disabled to force shuffle joins."""
    if request.param == "shuffled":
        setting(BROADCAST_LIMIT_SETTING, "-1")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param
