"""Fixtures shared by all tests."""

import pytest

from tallyloom.session import temporary_settings
from tests.support import build_local_session, get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(spark, request):
    """Run with defaults, then simulate large data by disabling auto-broadcast and AQE coalescing."""
    large_scale_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(
        spark, large_scale_settings if request.param == "large" else {}
    ):
        yield
