import pytest

from tests.support.feeds import JobHarness


@pytest.fixture
def feed(tmp_path):
    return JobHarness(tmp_path)
