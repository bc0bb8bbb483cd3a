import pytest

from tests.conditions import large_data_paths


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test twice: with the default small-input plan and with size-based broadcasts disabled."""
    if request.param == "broadcast":
        yield
    else:
        with large_data_paths():
            yield
