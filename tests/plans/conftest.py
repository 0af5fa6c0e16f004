import pytest


@pytest.fixture(params=["sample", "awkward"])
def inputs(request):
    """Return the sample dataset, or its edge-case variant with hot keys split into small slices."""
    if request.param == "awkward":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(request.param)
