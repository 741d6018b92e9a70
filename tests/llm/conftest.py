from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_inputs(sample_inputs):
    """Return a directory of input tables large enough for model training."""
    return str(Path(sample_inputs).with_name("sf0.1"))
