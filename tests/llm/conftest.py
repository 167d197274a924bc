import os
import random

import pytest


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Directory of the smallest sample corpus."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
