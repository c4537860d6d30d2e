import os
from pathlib import Path

import pytest

from microtome.llm.pii.examples import generate_synthetic_examples
from microtome.llm.pii.model import fit_detector
from microtome.llm.tables import read_corpus


@pytest.fixture(scope="session")
def sample_corpus(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def detector(spark, sample_corpus):
    return fit_detector(generate_synthetic_examples(read_corpus(spark, sample_corpus)))
