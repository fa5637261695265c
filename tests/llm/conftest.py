import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    """Return the path to a sample corpus of 1,000 documents with labels, benchmark and pages."""
    return str(data_dir / "sf0.01")
