from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.llm.support")


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    """Return the directory of the 1,000-document sample corpus."""
    return data_root / "sf0.01"
