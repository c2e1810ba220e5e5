import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def dataset(datasets: Path) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def given(dataset: str) -> dict[int, dict]:
    """Return the dataset's documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{dataset}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    """Return the directory containing the tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])
