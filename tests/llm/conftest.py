import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_export):
    return pq.read_table(Path(sample_export) / "documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(sample_export):
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(sample_export) / "labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
