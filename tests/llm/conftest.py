import os

import pytest

DOCS = "doc_id long, text string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def documents(request, spark, data_dir):
    """Whole stored document tables, one of them with NULLs and repeated rows."""
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return spark.read.parquet(str(folder / "documents.parquet"))
