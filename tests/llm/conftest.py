import pandas as pd
import pytest


@pytest.fixture
def documents(folder) -> pd.DataFrame:
    """Return the folder's documents indexed by `doc_id`, with quality labels where available."""
    docs = folder.table("documents").merge(folder.table("labels"), how="left")
    return docs.fillna({"text": ""}).set_index("doc_id").sort_index()


@pytest.fixture
def report(result) -> pd.DataFrame:
    """Return the result of the test's query indexed by `doc_id`."""
    return result.to_pandas().set_index("doc_id").sort_index()
