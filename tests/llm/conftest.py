"""Input fixtures shared by the operator tests. All texts are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def sample_dir(datasets) -> str:
    return datasets["sample"]


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample dataset's texts, keyed by document ID."""
    table = pq.read_table(Path(sample_dir) / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(params=["odd", "none"])
def awkward_rows(request) -> list[tuple[int | None, str | None]]:
    """Parametrize over edge-case ``(id, text)`` rows (nulls, duplicates, empty and very long texts) and empty input."""
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def awkward_docs(spark, awkward_rows) -> DataFrame:
    """Build the edge-case documents, with extra columns whose names collide with those the operators add."""
    return with_clashing_columns(documents(spark, awkward_rows))
