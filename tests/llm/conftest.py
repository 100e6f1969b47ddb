from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm import invented


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return invented.with_conflicting_columns(
        invented.documents(spark, invented.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return invented.with_conflicting_columns(invented.documents(spark, []))
