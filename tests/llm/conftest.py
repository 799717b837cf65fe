"""Fixtures for the corpus operators: small tables with odd rows."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a schema string."""

    def build(rows, schema="doc_id bigint, text string"):
        return spark.createDataFrame(rows, schema)

    return build
