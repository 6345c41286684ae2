"""Sample corpus fixtures for end-to-end query tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_catalogs):
    return str(sample_catalogs / "sf0.01")


@pytest.fixture(scope="session")
def sample_table(sample_corpus):
    return lambda name: pq.read_table(f"{sample_corpus}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_table):
    return {row["doc_id"]: row["text"] for row in sample_table("documents")}
