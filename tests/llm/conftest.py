import pytest

from tests.llm.corpus import write_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    """Small edge-case corpus with nulls, duplicate rows and ids, very long texts and conflicting column names."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("awkward_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(
    scope="session", params=["sample_dir", "awkward_corpus", "empty_corpus"]
)
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
