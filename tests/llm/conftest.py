"""Fixtures for directories containing a standard, edge-case or empty ``documents`` table."""

import pytest

from tests.llm.corpora import with_conflicting_columns


def _write_documents_folder(docs, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(docs).repartition(3).write.parquet(
        str(folder / "documents.parquet")
    )
    return str(folder)


@pytest.fixture(params=["medium_data", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
