from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from storeatlas.llm.vocabulary import tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return tokenizer_path("word_bpe_49k.json")
