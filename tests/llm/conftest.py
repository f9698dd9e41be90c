import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyard.llm.tokens import BYTE_BPE, WORD_BPE


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizers() -> dict[str, Tokenizer]:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return {
        name: Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for name in (WORD_BPE, BYTE_BPE)
    }


@pytest.fixture(scope="session")
def token_ids(tokenizers):
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""

    def encode(text: str | None, name: str = WORD_BPE) -> list[int]:
        return tokenizers[name].encode(text or "", add_special_tokens=False).ids

    return encode
