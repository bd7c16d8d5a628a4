import os

import pytest
from tokenizers import Tokenizer

from orderstar.llm.queries import VOCABULARY_FILE
from orderstar.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark, VOCABULARY_FILE)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a full text's token IDs directly from `tokenizers`."""
    tokenizer_cache = {}

    def encode(text: str | None, file_name: str = VOCABULARY_FILE) -> list[int]:
        if file_name not in tokenizer_cache:
            path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
            tokenizer_cache[file_name] = Tokenizer.from_file(path)
        return (
            tokenizer_cache[file_name].encode(text or "", add_special_tokens=False).ids
        )

    return encode
