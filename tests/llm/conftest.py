"""Tokenizer fixtures and config overrides that force large-corpus code paths on small data."""

import pytest
from tokenizers import Tokenizer

from tonearm.llm.corpus import BYTE_BPE, get_tokenizer_path
from tonearm.llm.encoder import Encoder
from tonearm.llm.postings import PROBE_BYTES


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder(get_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))


@pytest.fixture
def without_broadcasts(configure) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, PROBE_BYTES.key: -1})


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request) -> None:
    if request.param == "salted":
        request.getfixturevalue("without_broadcasts")
