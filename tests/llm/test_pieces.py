"""Tests that token ids, byte spans and decoded text match SentencePiece across normalizers."""

import hashlib
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import collect_sorted_rows, run_duckdb_query
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, tricky_text
from tonearm.llm import plans
from tonearm.llm.corpus import PIECE_BPE, get_tokenizer_path
from tonearm.llm.pieces import PieceModel
from tonearm.session import summary_frame


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def character_map(filename: str) -> bytes:
    return field(
        3, field(2, (files("sentencepiece") / "package_data" / filename).read_bytes())
    )


# Serialized protobuf fields that override the model's settings when appended to its file.
SQUEEZED = field(3, field(4, 1))
NO_LEADING_SPACE = field(3, field(3, 0))
NORMALIZER_VARIANTS = {
    "as given": b"",
    "compatibility forms": character_map("nmt_nfkc.bin") + SQUEEZED,
    "case folding": character_map("nfkc_cf.bin") + NO_LEADING_SPACE,
    "own symbol": character_map("nmt_nfkc.bin")
    + field(1, field(1, "ﬁ▁".encode()) + field(3, 4)),
    "unigram with the space last": field(2, field(3, 1) + field(24, 1)) + SQUEEZED,
}


@pytest.fixture(scope="module", params=NORMALIZER_VARIANTS)
def models(request, tmp_path_factory) -> tuple[PieceModel, SentencePieceProcessor]:
    path = tmp_path_factory.mktemp("pieces") / "variant.model"
    path.write_bytes(
        Path(get_tokenizer_path(PIECE_BPE)).read_bytes()
        + NORMALIZER_VARIANTS[request.param]
    )
    return PieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE))


@settings(max_examples=150)
@given(st.lists(tricky_text | st.text(max_size=12), min_size=1, max_size=6))
@example([*EDGE_CASE_TEXTS[1:], "aﬁ▁ﬁ ﬁ▁", "  ´ ´´  ｶﾞｶ 각 각 "])
def test_ids_spans_and_decoded_text_match_sentencepiece(models, texts):
    model, library = models
    rows = model.encode_texts(
        pa.array(texts), add_end=False, round_trip=True
    ).to_pylist()
    for text, row in zip(texts, rows, strict=True):
        expected = library.encode_as_offset_mapping(text.encode())
        assert row["ids"] == expected["ids"] == library.encode(text)
        assert list(pairwise(row["offsets"])) == expected["offsets"]
        assert row["decoded"] == library.decode(row["ids"])


def test_edge_case_rows_round_trip(spark, library):
    model = PieceModel(get_tokenizer_path(PIECE_BPE))
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000), None]

    def encode_and_decode(rows):
        encoded_df = documents(spark, rows).select(
            "text", model.encode("text").alias("pieces")
        )
        return (
            encoded_df.select("text", "pieces.*")
            .withColumn("back", model.decode("ids"))
            .collect()
        )

    rows = encode_and_decode([(None, text) for text in texts])
    assert len(rows) == len(texts) and encode_and_decode([]) == []
    for text, ids, offsets, decoded_text in rows:
        assert ids == library.encode(
            text or "", add_eos=True
        ) and decoded_text == library.decode(ids)
        assert (
            len(offsets) == len(ids) + 1
            and offsets[-2:] == [len((text or "").encode())] * 2
        )


def test_decode_skips_null_ids(spark, library):
    hello_id, world_id = library.encode("Hello world")
    ids_df = summary_frame(
        spark, [(None,), ([],), ([hello_id, None, world_id],)], "ids array<long>"
    )
    decoded_df = ids_df.select(PieceModel(get_tokenizer_path(PIECE_BPE)).decode())
    assert collect_sorted_rows(decoded_df) == [("",), ("",), ("Hello world",)]


def test_round_trip_matches_sentencepiece_on_dataset(spark, small_feeds, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in run_duckdb_query(
        small_feeds, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = library.encode(text, add_eos=True)
        digests = hash_text(" ".join(map(str, ids))), hash_text(library.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert collect_sorted_rows(plans.piece_round_trip(spark, small_feeds)) == expected
