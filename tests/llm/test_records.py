"""Tests for word cache parity with the tokenizer and for binary record round trips."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.comparison import collect_sorted_rows, run_duckdb_query
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, tricky_text
from tonearm.llm import plans
from tonearm.llm.corpus import BYTE_BPE, get_tokenizer_path
from tonearm.llm.encoder import Encoder
from tonearm.llm.ragged import flatten_strings
from tonearm.llm.records import CorruptRecordError, RecordSet, frame, decode_records
from tonearm.llm.word_cache import WordCache


class FailingOnce(Encoder):
    """Encoder that fails the first attempt of every task, after its output file is opened."""

    def ids(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")
        return super().ids(texts)


def assert_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    with_offsets = zip(encodings, accumulate(map(len, texts), initial=0), strict=False)
    spans = [
        (base + start, base + end)
        for enc, base in with_offsets
        for start, end in enc.offsets
    ]
    assert encoder.ids(pa.array(texts)).to_pylist() == [enc.ids for enc in encodings]
    assert list(zip(*encoder.spans(pa.array(texts)), strict=True)) == spans


@pytest.fixture(scope="module")
def own_encoder() -> Encoder:
    return Encoder(get_tokenizer_path(BYTE_BPE))


@settings(max_examples=400)
@given(st.lists(tricky_text | st.text(max_size=12), min_size=1, max_size=6))
def test_per_word_encoding_matches_tokenizer(own_encoder, tokenizer, texts):
    assert_matches_tokenizer(own_encoder, tokenizer, texts)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_encoder_matches_both_tokenizers_on_edge_cases(name):
    path = get_tokenizer_path(name)
    latin = " ".join(f"a{chr(code)}e" for code in range(0x180))
    assert_matches_tokenizer(
        Encoder(path), Tokenizer.from_file(path), [*EDGE_CASE_TEXTS[1:], latin]
    )


def test_cache_respects_capacity_and_retains_frequent_words():
    misses = []
    cache = WordCache(
        lambda word: misses.append(word) or list(word.encode()), capacity=2000
    )
    for i in range(200):
        text = f" the w{i} {'x' * 3000 * (i == 50)}"
        data, bounds = flatten_strings(pa.array([text]))
        assert cache.encode(data, bounds, data == ord(" ")).to_pylist() == [
            list(text.encode())
        ]
        assert cache.nbytes <= 2000
    assert misses.count(" the") == 1


def test_record_binary_layout():
    def masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<?qBHH", True, -7, 2, 1, 65_535)
    assert frame(-7, np.array([1, 65_535])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)
    ((doc_id, ids),) = decode_records(frame(None, np.array([65_536])))
    assert (doc_id, ids.tolist()) == (None, [65_536])


def test_detects_corruption_and_truncation_at_every_offset():
    record = frame(1, np.arange(5))
    for offset in range(len(record)):
        # Flip one bit to corrupt the record.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[: offset or 1]):
            with pytest.raises(CorruptRecordError):
                list(decode_records(corrupted))


def test_edge_case_rows_round_trip_ordered_and_shuffled(
    spark, tmp_path, encoder, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), *map(prose, range(30))]
    rows = [(None, "no id"), (-5, "a"), (-5, "b"), (-5, "b"), *enumerate(texts)]
    ids = [tokenizer.encode(text or "").ids + [2] for _, text in rows]
    with_offsets = zip(rows, ids, accumulate(map(len, ids), initial=0), strict=False)
    expected = [
        (row[0], offset, len(tokens), tokens) for row, tokens, offset in with_offsets
    ]
    records = RecordSet(spark, str(tmp_path / "a folder"))

    records.write(documents(spark, rows[::-1]), encoder, end_id=2, files=4)

    files = sorted((tmp_path / "a folder" / "records").iterdir())
    assert [
        tokens.tolist()
        for file in files
        for _, tokens in decode_records(file.read_bytes())
    ] == ids
    assert len(files) == 4 and list(map(tuple, records.read().collect())) == expected
    shuffled, same_seed, other_seed = (
        list(map(tuple, records.read(seed=n).collect())) for n in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed
        and sorted(shuffled, key=lambda row: row[1]) == expected != shuffled
    )
    assert collect_sorted_rows(records.read(records.index().filter("doc_id = 20"))) == [
        expected[24]
    ]
    with pytest.raises(FileExistsError):
        records.write(documents(spark, rows), encoder, end_id=2)


def test_read_ignores_files_from_failed_task_attempts(spark, tmp_path, tokenizer):
    records = RecordSet(spark, str(tmp_path))
    rows = [(n, prose(n)) for n in range(20)]
    records.write(
        documents(spark, rows), FailingOnce(get_tokenizer_path(BYTE_BPE)), 2, files=2
    )
    assert len(list((tmp_path / "records").iterdir())) == 4
    expected = [(doc_id, tokenizer.encode(text).ids + [2]) for doc_id, text in rows]
    assert collect_sorted_rows(records.read().select("doc_id", "ids")) == expected


def test_empty_input_produces_no_records(spark, tmp_path, encoder):
    records = RecordSet(spark, str(tmp_path))
    records.write(documents(spark, []), encoder, end_id=2)
    assert records.read().collect() == []


def test_token_records_plan_matches_reference(spark, small_feeds, tokenizer):
    expected, start = [], 0
    for doc_id, text in run_duckdb_query(
        small_feeds, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = tokenizer.encode(text).ids + [2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_sorted_rows(plans.token_records(spark, small_feeds)) == expected
