"""Check token counts, encoding and decoding against the tokenizer libraries on unsplit texts."""

import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from packflow.llm import bpe
from packflow.llm.batches import StringMemoizer, slice_by_bytes
from packflow.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    document_token_counts,
    encoding_round_trip,
)
from packflow.llm.segments import split_segments, tokenizer_path
from packflow.llm.token_counts import count_tokens, cut_stretches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(str(tokenizer_path(name)))
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
SENTENCEPIECE_MODEL = tokenizer_path("piece_bpe_32k.model")
SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(str(SENTENCEPIECE_MODEL))
TEXTS = [*EDGE_CASE_TEXTS, random_text(1, 100_000)]
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　 aZé1.,!?@['",
    "'s",
    "́",
    "中",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*"文。、〇の▁я"]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=3
    )
)
def test_segmentation_preserves_token_ids(texts):
    segments, offsets = split_segments(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_segments = segments[start:end].to_pylist()
        assert "".join(text_segments) == text
        for tokenizer in REFERENCE_TOKENIZERS.values():
            assert [
                n
                for segment in text_segments
                for n in reference_token_ids(tokenizer, segment)
            ] == reference_token_ids(tokenizer, text)


def test_text_without_spaces_splits_at_punctuation():
    segments, _ = split_segments(pa.array(["文字。文字、の。", "。"]))
    assert segments.to_pylist() == ["文字", "。文字", "、の。", "。"]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *["a b", "1 я", " "] * 6]), max_size=16
    ).map("".join)
)
def test_chunking_preserves_sentencepiece_token_ids(text):
    chunks = list(cut_stretches(text, letters=1))
    assert " ".join(chunks) == text
    assert [
        n for ids in SENTENCEPIECE_PROCESSOR.encode(chunks) for n in ids
    ] == SENTENCEPIECE_PROCESSOR.encode(text)


def test_long_text_chunks_stay_near_target_length():
    assert max(map(len, cut_stretches(TEXTS[-1], letters=100))) < 110


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 99] * 10 + ["x" * 9] * 100 + [None])
    assert [batch.stop - batch.start for batch in slice_by_bytes(texts, 700)] == [
        7,
        37,
        67,
    ]
    assert list(slice_by_bytes(texts[:0])) == []


def test_memoizer_caches_results_and_recomputes_after_eviction():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return [len(value) for value in strings.to_pylist()]

    memoizer = StringMemoizer(compute_lengths, pa.int64(), limit=3)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["dddddd", "a"], ["ccc", "a"]):
        assert memoizer(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", "dddddd", "ccc"]


def test_token_counts_for_edge_case_and_long_texts(documents, tokenizer_file):
    counts = collect_by_id(count_tokens(documents(TEXTS), tokenizer_file))
    tokenizer = REFERENCE_TOKENIZERS[Path(tokenizer_file).name]
    for doc_id, text in enumerate(TEXTS):
        assert counts[doc_id].n_tokens == len(reference_token_ids(tokenizer, text))
        assert counts[doc_id].n_bytes == len((text or "").encode())


def test_sentencepiece_counts_for_edge_case_and_long_texts(documents):
    counts = collect_by_id(count_tokens(documents(TEXTS), SENTENCEPIECE_MODEL))
    for doc_id, text in enumerate(TEXTS):
        assert counts[doc_id].n_tokens == len(
            SENTENCEPIECE_PROCESSOR.encode(text or "")
        )


def test_split_sensitive_tokenizer_receives_unsplit_texts(documents, tmp_path):
    config = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    tokenizer = Tokenizer.from_file(str(path))
    counts = count_tokens(documents(EDGE_CASE_TEXTS), path)
    assert all(
        row.n_tokens == len(reference_token_ids(tokenizer, row.text))
        for row in counts.collect()
    )


def test_encodes_and_decodes_edge_case_and_long_texts(documents, tokenizer_file):
    rows = collect_by_id(
        bpe.decode(bpe.encode(documents(TEXTS), tokenizer_file), tokenizer_file)
    )
    tokenizer = REFERENCE_TOKENIZERS[Path(tokenizer_file).name]
    for doc_id, text in enumerate(TEXTS):
        ids = reference_token_ids(tokenizer, text)
        assert (rows[doc_id].ids, rows[doc_id].n_tokens) == (
            serialize_ids(ids),
            len(ids),
        )
        assert rows[doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        if tokenizer.decoder:
            assert rows[doc_id].decoded == (text or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer_file):
    id_lists = [[], [160, 64], [64, 4_000_000_000, 65], [60_000]]
    encoded = spark.createDataFrame(
        [(serialize_ids(ids),) for ids in id_lists] + [(None,)], "ids binary"
    )
    tokenizer = REFERENCE_TOKENIZERS[Path(tokenizer_file).name]
    decoded = [row.decoded for row in bpe.decode(encoded, tokenizer_file).collect()]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]


def test_merges_apply_by_rank_then_position_and_skip_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([], merges) == []


def test_rejects_unsupported_tokenizer_config(documents, tmp_path):
    config = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text())
    config["model"] |= {"byte_fallback": True, "vocab": {}, "merges": []}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents([]), tmp_path / "other.json")


@pytest.mark.parametrize("operator", [count_tokens, bpe.encode])
def test_preserves_order_and_columns_of_edge_case_rows(documents, operator):
    path = tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(
        documents([(1, "a b"), (1, "a b"), (None, "a")]), "N_Tokens", "_0", "col"
    )
    rows = operator(docs, path).collect()
    assert [(row.doc_id, row.n_tokens) for row in rows] == [(1, 2), (1, 2), (None, 1)]
    assert {row[name] for row in rows for name in ("_0", "col", "odd.`name")} == {
        "mine"
    }
    assert operator(documents([]), path).collect() == []


def test_token_count_query_matches_reference(spark, small_dir):
    counts = collect_by_id(document_token_counts(spark, small_dir))
    for doc in read_table_rows(small_dir):
        n_tokens = len(
            reference_token_ids(REFERENCE_TOKENIZERS[BYTE_TOKENIZER], doc["text"])
        )
        assert counts[doc["doc_id"]][1:] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 1024,
        )


def test_round_trip_query_matches_reference(spark, small_dir):
    digests = collect_by_id(encoding_round_trip(spark, small_dir))
    tokenizer = REFERENCE_TOKENIZERS[WORD_TOKENIZER]
    for doc in read_table_rows(small_dir):
        ids = reference_token_ids(tokenizer, doc["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected = (
            len(ids),
            sha256(serialize_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )
        assert digests[doc["doc_id"]][1:] == expected


def test_round_trip_handles_edge_case_rows(documents):
    docs = with_conflicting_columns(
        documents([(1, None), (1, None), (None, "")]), "ids", "decoded", "other"
    )
    path = tokenizer_path(WORD_TOKENIZER)
    result = bpe.round_trip(docs, path).select("n_tokens", "ids", "decoded", "other")
    assert result.collect() == [(0, b"", "", "mine")] * 3
    assert bpe.round_trip(docs.limit(0), path).collect() == []
