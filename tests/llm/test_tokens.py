"""Test tokenization, the random-access token store, and token counting over flat binary files."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tillwatch.llm import addressable_codes, queries, tokenizing
from tillwatch.llm.addressable_codes import AddressableCodes
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.token_store import TokenStream, read_token_store, write_token_store
from tillwatch.llm.tokenizing import encode_texts, resolve_tokenizer_path

# Fragments that exercise normalization, lowercasing and splitting.
EDGE_CASE_FRAGMENTS = [
    *"aAΣİßé́ \t\n\x0b\x1c\x85\xa0　.,!'1中🚩\0",
    "'s",
    "Word",
    "<|endoftext|>",
]
hypothesis_settings = settings(deadline=None, database=None)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(tokenizer_name, texts):
    slices = encode_texts(
        resolve_tokenizer_path(tokenizer_name), pa.array(texts, pa.string())
    )
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in slices
        for start, stop in itertools.pairwise(offsets)
    ]


@hypothesis_settings
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    assert encode_to_lists(queries.TOKENIZER, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_decomposed_combining_mark_groups_with_following_punctuation(tokenizer):
    texts = ["İ.", "aİ!?", "\u0958.", "\ufb2a,", "é."]
    assert encode_to_lists(queries.TOKENIZER, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_word_cache_is_used_only_for_compatible_tokenizers(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 5)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 200)
    texts = [f"{generate_text(seed, 20)}.  End" for seed in range(9)]
    assert (
        type(tokenizing._get_encoder(resolve_tokenizer_path(queries.TOKENIZER)))
        is tokenizing.WordEncoder
    )
    assert encode_to_lists(queries.TOKENIZER, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    byte_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert encode_to_lists("byte_bpe_50k.json", texts) == [
        reference_token_ids(byte_tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("widths", [None, (16, 16), (2, 6, 10, 14)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 1537])
def test_addressable_codes_round_trip_values_and_ranges(count, widths):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        "u4"
    )
    data = addressable_codes.encode(values, widths)
    codes = AddressableCodes(lambda offset, size: data[offset : offset + size])
    assert list(codes) == values.tolist()
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(30, 2))).tolist(),
    ]:
        assert codes.between(start, stop).tolist() == values[start:stop].tolist()


def test_point_lookup_reads_few_bytes_and_small_values_encode_compactly():
    values = np.random.default_rng(0).zipf(1.5, 200_000).clip(max=50_000).astype("u4")
    data = addressable_codes.encode(values)
    read_sizes = []
    codes = AddressableCodes(
        lambda offset, size: read_sizes.append(size) or data[offset : offset + size]
    )
    read_sizes.clear()
    assert codes[int(np.flatnonzero(values == 50_000)[-1])] == 50_000
    assert sum(read_sizes) < 500 and len(data) < len(values)


def test_corpus_is_stored_in_doc_id_order(spark, medium_dir, tokenizer):
    expected, start = [], 0
    for row in sorted(queries.load_documents(spark, medium_dir).collect()):
        ids = np.array([*reference_token_ids(tokenizer, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_ids(spark, medium_dir).collect(), expected)


def test_edge_case_rows_form_single_random_access_stream(
    spark, odd, tokenizer, tmp_path
):
    path = f"{tmp_path}/a store"
    write_token_store(
        odd,
        path,
        resolve_tokenizer_path(queries.TOKENIZER),
        70_000,
        tokens_per_file=100,
    )
    # Simulate an orphan file left by a lost task.
    (tmp_path / "a store/tokens/000000-0000-lost.dac").write_bytes(b"TWD")
    rows = read_token_store(spark, path).orderBy("start").collect()
    expected = [
        (row[0], [*reference_token_ids(tokenizer, row[1]), 70_000])
        for row in edge_case_rows()
    ]
    assert_same_rows(((row.doc_id, row.ids) for row in rows), expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        2**63 - 1,
    ]

    all_tokens = [token for row in rows for token in row.ids]
    stream = TokenStream(path)
    assert len(stream) == len(all_tokens) == rows[-1].start + rows[-1].n_tokens
    offsets = [*range(0, 2000, 7), len(stream) - 1]
    assert [stream[offset] for offset in offsets] == [
        all_tokens[offset] for offset in offsets
    ]
    assert stream.between(3, 5000).tolist() == all_tokens[3:5000]
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), path, resolve_tokenizer_path(queries.TOKENIZER), 2
        )


def test_empty_input_writes_empty_store(empty, tmp_path):
    assert queries.store_and_verify(empty, f"{tmp_path}/store").collect() == []
    assert len(TokenStream(f"{tmp_path}/store")) == 0


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    # Adjacent 0x0100 and 0x0001 tokens contain the end-of-document ID's bytes at an unaligned offset.
    end_token_id = 0x0101
    filler = itertools.cycle([0x0100, 0x0001])
    files = {
        "a b%20.bin": ([3, 0, 0, 40, 6, 1], 0),
        "deep/cut.bin": ([6, 2], 20),
        "open": ([], 7),
    }
    expected = []
    for name, (doc_sizes, tail_size) in (files | {"empty.bin": ([], 0)}).items():
        tokens = []
        for doc_index, size in enumerate(doc_sizes):
            expected.append((name, doc_index, len(tokens), size + 1, True))
            tokens += [*itertools.islice(filler, size), end_token_id]
        expected += (
            [(name, len(doc_sizes), len(tokens), tail_size, False)] if tail_size else []
        )
        (tmp_path / name).parent.mkdir(exist_ok=True)
        np.array([*tokens, *itertools.islice(filler, tail_size)], dtype).tofile(
            tmp_path / name
        )
    rows = count_tokens(
        spark, str(tmp_path), end_token_id, dtype, block_tokens
    ).collect()
    assert_same_rows(
        ((r.file.partition(f"{tmp_path}/")[2], *r[1:]) for r in rows), expected
    )


def test_count_tokens_handles_empty_directory_and_rejects_truncated_token(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 2).collect() == []
    (tmp_path / "torn.bin").write_bytes(bytes(3))
    with pytest.raises(SparkRuntimeException, match="ends inside a token"):
        count_tokens(spark, str(tmp_path), 2)
