"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from flowslice.llm import bpe, queries
from tests.llm.support import generate_words, read_rows, table
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aAsStT'.!1٣²Ⅷ éÉßẞİıΣςǅ한中😀\t\n\r\x0b\x00\x1c\x1f\x7f\x85\xa0\xad",
    *"̸́가᠎ ​‍ Å﻿�",
    *(
        "'ll",
        "'RE",
        "the",
        "tion",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module")
def ours():
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def theirs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    return tokenizers.Tokenizer.from_file(path)


def reference_round_trip(tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_edge_case_texts_match_reference(ours, theirs, texts):
    ids = ours.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), ours.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(theirs, text) for text in texts]


def test_first_two_unicode_planes_match_reference(ours, theirs):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [f"a{chr(code_point)}!" for code_point in code_points]
    expected = [
        encoding.ids
        for encoding in theirs.encode_batch(texts, add_special_tokens=False)
    ]
    actual = ours.encode(pa.array(texts)).to_pylist()
    assert [
        hex(code_point)
        for code_point, a, b in zip(code_points, actual, expected)
        if a != b
    ] == []


@pytest.mark.parametrize(
    "text",
    ["a" * 5001, "ha" * 900, "".join(generate_words(1, 900)), "!" * 777, "😀" * 99],
    ids=lambda text: text[:4],
)
def test_long_words_match_reference(ours, theirs, text):
    assert ours.encode(pa.array([text])).to_pylist() == [
        reference_round_trip(theirs, text)[0]
    ]


def test_forced_cuts_fall_on_token_boundaries(ours, theirs):
    word = "straßenñjqxçèêdurchschnittßöü"
    split_offsets = (
        np.flatnonzero(ours.forced_cuts(np.frombuffer(word.encode(), np.uint8))) + 1
    )
    tokens = [token.removesuffix("</w>") for token in theirs.encode(word).tokens]
    assert len(split_offsets) > 3 and set(split_offsets) <= set(
        np.cumsum(list(map(len, tokens)))
    )


def test_sample_document_digests_match_reference(spark, small_data, theirs):
    expected = []
    for row in read_rows(small_data, "documents"):
        ids, decoded = reference_round_trip(theirs, row["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
    assert_same_rows(queries.token_digests(spark, small_data), expected)


def test_edge_case_rows_match_reference(spark, ours, theirs):
    texts = [None, "", " \n", "Twice", "Twice", " ".join(generate_words(1, 100_000))]
    documents = table(spark, [(None, text) for text in texts])
    for result in (
        bpe.decode(bpe.encode(documents, ours), ours),
        bpe.round_trip(documents, ours),
    ):
        actual = collect_rows(result, "token_ids", "decoded")
        assert sorted(actual) == sorted(
            reference_round_trip(theirs, text) for text in texts
        )


def test_unknown_ids_are_skipped(ours):
    ids = pa.array([[320, None, -1, 10**6, 320], None, []], pa.list_(pa.int32()))
    assert ours.decode(ids).to_pylist() == ["a</w> a</w>", "", ""]


def test_unsupported_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Tokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
