"""Byte-pair encoding (BPE) using forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token can never be merged. Words are split at
these boundaries, the fragments are encoded independently in one vectorized batch, and the
resulting tokens are concatenated.

Encoding and decoding are row-wise and need no shuffle. Null texts and null ID lists are treated as
empty, duplicate rows are preserved, and output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from flowslice.llm.merging import REMOVED_TOKEN, Merges
from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.llm.tasks import (
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    make_text_udf,
)
from flowslice.session import distribute_package

DEFAULT_FILE = "word_bpe_49k.json"

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
SLICE_BYTES = 4 << 20

# Normalization and pre-tokenization steps that a tokenizer config must specify.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_OR_SPACE = f" |{WORD_PATTERN}"

# Latin letters and general punctuation are stable across Unicode versions and are non-combining.
NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}\x{2010}-\x{2027}]"

PreTokenizer = Callable[[str], list[str]]


class Tokenizer:
    """A lowercasing, byte-level BPE with end-of-word suffixes, built from a ``tokenizers`` file."""

    def __init__(self, description: dict):
        _validate_tokenizer_config(description)
        model = description["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = _byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(np.array(merge_rules, np.int64).reshape(-1, 3))
        self._joinable = _mergeable_byte_pairs(
            [token.removesuffix(suffix) for token in vocab], alphabet
        )
        self._special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a tokenizer from ``path``, defaulting to `DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special tokens are recognized but never added."""
        chunks = pc.ascii_split_whitespace(texts)
        distinct = pc.dictionary_encode(chunks.flatten())
        is_latin = pc.invert(
            pc.match_substring_regex(distinct.dictionary, NON_LATIN_PATTERN)
        )
        non_latin = self._encode_chunks(
            distinct.dictionary.filter(pc.invert(is_latin)), _pre_tokenize_unicode
        )
        latin = self._encode_chunks(
            distinct.dictionary.filter(is_latin), _pre_tokenize_latin
        )
        positions = pc.subtract(pc.rank(is_latin, tiebreaker="first"), 1)
        encoded = pa.concat_arrays([non_latin, latin]).take(
            positions.take(distinct.indices)
        )
        return _concat_lists(encoded, chunks.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Map each list of IDs to its vocabulary tokens and join them with spaces.

        This is the standard behavior for a config with no decoder. Unknown and null IDs are skipped.
        """
        flat_ids = pc.fill_null(ids.flatten(), REMOVED_TOKEN).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = sizes_to_offsets(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        )
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        return pc.binary_join(
            to_list_array(offsets, self._tokens.take(flat_ids[in_vocab])), " "
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that cannot share a token with the next byte."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[:-1] = ~self._joinable[data[:-1], data[1:]]
        return is_boundary

    def _encode_chunks(
        self, chunks: pa.Array, pre_tokenize: PreTokenizer
    ) -> pa.ListArray:
        """Encode whitespace-delimited chunks. Normalization and words never span a space."""
        padded = pa.concat_arrays([chunks.cast(pa.string()), pa.array([""])])
        joined = pc.binary_join(to_list_array([0, len(padded)], padded), " ")[0].as_py()
        words, specials = self._split_words(joined, pre_tokenize)
        words = pa.array(words, pa.string())
        distinct = pc.dictionary_encode(words)
        special_ids = pa.array(
            [[token_id] for token_id in specials.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [self._encode_words(distinct.dictionary), special_ids]
        )
        indices = distinct.indices.to_numpy().copy()
        indices[list(specials)] = len(distinct.dictionary) + np.arange(len(specials))
        is_space = pc.equal(words, " ").to_numpy(zero_copy_only=False)
        chunk_ends = np.cumsum(~is_space)[is_space]
        return _concat_lists(
            encodings.take(indices[~is_space]), np.append(0, chunk_ends)
        )

    def _split_words(
        self, text: str, pre_tokenize: PreTokenizer
    ) -> tuple[list[str], dict[int, int]]:
        """Return the normalized words and spaces, plus special token IDs keyed by position."""
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        patterns = [regex.escape(token) for token in longest_first if token in text]
        words: list[str] = []
        specials = {}
        for part in (
            regex.split(f"({'|'.join(patterns)})", text) if patterns else [text]
        ):
            if part in self._special_ids:
                specials[len(words)] = self._special_ids[part]
                words.append(part)
            else:
                words += pre_tokenize(part)
        return words, specials

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        symbols = self._inner_ids[data]
        is_boundary = self.forced_cuts(data)
        word_ends = offsets[1:] - 1
        symbols[word_ends], is_boundary[word_ends] = (
            self._final_ids[data[word_ends]],
            True,
        )
        tokens = self._merges.apply(symbols, is_boundary)
        keep_mask = tokens != REMOVED_TOKEN
        return to_list_array(
            sizes_to_offsets(keep_mask)[offsets], tokens[keep_mask].astype(np.int32)
        )


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column by encoding the full ``text``."""
    encode_udf = make_text_udf(tokenizer.encode, "array<int>", SLICE_BYTES)
    return repartition_small_input(documents).withColumn(
        "token_ids", encode_udf(sanitize_text())
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column by applying `Tokenizer.decode` to ``token_ids``."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    distribute_package(encoded.sparkSession)
    return encoded.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass; return ``doc_id``, ``token_ids``, ``decoded``, ``ids_sha256``.

    The checksum is computed over the IDs as little-endian unsigned 32-bit integers.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                ids = tokenizer.encode(batch["text"][row_slice])
                packed = ids.values.to_numpy().astype("<u4")
                bounds = pairwise(ids.offsets.to_pylist())
                checksums = (
                    hashlib.sha256(packed[start:end]).hexdigest()
                    for start, end in bounds
                )
                results = [ids, tokenizer.decode(ids), pa.array(checksums, pa.string())]
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *results], schema.names
                )

    distribute_package(documents.sparkSession)
    result_fields = StructType.fromDDL(
        "token_ids array<int>, decoded string, ids_sha256 string"
    )
    schema = StructType([documents.schema["doc_id"], *result_fields])
    texts = repartition_small_input(documents).select(
        "doc_id", sanitize_text().alias("text")
    )
    return texts.mapInArrow(encode_and_decode, schema)


def _pre_tokenize_latin(text: str) -> list[str]:
    return regex.findall(WORD_OR_SPACE, text.lower())


def _pre_tokenize_unicode(text: str) -> list[str]:
    """Pre-tokenize with ``tokenizers``. Slower, but matches that library's Unicode tables."""
    normalized = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str(text)
    splitter = pre_tokenizers.Split(Regex(WORD_OR_SPACE), "removed", invert=True)
    return [word for word, _ in splitter.pre_tokenize_str(normalized)]


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return to_list_array(lists.offsets.to_numpy()[bounds], lists.values)


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else the next unused one from U+0100."""
    fallbacks = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in chars
    ]


def _mergeable_byte_pairs(tokens: list[str], alphabet: list[str]) -> np.ndarray:
    """Return a 256x256 boolean lookup table of the byte pairs that occur within any token."""
    adjacent_pairs = {pair for token in tokens for pair in pairwise(token)}
    return np.array(
        [[(left, right) in adjacent_pairs for right in alphabet] for left in alphabet]
    )


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    steps = (description.get("pre_tokenizer") or {}).get("pretokenizers", [])
    added_tokens = description["added_tokens"]
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and (description.get("normalizer") or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not any(map(steps[1].get, ["add_prefix_space", "use_regex"]))
        and not any(
            token["normalized"] or token["single_word"] for token in added_tokens
        )
        and all(len(token["content"].split()) == 1 for token in added_tokens)
        and description.get("decoder") is None
    )
    if not is_supported:
        raise ValueError(
            "expected a lower-casing, byte-level BPE with word ends and no decoder"
        )
