"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are
interleaved, one bit per language in each slot, so AND-ing an n-gram's slots gives a bitmask of the
languages that contain it. The predicted language is the one with the most hits after correcting
for each filter's expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    shiftright,
)

from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.llm.tasks import slice_by_size, to_struct_array, make_text_udf
from flowslice.llm.words import LETTERS, to_lowercase_code_points, rolling_hashes
from flowslice.session import materialize_as_table, distribute_package

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 5)

# An n-gram's slot indices come from three non-overlapping bit fields of its hash.
NUM_PROBES = 3
MAX_SLOT_BITS = 21

# Caps the filters at 64 MiB, since they are sent to every task.
MAX_LANGUAGES = 256

LETTER = regex.compile(r"\p{L}")
BITS_OF_MASK = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Language ``i`` is stored in bit ``i % 8`` of every slot in row ``i // 8`` of ``planes``.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: list[str], planes: np.ndarray) -> LanguageFilters:
        set_bits = np.ravel(
            [np.bincount(plane, minlength=256) @ BITS_OF_MASK for plane in planes]
        )
        return cls(
            languages,
            planes,
            (set_bits[: len(languages)] / planes.shape[1]) ** NUM_PROBES,
        )

    def corrected_hits(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the n-gram matches per text and language, corrected for false positives.

        Given ``n`` n-grams with ``t`` true matches, a filter with false positive rate ``f``
        reports ``t + (n - t) f`` hits on average.
        """
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        slot_bits = self.planes.shape[1].bit_length() - 1
        for hashes, counts in hash_ngrams(texts):
            slots = [
                hashes >> probe * slot_bits & (1 << slot_bits) - 1
                for probe in range(NUM_PROBES)
            ]
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                histogram = np.bincount(bin_offsets + masks, minlength=256 * len(texts))
                hits[:, plane_idx] += histogram.reshape(-1, 256) @ BITS_OF_MASK
            totals[:, 0] += counts
        fp_rates = self.false_positive_rates
        excess_hits = (
            hits.reshape(len(texts), -1)[:, : len(fp_rates)] - totals * fp_rates
        )
        return np.maximum(excess_hits, 0) / np.maximum(1 - fp_rates, 1e-9)

    def predict(self, column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        hits = self.corrected_hits(texts)
        has_letter = np.array([LETTER.search(text) is not None for text in texts])
        predicted_idx = np.where(has_letter, hits.argmax(axis=1), len(self.languages))
        scores = has_letter * hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(predicted_idx), score=scores)


def fit(
    documents: DataFrame,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.25,
    slot_bits: int = MAX_SLOT_BITS,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of every ``text`` whose ``lang`` is not null.

    An n-gram is added to a language's filter if its relative frequency is at least
    ``min_frequency`` and at least ``min_ratio`` times its highest frequency in any language. Both
    thresholds are relative, so quotations and mislabelled rows do not saturate the filters as the
    corpus grows.
    """
    if not 3 <= slot_bits <= MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must be between 3 and {MAX_SLOT_BITS}")
    distribute_package(documents.sparkSession)
    labelled_docs = repartition_small_input(documents).filter(col("lang").isNotNull())
    ngram_counts = materialize_as_table(
        labelled_docs.select(
            sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
        )
        .mapInArrow(_count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    lang_counts = ngram_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = dict(lang_counts.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
    planes = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)
    if totals:
        lang_idx = array_position(lit(list(totals)), col("lang")).cast("int") - 1
        frequency = col("count") / get(
            lit([float(n) for n in totals.values()]), lang_idx
        )
        max_frequency = F.max("frequency").over(Window.partitionBy("gram"))
        selected_ngrams = (
            ngram_counts.select(
                "gram", lang_idx.alias("language"), frequency.alias("frequency")
            )
            .filter(col("frequency") >= min_frequency)
            .withColumn("highest", max_frequency)
            .filter(col("frequency") >= min_ratio * col("highest"))
        )
        _set_bits(planes, selected_ngrams, slot_bits)
    return LanguageFilters.of(list(totals), planes)


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's fraction of the corrected hits. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the filters contain no languages.
    Ties go to the language with the most training text. Duplicate rows are preserved, and other
    columns are ignored.
    """
    predict_udf = make_text_udf(
        filters.predict, "struct<lang_pred: string, score: double>"
    )
    predictions = repartition_small_input(documents).select(
        "doc_id", predict_udf(sanitize_text()).alias("result")
    )
    return predictions.select("doc_id", "result.*")


def hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-text n-gram counts for each of `NGRAM_ORDERS`.

    Hashing is case-insensitive and treats all non-letters as the same character. Only n-grams
    whose middle character is a letter are included.
    """
    code_points, offsets = to_lowercase_code_points(texts, LETTERS)
    code_points_u64 = code_points.astype(np.uint64)
    for order in NGRAM_ORDERS:
        hashes = rolling_hashes(code_points_u64, order).view(np.int64)
        is_valid = code_points[order // 2 :][: len(hashes)] != 0
        boundary_idx = np.ravel(offsets[1:, None] - np.arange(1, order))
        is_valid[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(hashes))]] = (
            False
        )
        starts = np.flatnonzero(is_valid)
        yield hashes[starts], np.diff(np.searchsorted(starts, offsets))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), 1 << 20):
                for hashes, _ in hash_ngrams(texts[row_slice].to_pylist()):
                    unique_hashes, counts = np.unique(hashes, return_counts=True)
                    langs = pa.repeat(lang, len(unique_hashes))
                    yield pa.record_batch(
                        {"lang": langs, "gram": unique_hashes, "count": counts}
                    )


def _set_bits(planes: np.ndarray, ngrams: DataFrame, slot_bits: int) -> None:
    """Set the Bloom filter bits for ``ngrams`` in ``planes``, in place.

    Bits are OR-ed together on the executors, so only non-zero 64-bit words are collected.
    """
    fields = [shiftright("gram", probe * slot_bits) for probe in range(NUM_PROBES)]
    slot = explode(array(*(field.bitwiseAND((1 << slot_bits) - 1) for field in fields)))
    bit_idx = expr(
        f"(shiftleft(language div 8, {slot_bits}) + slot) * 8 + language % 8"
    )
    words = (
        ngrams.select("language", slot.alias("slot"))
        .select(bit_idx.alias("bit"))
        .groupBy(expr("bit div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
