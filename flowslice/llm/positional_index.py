"""A distributed positional inverted index with phrase and proximity search, in Spark SQL.

The index is partitioned by document: each task writes the postings for its own documents, grouped
by term. Building it therefore needs no shuffle, and even the most frequent term is distributed as
evenly as the documents.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
    when,
)

from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.operators.lookup import broadcast_if_small, fits_broadcast, salted_lookup
from flowslice.session import materialize_as_table

# A word is a sequence of ASCII letters, digits and any non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Sentinel appended to every document. Its posting holds the document's key and word count.
END_TOKEN = ""


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def term(word: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is used only as a fallback."""
    is_ascii = length(word) == octet_length(word)
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return (
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Stored ``postings`` with ``term``, ``document`` and zero-based word ``position``.

    ``document`` is a surrogate key assigned to each row, so input keys may be null or duplicated.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        keys: Sequence[str] = ("doc_id",),
        vocabulary: DataFrame | None = None,
    ) -> PositionalIndex:
        """Index each full ``text`` into a new directory at ``path``. Null text is treated as empty.

        If all queries are known in advance, pass their terms as ``vocabulary`` to store only those
        terms, at their original positions. If the vocabulary is too large to broadcast, the full
        index is built instead, which is cheaper than shuffling every word to filter it.
        """
        key = struct(*keys).alias("key")
        with_ids = repartition_small_input(documents).select(
            monotonically_increasing_id().alias("document"),
            key,
            sanitize_text().alias("text"),
        )
        tokens = array_append(words(col("text")), END_TOKEN)
        exploded_tokens = posexplode(tokens).alias("position", "word")
        postings = with_ids.select("document", "key", exploded_tokens).select(
            term(col("word")).alias("term"),
            "document",
            "position",
            when(col("word") == END_TOKEN, col("key")).alias("key"),
        )
        if vocabulary is not None:
            sentinel = documents.sparkSession.range(1).select(lit(END_TOKEN))
            index_terms = materialize_as_table(
                vocabulary.select("term").union(sentinel).distinct()
            )
            if fits_broadcast(index_terms):
                postings = postings.join(broadcast(index_terms), "term", "left_semi")
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``document`` id, ``key`` struct and ``n_words`` for each indexed row."""
        sentinels = self.postings.filter(col("term") == END_TOKEN)
        return sentinels.select(
            "document", "key", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, each with a unique ``phrase`` id and a ``terms`` array.

        A phrase matches at ``start`` if each term ``i`` is at ``start + i``, or up to ``slop``
        words later, and at least one term is at its exact position. Returns ``phrase``, its
        ``length``, ``document``, ``start`` and ``slack`` (the largest term displacement, 0 for an
        exact match). With nonzero slop, one word may match two identical terms.

        Candidate starts come from the posting list of each phrase's rarest term, intersected with
        that of the second rarest. The long posting lists of common terms are joined only for the
        remaining documents.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = materialize_as_table(self._rarest_first(phrases))
        postings = self.postings.drop("key")
        candidates = materialize_as_table(_find_candidate_starts(postings, terms, slop))
        documents = broadcast_if_small(candidates.select("document").distinct())
        match_keys = ["phrase", "length", "document", "start"]
        return (
            _intersect_postings(
                candidates,
                terms,
                postings.join(documents, "document", "left_semi"),
                slop,
            )
            .groupBy(*match_keys, "offset")
            .agg(F.min("delay").alias("delay"))
            .groupBy(*match_keys)
            .agg(
                count("*").alias("found"),
                F.min("delay").alias("lead"),
                F.max("delay").alias("slack"),
            )
            .filter("found = length AND lead = 0")
            .select(*match_keys, "slack")
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase term with its ``offset`` and its rank (``turn``) by corpus ``count``.

        ``least_count``, the count of the rarest term, bounds how often the phrase can occur.
        """
        exploded_terms = posexplode("terms").alias("offset", "term")
        query_terms = phrases.select(
            "phrase", size("terms").alias("length"), exploded_terms
        )
        frequencies = materialize_as_table(self.postings.groupBy("term").count())
        window = Window.partitionBy("phrase").orderBy("count", "offset")
        with_counts = query_terms.join(frequencies, "term", "left").fillna(0, "count")
        return with_counts.withColumns(
            {
                "turn": row_number().over(window),
                "least_count": F.min("count").over(window),
            }
        )


def _find_candidate_starts(
    postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Return each ``phrase``, ``document`` and ``start`` where the two rarest terms match."""
    salt_key = struct("document", "position")
    rarest = terms.filter("turn = 1").select("term", "count", "phrase", "offset")
    start = col("position") - col("offset") - col("delay")
    candidates = (
        salted_lookup(postings, rarest, "term", "count", salt_key)
        .withColumn("delay", _explode_slop_offsets(slop))
        .select("phrase", "document", start.alias("start"))
    )
    second_rarest = terms.filter("turn = least(2, length)")
    lookup_terms = second_rarest.select("term", "count").distinct()
    term_postings = salted_lookup(
        postings, lookup_terms, "term", "count", salt_key, "left_semi"
    )
    return (
        _intersect_postings(candidates, second_rarest, term_postings, slop)
        .select(*candidates.columns)
        .distinct()
    )


def _intersect_postings(
    starts: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join each start's ``terms`` to ``postings`` at their expected positions, within ``slop``.

    The join key includes document and position to avoid skew from frequent terms or long
    documents.
    """
    offsets = terms.select("phrase", "length", "least_count", "offset", "term")
    expected = (
        salted_lookup(
            starts, offsets, "phrase", "least_count", struct("document", "start")
        )
        .withColumn("delay", _explode_slop_offsets(slop))
        .withColumn("position", col("start") + col("offset") + col("delay"))
    )
    return expected.join(postings.hint("merge"), ["document", "position", "term"])


def _explode_slop_offsets(slop: int) -> Column:
    return explode(sequence(lit(0), lit(slop)))
