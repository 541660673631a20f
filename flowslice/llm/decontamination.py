"""Detect benchmark contamination by matching n-grams against a positional index of the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from flowslice.llm.positional_index import PositionalIndex, term, words
from flowslice.llm.tables import sanitize_text
from flowslice.operators.lookup import broadcast_if_small, salted_lookup
from flowslice.session import materialize_as_table, new_scratch_path

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def score_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``keys``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document row.

    ``n_hit`` counts the words covered by an exact match of a benchmark n-gram (see `build_ngrams`).
    A document is contaminated if it has matches covering at least ``threshold_pct`` percent of its
    words. ``item_ids`` lists the matching benchmark items, sorted as strings.

    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing.
    Duplicate documents produce duplicate rows, while duplicate items count once. Items with a null
    ID contribute to ``n_hit`` but are omitted from ``item_ids``. Other columns are ignored.
    """
    ngrams = materialize_as_table(build_ngrams(benchmark, ngram_size))
    distinct = ngrams.select("terms").distinct()
    phrases = materialize_as_table(
        distinct.withColumn("phrase", monotonically_increasing_id())
    )
    vocabulary = phrases.select(explode("terms").alias("term"))
    index_dir = new_scratch_path(documents.sparkSession, "index")
    index = PositionalIndex.build(documents, index_dir, keys, vocabulary)
    matches = materialize_as_table(index.search(phrases))
    phrase_counts = phrases.join(matches.groupBy("phrase").count(), "phrase")
    phrase_items = materialize_as_table(
        ngrams.join(phrase_counts, "terms").select("phrase", "count", "item_id")
    )
    matched_items = (
        salted_lookup(
            matches, phrase_items, "phrase", "count", struct("document", "start")
        )
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = zeroifnull("n_hit")
    return (
        index.documents()
        .join(
            _count_matched_words(matches).join(matched_items, "document"),
            "document",
            "left",
        )
        .select(
            "key.*",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by `score_contamination`, preserving all columns.

    The join key is the ID and text hash, so null or duplicate IDs do not drop clean rows.
    """
    text_hash = xxhash64(documents["text"])
    keyed = documents.select("doc_id", "text", text_hash.alias("text_hash"))
    report = score_contamination(keyed, benchmark, ["doc_id", "text_hash"])
    flagged = report.filter("contaminated").select("doc_id", "text_hash")
    drop_keys = broadcast_if_small(materialize_as_table(flagged))
    same_id = documents["doc_id"].eqNullSafe(drop_keys["doc_id"])
    return documents.join(
        drop_keys, same_id & (text_hash == drop_keys["text_hash"]), "left_anti"
    )


def build_ngrams(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Return distinct n-grams (``terms``) per ``item_id``, keeping items below ``size`` whole."""
    items = benchmark.select(
        col("item_id").cast("string"),
        transform(words(sanitize_text()), term).alias("terms"),
    )
    start_index = explode(
        sequence(lit(1), greatest(F.size("terms") - size + 1, lit(1)))
    )
    return (
        items.filter(F.size("terms") > 0)
        .withColumn("first", start_index)
        .select("item_id", F.slice("terms", col("first"), size).alias("terms"))
        .distinct()
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by matches in each document, counting overlaps only once."""
    end = col("start") + col("length")
    window = Window.partitionBy("document").orderBy("start", "length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_word_count = greatest(end - greatest("start", prev_max_end), lit(0))
    counts = matches.select("document", new_word_count.alias("added"))
    return counts.groupBy("document").agg(F.sum("added").alias("n_hit"))
