"""Queries that run each corpus operator on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    length,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from flowslice.llm import (
    bpe,
    decontamination,
    html_examples,
    html_text,
    language,
    neighbours,
    pii,
    pii_rules,
    secret_scan,
    toxicity,
    warc,
)
from flowslice.llm.near_duplicates import NearDuplicateDetector
from flowslice.llm.spans import span_summary
from flowslice.llm.tables import in_fold, read_corpus_table
from flowslice.session import materialize_as_table, new_scratch_path


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    read_error = raise_error(
        format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    checked_type = when(col("error").isNull(), col("record_type")).otherwise(read_error)
    payload_cols = ["payload_bytes", "payload_digest"]
    records = warc.read_records(spark, archive_dir).select(
        col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        checked_type.alias("record_type"),
        col("headers")["warc-refers-to"].alias("refers_to_id"),
        "record_id",
        *payload_cols,
    )
    return warc.resolve_revisits(
        materialize_as_table(records), ["page_id", *payload_cols]
    ).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    model = toxicity.fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    offsets = transform("spans", lambda span: concat_ws(":", span.start, span.end))
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(offsets, ",").alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    tree = html_text.fit(html_examples.generate_labelled_pages(spark))
    extracted = html_text.extract(read_corpus_table(spark, data_dir, "pages"), tree)
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.score_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, identifying each cluster by its smallest id."""
    return NearDuplicateDetector().classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, count=20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and summarise the PII spans in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    detected = pii.detect(documents, pii.fit(documents))
    return detected.select("doc_id", *span_summary(col("spans"), pii_rules.BASE_KINDS))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and count those classified as live or as examples."""
    scanned = secret_scan.scan(read_corpus_table(spark, data_dir, "documents"))
    verdicts = col("findings.verdict")
    return scanned.select(
        "doc_id",
        *span_summary(col("findings"), secret_scan.BASE_KINDS),
        size(F.filter(verdicts, lambda verdict: verdict == "live")).alias("n_live"),
        size(F.filter(verdicts, lambda verdict: verdict == "example")).alias(
            "n_example"
        ),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, bpe.Tokenizer.load()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    predictions = language.identify(
        documents, language.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
