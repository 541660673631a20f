"""Test the positional index against a brute-force scan, and contamination against reference SQL."""

import random

import pytest

from flowslice.llm import decontamination, queries, sql
from flowslice.llm.positional_index import PositionalIndex
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_matches_sql,
    generate_words,
    table,
    write_table,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_words(1, 20)
ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[3:])),
    (10, " ".join(QUESTION[3:])),
    (3, "Short Éitem"),
    (4, "solo"),
    (5, "la " * 15),
    (6, None),
    (7, " ?! "),
]
TEXTS = [
    "!\n".join(QUESTION).upper(),
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[:13] + generate_words(2, 247)),
    " ".join(QUESTION[:13] + generate_words(2, 248)),
    " ".join(QUESTION[:13] + ["x"] + QUESTION[7:]),
    " ".join(generate_words(3, 30_000) + QUESTION),
    "SHORT_ÉITEM, but not short éitem or solo  or solo😀",
    "la " * 40,
    "solo",
    "",
    None,
]


@pytest.mark.parametrize(
    ("texts", "items"),
    [(TEXTS * 2, ITEMS), (TEXTS[:2], []), ([], ITEMS)],
    ids=["odd", "no items", "no documents"],
)
def test_contamination_matches_sql(spark, tmp_path, no_python, texts, items):
    write_table(tmp_path, "documents", enumerate(texts), DOCUMENT_SCHEMA)
    write_table(tmp_path, "benchmark", items, ITEM_SCHEMA)
    result = queries.benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, sql.CONTAMINATION)


def test_contamination_matches_sql_without_broadcast(
    spark, small_data, nothing_broadcast
):
    result = queries.benchmark_contamination(spark, small_data)
    assert_matches_sql(result, small_data, sql.CONTAMINATION)


def test_salted_join_on_frequent_passage_matches_sql(
    spark, tmp_path, nothing_broadcast
):
    write_table(
        tmp_path, "documents", enumerate(TEXTS + TEXTS[:1] * 40), DOCUMENT_SCHEMA
    )
    write_table(tmp_path, "benchmark", ITEMS, ITEM_SCHEMA)
    result = queries.benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, sql.CONTAMINATION)


def test_clean_rows_with_duplicate_or_null_ids_are_retained(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (2, None)]
    documents = table(spark, [*clean_rows, (1, "solo"), (None, "solo")])
    result = decontamination.drop_contaminated(
        documents, table(spark, [(None, "solo")], ITEM_SCHEMA)
    )
    assert result.columns == documents.columns
    assert_same_rows(result, table(spark, clean_rows))


def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path):
    rng, slop = random.Random(0), 2
    texts = [rng.choices("abcdef", weights=[9, 5, 3, 2, 1, 1], k=60) for _ in range(20)]
    phrases = [rng.choices("abcdefz", k=rng.randint(1, 4)) for _ in range(25)]
    expected = []
    for doc_id, words in enumerate(texts):
        word_by_pos = dict(enumerate(words))
        for phrase_id, terms in enumerate(phrases):
            for start in range(-slop, len(words)):
                offsets = [
                    next(
                        (
                            offset
                            for offset in range(slop + 1)
                            if word_by_pos.get(pos + offset) == term
                        ),
                        None,
                    )
                    for pos, term in enumerate(terms, start)
                ]
                if None not in offsets and min(offsets) == 0:
                    expected.append((doc_id, phrase_id, start, max(offsets)))

    index_path = str(tmp_path / "index")
    PositionalIndex.build(table(spark, enumerate(map(" ".join, texts))), index_path)
    index = PositionalIndex.open(spark, index_path)
    phrases_df = table(
        spark, enumerate([*phrases, [], None]), "phrase long, terms array<string>"
    )
    actual = index.search(phrases_df, slop).join(index.documents(), "document")
    assert {slack for *_, slack in expected} == {0, 1, 2}
    assert_same_rows(actual.select("key.doc_id", "phrase", "start", "slack"), expected)
