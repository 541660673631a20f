"""End-to-end pipeline tests using synthetic documents alongside the sample data."""

import pyarrow as pa

import corpus_pipeline
from flowslice.llm.bpe import Tokenizer
from flowslice.session import materialize_as_table
from tests.llm.support import generate_words, read_rows, table, write_table
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_or_transforms_expected_documents(spark, medium_data):
    def make_text(seed: int, suffix: str = "") -> str:
        return f"{' '.join(generate_words(seed, 120))} {suffix}"

    passage = " ".join(generate_words(99, 60))
    texts = {
        1: make_text(1),
        2: make_text(2, passage),
        3: make_text(3, passage),
        4: None,
        5: make_text(5, "ann@mail.example.org"),
        6: make_text(6, "you stupid idiot, you worthless moron"),
        7: make_text(1),
        8: make_text(1, "and one more thing"),
        9: make_text(9, read_rows(medium_data, "benchmark")[0]["text"]),
    }
    docs = table(spark, [(*row, None, None, None) for row in texts.items()] * 2, SCHEMA)
    expected_ids_by_stage = [
        [1, 2, 3, 4, 5, 7, 8, 9] * 2,
        [1, 2, 3, 4, 5, 9],
        *[[1, 2, 3, 4, 5]] * 3,
    ]
    columns = docs.columns
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs.columns == columns
        docs = materialize_as_table(stage(spark, docs, medium_data))
        assert_same_rows(docs.select("doc_id"), zip(expected_ids))
    expected_texts = pa.array(
        [texts[1], texts[2], texts[3], "", make_text(5, "[EMAIL]")]
    )
    expected_tokens = list(
        enumerate(Tokenizer.load().encode(expected_texts).to_pylist(), start=1)
    )
    assert sorted(collect_rows(docs, "doc_id", "token_ids")) == expected_tokens


def test_handles_empty_input(spark, tmp_path):
    write_table(tmp_path, "documents", [], SCHEMA)
    write_table(tmp_path, "labels", [], "doc_id long, toxic int")
    write_table(tmp_path, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
