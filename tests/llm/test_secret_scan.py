"""Test secret scanning. All credentials here are synthetic."""

import hashlib
import random
import re

import pytest

from flowslice.llm import queries, secret_scan
from tests.llm.support import table, write_table
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
TEXT_FRAGMENTS = [
    *"=:\"' é😀\n",
    *("token", "SECRET", "Api_Key", "passwd", "password = ", "token:'", "toKen"),
    *("AKIA", "ABCDEFG0123456", "deadbeef", "0123456789abcdef", "x/y+z.q-w_e"),
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find secret spans using a naive reference implementation of the base rules."""
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){keyword_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(seed: int) -> str:
    return hashlib.md5(bytes([seed])).hexdigest()


def test_base_spans_match_reference(spark, tmp_path, no_python):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts += [
        None,
        "",
        "token=secret : abcdefghijklmnop",
        f"😀 {key(1)} " * 5000,
        "f" * 300_000,
    ]
    write_table(
        tmp_path, "documents", [(*row, None) for row in enumerate(texts)], SCHEMA
    )
    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        spans = reference_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert list(row[1:4]) == list(map(kinds.count, secret_scan.BASE_KINDS))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )


@pytest.mark.parametrize("as_if_large", [False, True], ids=["small", "as if large"])
def test_owner_count_distinguishes_examples_from_live_keys(spark, request, as_if_large):
    if as_if_large:
        request.getfixturevalue("nothing_broadcast")
    vendor_key = "ghp_" + "aB3xK9mQ2zR7" * 3
    rows = [
        *((repository, key(1), "ann") for repository in range(30)),
        *((40, key(2), owner) for owner in ("ann", "bob", None)),
        *((41, key(3), owner) for owner in ("ann", "bob", "bob")),
        (42, "password = your_password_here", "ann"),
        (43, "0000000000000000", "ann"),
        (44, f"use {vendor_key}", "ann"),
        *((45, f"use {vendor_key}X", owner) for owner in "abc"),
        (46, "postgres://admin:q8Zr-41xLw@db.example", "ann"),
        (47, "a_rather_long_function_name_here", "ann"),
        (None, None, None),
    ]
    scanned = secret_scan.scan(table(spark, rows, SCHEMA)).collect()
    assert_same_rows(
        [
            (row.doc_id, *((finding.kind, *finding[4:]) for finding in row.findings))
            for row in scanned
        ],
        [
            *((repository, ("hex", 1, 30, "live")) for repository in range(30)),
            *[(40, ("hex", 3, 3, "example"))] * 3,
            *[(41, ("hex", 2, 2, "shared"))] * 3,
            (42, ("assign", 1, 1, "example")),
            (43, ("hex", 1, 1, "inert")),
            (44, ("opaque", 1, 1, "live")),
            *[(45,)] * 3,
            (46, ("url_password", 1, 1, "live")),
            (47,),
            (None,),
        ],
    )


def test_handles_empty_input(spark):
    assert secret_scan.scan(table(spark, [], SCHEMA)).isEmpty()
