"""Extract the main text of web pages.

Each page is parsed into text blocks. A decision tree classifies each block as content or
boilerplate using its word count and link density, those of its neighbours, and its page region.
Based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010).
"""

from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from flowslice.llm.decision_tree import Tree, fit_tree
from flowslice.llm.html_blocks import FEATURES, parse_blocks
from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.llm.tasks import make_text_udf


def fit(labelled_pages: DataFrame, max_blocks: int = 50_000) -> Tree:
    """Train a block classifier on ``html`` labelled with its main ``text``, one block per line.

    At most ``max_blocks`` blocks are sampled by hash. Nulls are treated as empty strings. If there
    are no training blocks, the tree classifies every block as content.
    """
    label_udf = make_text_udf(_label_blocks, "array<array<double>>")
    block = explode(label_udf(sanitize_text("html"), sanitize_text())).alias("block")
    sample = labelled_pages.select(block).orderBy(xxhash64("block")).take(max_blocks)
    training_data = np.reshape([row.block for row in sample], (-1, len(FEATURES) + 1))
    return fit_tree(training_data[:, :-1], training_data[:, -1] == 1)


def extract(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace ``text`` with the content blocks of the full ``html``, one per line.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed
    leniently and never raises. Duplicate rows are preserved. No shuffle is required.
    """
    extract_udf = make_text_udf(partial(_extract_main_texts, tree), "string")
    return repartition_small_input(pages).withColumn(
        "text", extract_udf(sanitize_text("html"))
    )


def _label_blocks(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    """Return each block's features followed by its label: 1 if it is a line of the main text."""
    examples = []
    for html, main_text in zip(pages.to_pylist(), main_texts.to_pylist()):
        lines = set(main_text.split("\n"))
        blocks = zip(*parse_blocks(html))
        examples.append(
            [[*map(float, row), float(text in lines)] for text, row in blocks]
        )
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))


def _extract_main_texts(tree: Tree, pages: pa.Array) -> pa.Array:
    parsed = [parse_blocks(html) for html in pages.to_pylist()]
    rows = list(chain.from_iterable(features for _, features in parsed))
    is_content = iter(
        tree.predict(np.array(rows, float).reshape(-1, len(FEATURES))).tolist()
    )
    return pa.array(
        ["\n".join(compress(texts, is_content)) for texts, _ in parsed], pa.string()
    )
