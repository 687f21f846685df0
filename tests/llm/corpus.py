"""Small test corpora and reference implementations. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces,\n a tab\tand a trailing one ",
    "naïve café 漢字かな 🙂🙂 \u00a0no\u2003break\u3000 \x00\x1c\x85 end",
    "it's  'quoted' <|endoftext|> \n <|endoftext|>after 1234567 ;\r\n",
]
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, word_count: int) -> str:
    """Generate random pseudo-words grouped into nine-word sentences."""
    words = generate_words(seed, word_count)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    )


def make_documents(
    texts: Sequence[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    pairs = zip(ids or range(len(texts)), texts)
    return make_df(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs],
    )


def make_embeddings(
    vectors: Sequence, ids: Iterable[int | None] | None = None
) -> DataFrame:
    embeddings = [None if vector is None else list(vector) for vector in vectors]
    return make_df(
        "vec_id long, embedding array<double>",
        zip(ids or range(len(embeddings)), embeddings),
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns(
        dict.fromkeys(["row", "count", "_salt", "a.b", *names], F.lit("mine"))
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    """Return (ID, shingle count, group ID, kept) per document from all-pairs Jaccard similarity."""
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def page(number: int) -> str:
    """Generate page text. Every fourth page is a keyword list, and the one after it is toxic."""
    if number % 4 == 0:
        return " |\n".join(generate_words(number, 60))
    return generate_prose(number, 60) + " nincompoop" * (number % 4 == 1)


def make_labels(doc_ids: range) -> list[tuple]:
    return [(doc_id, int(doc_id % 4 != 0), int(doc_id % 4 == 1)) for doc_id in doc_ids]
