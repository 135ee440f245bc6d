"""Helpers for building small test corpora. Text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke di lo mu na re si to vu cha ble gri".split()
# Column names that the operators use internally.
CLASHING_NAMES = """
    bucket component_id content copies count draw evidence fingerprint first group ids leaks length node offset
    original piece prediction queue redacted root row score secrets shard size slot start starts text_hash verdict
    _draw _range _salt
""".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate deterministic text with ``num_words`` words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with the operators' internal ones."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def edge_case_texts(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and blank texts, null and duplicate ids, a duplicate row, and multi-byte characters."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "naïve 😀 世界\x00 İß",
        generate_text("repeated", 60),
        generate_text("one", 50),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (rows[6][0], generate_text("other", 50)),
        (None, generate_text("unnamed", 50)),
        (None, None),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def reference_component_roots(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parents[max_root] = min_root
    return [find(node) for node in range(num_nodes)]
