"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n\x0b\x0c",
    "one",
    "  Leading and   trailing\t blanks \n",
    "It's they're I'LL we've 'r 'l '' !'s don't'd 1'm",
    "Ünïcödé ΟΔΟΣ İstanbul ß ǅ e\u0301 \u212b 漢字かな 🙂🙂 \U0010ffff",
    "no\u00a0break \u2003 wide\u3000 \u0085 next\u2028 line\x1c \x1f sep\u200b ",
    "x <|endoftext|> y  <|endoftext|><|startoftext|>z <|ENDOFTEXT|> <s></s><unk>",
    "\x00nul\x00 ▁marker▁ \ufffd 12345 ½ ²",
    "a" * 3000,
    "ab" * 900 + "c",
    "-" * 700 + " " * 300 + "=" * 50,
]


def sample_data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def documents(spark, texts) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(3)


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
