"""Small test corpora. All text is synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "ren", "tu", "sé", "vo"], repeat=4)
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_NAMES = """
    candidates cell claim component_id copy count digest found group_size held_out ids kept key
    label license matches n node normal root row run score set_id size span spans start""".split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


LONG_TEXT = generate_text(0, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, generate_text(6, 60)),
    (6, generate_text(7, 60)),
    (None, generate_text(8, 60)),
    (None, None),
    (-9, "ünï 😀 \0 words"),
]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = "", parts: int = 3
) -> DataFrame:
    """Build a partitioned (doc_id, text) DataFrame with a dummy column per conflicting name."""
    df = spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    df = df.repartition(parts) if parts > 3 else df.coalesce(parts)
    return df.checkpoint().withColumns(dict.fromkeys(CONFLICTING_NAMES, lit("mine")))
