"""Small document datasets for tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators also use, included to catch name collisions.
CLASHING_COLUMNS = [
    "row",
    "document",
    "name",
    "node",
    "score",
    "kept",
    "ids",
    "_salt",
    "origin",
]

_SYLLABLES = "ba ne ri so tu ka le mi no pu da ve".split()


def make_clean_text(seed: int, num_words: int = 120) -> str:
    """Generate text unique to the seed, in sentences of 6 to 14 words (the last may be shorter)."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def make_low_quality_text(seed: int) -> str:
    """Generate symbol-heavy, all-caps or repetitive text, depending on the seed."""
    words = make_clean_text(seed, 60 + seed % 90).split()
    return [
        " ".join(word + "#$%" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:4] * 30),
    ][seed % 3]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, blanks, duplicates, Unicode and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two  Words"),
        (6, make_clean_text(6)),
        (6, make_clean_text(6)),
        (6, make_clean_text(7)),
        (None, make_clean_text(6)),
        (None, None),
        (-9, "ÉCOLE ΟΔΟΣ İß é J̌ 日本語 😀\x00\x1c it's 12345 <|endoftext|>"),
        (2**63 - 1, "a a a a a\nb c\nb c\n\n \n \nb c"),
        (10, make_clean_text(10, 60_000)),
        (11, "x" * 30_000),
    ]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame in three partitions, plus columns operators must tolerate."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    extra_cols = {name: lit(name) for name in CLASHING_COLUMNS}
    return docs.withColumns(
        extra_cols | {"a.b": create_map(lit(1), lit(None).cast("int"))}
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id or 0
