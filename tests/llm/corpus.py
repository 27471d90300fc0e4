"""Builders for small test corpora. All texts, including the embedded credential, are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.sources.frames import create_small_df

CLASHING_NAMES = (
    "words lines votes kept n_words size shard node group fingerprint component_id root count spans stretches "
    "text_hash row hits parts start length ids score toxic host path rule verdict winner host_part a.b"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 1:
            return rng.choice(["the", "of", "and", "in"])
        word = "".join(rng.choices(_SYLLABLES, k=3))
        return (
            word.title() if position % 12 == 0 else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(n_words)))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two WORDS"),
    (6, prose(6)),
    (6, prose(6)),
    (7, prose(6)),
    (8, prose(8)),
    (8, prose(88)),
    (None, prose(9)),
    (None, None),
    (
        -10,
        "ÉÈ İ ß\u00a0x\u2003y \U0001f600\x00z 漢字。\n\n  \nit's  <|endoftext|> ! ! a.b,c\x85",
    ),
    (11, prose(11, 60_000)),
    (12, "again " * 30_000),
    (13, "x" * 100_000),
    (2**62, f'\U0001f600 {prose(14)} token = "0123456789abcdef0123456789abcdef" end.'),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with the full documents schema from ``(id, text)`` rows, in at most two partitions."""
    records = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return create_small_df(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).coalesce(2)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build documents with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CLASHING_NAMES))
