"""Helpers for building small test corpora. All words, insults and benchmark items here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import create_arrow_table, create_df

DOCS = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}
INSULTS = ["grubnozzle", "snarfwit", "blunderclod", "mudgeonite"]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row row_key digest node label spans leaks size score shard text_hash vector statistics _salt".split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]
_STOPWORDS = ["the", "of", "and", "to", "in", "a"]


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choices(["", ",", "."], [17, 1, 2])[0] for word in words)


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_toxic_text(seed: object, n_words: int = 80) -> str:
    """Generate text with one to three insults inserted at random positions."""
    rng = random.Random(str(seed))
    words = generate_text(seed, n_words).split()
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with internal column names."""
    return (
        create_df(spark, rows, schema)
        .withColumns({name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES})
        .coalesce(3)
    )


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")
