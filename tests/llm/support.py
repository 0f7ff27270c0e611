"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases for word tokenisation and line splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "É é é   😀",
    "a\x00 a\x00\x00 a",
    "x" * 3000,
]

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "keys",
    "count",
    "size",
    "kept",
    "score",
    "line",
    "removed",
    "tokens",
    "start",
    "a.b",
]


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping[int, str | None],
    **column_fns,
) -> DataFrame:
    """Build a documents DataFrame with three partitions.

    IDs start at 0 unless `texts` is keyed by ID. `column_fns` maps column names to functions of the document ID.
    """
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        | {name: fn(doc_id) for name, fn in column_fns.items()}
        for doc_id, text in texts.items()
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def add_dirty_rows(docs: DataFrame) -> DataFrame:
    """Add an exact duplicate, a null-text copy and a null-ID copy of every row, plus conflicting columns.

    `deduplicate_by_id` reduces the result to the original set of documents.
    """
    null_text_df = docs.withColumn("text", F.lit(None))
    null_id_df = docs.withColumn("doc_id", F.lit(None))
    return with_conflicting_columns(
        docs.union(docs).union(null_text_df).union(null_id_df)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = collect_dicts(df.select("doc_id", *columns))
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate text that mixes stop words with random words of two or three syllables."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouä"]
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def add_typos(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text
