"""Helpers for corpus tables, and the shared definitions of a document and a word."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.storage import materialise

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined into a lambda, it would be re-evaluated for every element."""
    return F.transform(F.array(value), body)[0]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that join documents to each other or to labels.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().filter("count > 1").count():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.to_json("row")))
    return materialise(rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*"))


def utf8_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, the input format for Python workers."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to choose their shard count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def assign_fold(n_folds: int) -> Column:
    """Assign a fold that other tools can reproduce: the CRC-32 of `doc_id` as a string, modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, leaving the remaining rows unchanged."""
    return docs.alias("docs").join(
        excluded.select("doc_id").alias("ids"),
        F.expr("docs.doc_id = ids.doc_id"),
        "anti",
    )
