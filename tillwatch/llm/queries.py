"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.context_mixing import score_texts, train_context_mixing
from tillwatch.llm.corpus import assign_fold, read_table
from tillwatch.llm.decontamination import flag_contaminated
from tillwatch.llm.jaccard_join import similar_documents
from tillwatch.llm.line_dedup import remove_repeated_lines
from tillwatch.llm.mixing import assign_cyclic_weights, mix_sources
from tillwatch.llm.perplexity_filter import classify_by_perplexity
from tillwatch.llm.quality_rules import BASE_RULES, evaluate_quality
from tillwatch.llm.suffix_dedup import remove_repeated_spans
from tillwatch.llm.toxicity import score_toxicity, train_toxicity
from tillwatch.llm.unigram import unigram_scores
from tillwatch.llm.url_filter import classify_urls

# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

# Action, host and path of each URL rule.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Hostname keywords that indicate advertising, adult, gambling and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Documents are classified as toxic at or above this probability.
TOXICITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a corpus-sized mix uses from each document, with at most three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, with flags for failing a base rule (length, repetition) and passing all rules."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.signal for rule in BASE_RULES])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block decision for each page's URL, with the rule or hostname keyword that determined it."""
    rule_rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_rows).toDF("action", "host", "path")
    blocked_words = spark.tvf.explode(F.lit(list(BLOCKED_HOST_WORDS))).toDF("word")
    return classify_urls(read_table(spark, data_dir, "pages"), rules, blocked_words)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the benchmark items each one matches."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a hash of the remaining text."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within two edits of an earlier line in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return similar_documents(
        read_table(spark, data_dir, "documents"), n=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context mixing model and a unigram baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    train_docs = docs.filter(~held_out)
    scores = score_texts(
        docs, train_context_mixing(train_docs), unseen=docs.filter(held_out)
    )
    scores = scores.join(unigram_scores(docs, train_docs), "doc_id")
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scores.select(
        "doc_id", held_out.alias("held_out"), *baseline_cols, "score", "bits_per_byte"
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on documents labelled as good, and check it against per-language thresholds."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return classify_by_perplexity(read_table(spark, data_dir, "documents"), trusted)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained with one of three label folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    scored = score_toxicity(
        docs,
        train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
