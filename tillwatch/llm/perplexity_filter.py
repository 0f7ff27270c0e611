"""Classify documents by their perplexity under an n-gram model of trusted text (based on Wenzek et al., 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import deduplicate_by_id, utf8_texts
from tillwatch.llm.kneser_ney import perplexities, train_kneser_ney
from tillwatch.llm.sampling import training_sample
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.operators.skew import lookup_join

# Quantiles use this many log-scale bins per power of ten, so even a large language has few distinct values.
_GRID = 1000

# One in this many trusted documents is held out from training, so that some always remain to calibrate thresholds.
_RESERVED = 4


@stored_step
def classify_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    keep_quantile: float = 0.99,
    order: int = 3,
    max_training_bytes: int = 2**24,
    min_calibration_docs: int = 20,
) -> DataFrame:
    """Return one row per document: doc_id, perplexity, kept, bucket, lang, limit, n_tokens and trained_on.

    The model is trained on up to `max_training_bytes` of whole documents whose doc_id is in `trusted`. A document is
    kept if its perplexity is at most its language's threshold (`limit`): the `keep_quantile` of that language's
    trusted documents not used in training. A language with fewer than `min_calibration_docs` of those falls back to
    the quantile of all its documents. `bucket` is head, middle or tail by the terciles of all documents in the
    language. Quantiles are exact apart from rounding perplexities up by at most 0.24%, and ties get the same result.

    A null language is treated as a regular language, and a null text as empty. Without trusted text, every perplexity
    is 1 and all documents are kept. IDs are handled as in `deduplicate_by_id`; extra columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "lang"))
    trusted = trusted.select("doc_id").distinct()
    trainable_ids = trusted.filter(
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_RESERVED)) > 0
    )
    sample = training_sample(utf8_texts(docs), trainable_ids, max_training_bytes)
    scored = materialise(
        perplexities(docs, train_kneser_ney(sample, order))
        .join(docs.select("doc_id", "lang"), "doc_id")
        .join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
        .join(
            sample.select("doc_id", F.lit(True).alias("trained_on")), "doc_id", "left"
        )
        .fillna(False)
        .withColumn("step", F.ceil(F.log10("perplexity") * _GRID))
        .withColumn(
            "calibrating_step",
            F.when(F.expr("trusted AND NOT trained_on"), F.col("step")),
        )
    )

    def quantile(column: str, probability: float) -> Column:
        return F.expr(
            f"percentile_disc({float(probability)!r}D) WITHIN GROUP (ORDER BY {column})"
        )

    can_calibrate = F.count("calibrating_step") >= min_calibration_docs
    calibrated_threshold = F.when(
        can_calibrate, quantile("calibrating_step", keep_quantile)
    )
    thresholds = scored.groupBy("lang").agg(
        F.coalesce(calibrated_threshold, quantile("step", keep_quantile)).alias(
            "highest"
        ),
        quantile("step", 1 / 3).alias("head"),
        quantile("step", 2 / 3).alias("middle"),
    )
    return lookup_join(scored, materialise(thresholds), ["lang"]).select(
        "doc_id",
        "perplexity",
        F.expr("step <= highest").alias("kept"),
        F.expr(
            "CASE WHEN step <= head THEN 'head' WHEN step <= middle THEN 'middle' ELSE 'tail' END"
        ).alias("bucket"),
        "lang",
        F.pow(10.0, F.col("highest") / _GRID).alias("limit"),
        "n_tokens",
        "trained_on",
    )
