"""Build a training mix from raw documents in five sequential stages.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains `documents.parquet` and `benchmark.parquet`. Each stage processes the full output of the
previous one, accepts texts of any length, preserves extra columns regardless of their names, and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.corpus import read_table
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.mixing import assign_cyclic_weights, mix_sources
from tillwatch.llm.quality_rules import drop_low_quality
from tillwatch.llm.queries import SOURCE_WEIGHTS
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts fail the minimum length rule. Rows are evaluated independently, so duplicate rows and null
    IDs get no special handling.
    """
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left empty as a result.

    Null and empty texts pass through unchanged. Rows with a null ID are dropped, and the rest are deduplicated by ID,
    keeping the text that sorts last.
    """
    return drop_repeated_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents match at a Jaccard similarity of at least 0.8 on five-word shingles. Null and empty texts never match
    and are kept. Null and duplicate IDs are handled as in `remove_boilerplate`.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and an empty benchmark matches nothing. Rows with the same ID are kept or dropped
    together; rows with a null ID are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, returning one row per sampled copy.

    Null is treated as a separate source, and texts with no words are never sampled. Null and duplicate IDs are handled
    as in `remove_boilerplate`. Adds the `mix` column, overwriting it if it already exists.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents(
        docs
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet for the next stage."""
    return _training_mix(read_table(spark, sf_dir, "documents"), sf_dir)


@stored_step
def _training_mix(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filters, (_, last_stage) = STAGES
    for _, stage in filters:
        docs = materialise(stage(docs.sparkSession, docs, sf_dir))
    return last_stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="a new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_folder).write.parquet(options.output_folder)
