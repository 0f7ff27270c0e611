"""Test the queries and the pipeline on the sample corpus, extended with edge cases and a few synthetic rows."""

import os
import random
import re
import subprocess
import sys
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_prose,
    add_dirty_rows,
)
from tests.support import assert_same_rows, sample_dir
from tillwatch.llm import queries
from tillwatch.llm.__main__ import main
from tillwatch.llm.sql import read_definition
from tillwatch.llm.storage import materialise

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": -index, "text": text}
            for index, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "labels": [{"doc_id": -1}, {"doc_id": 10**9, "quality": 1, "toxic": 1}],
        "benchmark": [{"text": text} for text in EDGE_CASE_TEXTS],
        "pages": [
            {"page_id": -n, "url": url}
            for n, url in enumerate([None, "", "x", "://", "a://B.NET/"], 1)
        ],
    }
    for name in TABLES:
        table = pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(combined, directory / f"{name}.parquet")
    return str(directory)


def join_labels(result_df, corpus_dir: str) -> pd.DataFrame:
    result_pdf = result_df.toArrow().to_pandas()
    assert sorted(result_pdf["doc_id"]) == sorted(
        pd.read_parquet(f"{corpus_dir}/documents.parquet")["doc_id"]
    )
    return result_pdf.merge(pd.read_parquet(f"{corpus_dir}/labels.parquet"), how="left")


@pytest.mark.parametrize(
    "name", ["quality_rules", "suffix_dedup", "url_filter", "jaccard_join"]
)
def test_query_matches_sql_definition(spark, corpus_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            getattr(queries, name)(spark, corpus_dir),
            conn.sql(read_definition(name)).to_arrow_table(),
        )


@pytest.mark.parametrize("query", [queries.quality_rules, queries.url_filter])
def test_quality_and_url_filters_avoid_shuffles_joins_and_python_udfs(
    spark, corpus_dir, capsys, query
):
    query(spark, corpus_dir).explain()
    assert not re.search("Exchange|Join|Python|Arrow|html", capsys.readouterr().out)


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(["quality_rules", corpus_dir, str(tmp_path / "judged")], spark)
    assert pd.read_parquet(tmp_path / "judged")["kept"].mean() > 0.8


def test_source_mix_meets_per_source_targets(spark, corpus_dir):
    result_pdf = join_labels(queries.source_mix(spark, corpus_dir), corpus_dir)
    source_totals = result_pdf.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert source_totals["target"].sum() == pytest.approx(result_pdf["size"].sum())
    assert (source_totals["taken"] - source_totals["target"]).abs().max() < result_pdf[
        "size"
    ].sum() / 10_000
    assert (result_pdf["taken"] <= 3 * result_pdf["size"]).all()


def test_held_out_bits_per_byte_is_close_to_training(spark, corpus_dir):
    result_pdf = join_labels(
        queries.language_model_scores(spark, corpus_dir), corpus_dir
    )
    assert set(result_pdf["train_tokens"]) == {
        result_pdf.query("not held_out")["n_tokens"].sum()
    }
    train_median, held_out_median = result_pdf.groupby("held_out")[
        "bits_per_byte"
    ].median()
    assert (
        train_median < held_out_median < 1.15 * train_median < 3
        and (result_pdf["score"] < 0).all()
    )


def test_perplexity_filter_keeps_high_quality_and_drops_many_low_quality_documents(
    spark, corpus_dir
):
    low_quality_keep_rate, high_quality_keep_rate = (
        join_labels(queries.perplexity_filter(spark, corpus_dir), corpus_dir)
        .groupby("quality")["kept"]
        .mean()
    )
    assert high_quality_keep_rate > 0.98 and low_quality_keep_rate < 0.7


def test_toxicity_has_high_auc_and_precision_on_held_out_documents(spark, corpus_dir):
    held_out_pdf = join_labels(queries.toxicity(spark, corpus_dir), corpus_dir).query(
        "held_out and toxic >= 0"
    )
    assert brute_force.auc(held_out_pdf["toxic"], held_out_pdf["score"]) > 0.9
    assert held_out_pdf.query("predicted == 1")["toxic"].mean() > 0.9


def test_decontamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir
):
    items = [
        text.upper()
        for text in pd.read_parquet(f"{corpus_dir}/benchmark.parquet").dropna()["text"]
    ]
    docs_pdf = pd.read_parquet(f"{corpus_dir}/documents.parquet").fillna("")
    expected = {
        doc.doc_id: any(item in doc.text.upper() for item in items)
        for doc in docs_pdf.itertuples()
    }
    assert (
        collect_by_id(queries.decontamination(spark, corpus_dir), "contaminated")
        == expected
    )


def test_each_stage_removes_expected_documents_from_dirty_input(spark, corpus_dir):
    rng = random.Random(0)
    first, second, third, boilerplate = (
        generate_prose(rng, word_count) for word_count in (200, 200, 200, 12)
    )
    benchmark_item = pd.read_parquet(f"{corpus_dir}/benchmark.parquet")["text"][0]
    texts = [f"{first}\n{boilerplate}", f"{second}\n{boilerplate}!", None, "# " * 40]
    texts += [first, f"{second} and more", f"{third} {benchmark_item}"]
    docs_df = add_dirty_rows(make_corpus(spark, texts, source=str))
    stage_df, ids_by_stage = docs_df, []
    for _, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == docs_df.dtypes
        stage_df = materialise(stage(spark, stage_df, corpus_dir))
        ids_by_stage.append({row.doc_id for row in stage_df.collect()})
    assert ids_by_stage == [
        {0, 1, 4, 5, 6, None},
        {0, 1, 5, 6},
        {0, 1, 6},
        {0, 1},
        {0, 1},
    ]
    # Source weights of 1 and 2 split the 412-word budget into 137 and 275.
    mix_rows = sorted(
        (row.doc_id, row.text, row.mix.epoch, row.mix.n_words)
        for row in stage_df.collect()
    )
    assert mix_rows == [(0, texts[0], 0, 137), (1, second, 0, 200), (1, second, 1, 75)]


def test_pipeline_cleans_up_intermediate_checkpoints_on_empty_input(
    spark, corpus_dir, tmp_path
):
    for name in "documents", "benchmark":
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1


def test_queries_run_when_python_workers_cannot_import_library(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tillwatch.llm import queries
from tillwatch.session import build_session

spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for name in "language_model_scores suffix_dedup line_dedup perplexity_filter jaccard_join toxicity".split():
    assert getattr(queries, name)(spark, {sample_dir("sf0.001")!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=600
    )
