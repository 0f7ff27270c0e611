import logging
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tillwatch.operators.distributions import density_curve, histogram
from tillwatch.operators.sampling import exact_sample
from tillwatch.plans import charts
from tillwatch.plans.sql import read_statement


def make_values_df(spark, values):
    return make_df(spark, [{"value": value} for value in values], "value double")


def assert_density_matches(curve, values: np.ndarray, grid_min: float, grid_max: float):
    curve = curve.sort_values("point")
    bandwidth, exact_density = brute_force.kernel_density(
        values, np.linspace(grid_min, grid_max, 200)
    )
    assert curve["x"].tolist() == pytest.approx(np.linspace(grid_min, grid_max, 200))
    assert curve["bandwidth"].tolist() == pytest.approx([bandwidth] * 200)
    assert np.abs(curve["density"] - exact_density).max() <= 0.01 * exact_density.max()


def test_histogram_puts_max_in_last_bin_and_includes_empty_bins(spark):
    bins_df = histogram(make_values_df(spark, [0.0, 1.0, 4.0, 4.0, None]), "value", 4)
    assert collect_sorted_tuples(bins_df, "bin_start", "transactions", "density") == [
        (0, 1, 0.25),
        (1, 1, 0.25),
        (2, 0, 0),
        (3, 2, 0.5),
    ]


def test_constant_values_fill_one_bin_and_have_no_density_curve(spark):
    values_df = make_values_df(spark, [0.1] * 3)
    assert collect_sorted_tuples(
        histogram(values_df, "value", 2), "bin", "transactions", "density"
    ) == [(0, 3, None), (1, 0, None)]
    assert density_curve(values_df, "value").isEmpty()


def test_narrow_density_is_accurate_when_grid_samples_only_its_tails(spark):
    narrow_values = np.random.default_rng(0).normal(100.5, 0.05, 2000)
    rows = [{"group": 1, "value": value} for value in narrow_values] + [
        {"group": 0, "value": bound} for bound in (0, 199)
    ]
    curves_df = density_curve(
        make_df(spark, rows, "group int, value double"), "value", ["group"]
    )
    assert_density_matches(
        curves_df.where("group = 1").toArrow().to_pandas(), narrow_values, 0, 199
    )


def test_fraud_probability_density_matches_exact_kde(spark, data_dir):
    history_pdf = brute_force.load_scored_history(data_dir).dropna(subset="fraud_flag")
    curves_pdf = charts.fraud_probability_density(spark, data_dir).toArrow().to_pandas()
    assert set(curves_pdf["fraud_flag"]) == {0, 1}
    for flag, curve in curves_pdf.groupby("fraud_flag"):
        values = history_pdf["fraud_prob"][history_pdf["fraud_flag"] == flag].to_numpy()
        assert_density_matches(
            curve,
            values,
            history_pdf["fraud_prob"].min(),
            history_pdf["fraud_prob"].max(),
        )


def test_anomaly_score_density_matches_exact_kde_and_histogram_scale(spark, data_dir):
    scores = brute_force.load_scored_history(data_dir)["anomaly_score"].to_numpy()
    curve = charts.anomaly_score_density(spark, data_dir).toArrow().to_pandas()
    assert_density_matches(curve, scores, scores.min(), scores.max())
    assert curve["scaled_count"].tolist() == pytest.approx(
        list(curve["density"] * len(scores) * np.ptp(scores) / 50)
    )


def test_sample_has_exact_size_is_deterministic_and_treats_duplicates_independently(
    spark,
):
    df = spark.range(360_000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sample = collect_sorted_tuples(exact_sample(df, 3000))
    counts = Counter(value for (value,) in sample)
    assert counts.total() == 3000
    assert counts.pop(None) == pytest.approx(1000, abs=100)
    assert set(counts.values()) == {1}
    assert np.mean(list(counts)) == pytest.approx(180_000, rel=0.05)
    assert (
        collect_sorted_tuples(
            exact_sample(df.orderBy(F.desc("value")).coalesce(3), 3000)
        )
        == sample
    )
    assert collect_sorted_tuples(exact_sample(df, 3000, seed=1)) != sample


def test_sample_returns_all_rows_when_input_is_smaller_than_sample_size(
    spark, data_dir
):
    sample_df = charts.risk_quadrant_sample(spark, data_dir).drop("threshold")
    assert_same_rows(
        sample_df,
        run_sql(read_statement("hybrid_rows_with_probability"), data_dir).select(
            sample_df.columns
        ),
    )


def test_report_overwrites_previous_output_and_returns_manifest(
    spark, data_dir, empty_dir, tmp_path, caplog
):
    report_dir = tmp_path / "report"
    empty_report_df = charts.generate_risk_report(spark, empty_dir, str(report_dir))
    assert (
        collect_sorted_tuples(empty_report_df, "data_rows", "peak", "threshold")
        == [(0, None, None)] * 5
    )

    with caplog.at_level(logging.INFO, "tillwatch"):
        manifest = {
            row["data_set"]: row
            for row in collect_dicts(
                charts.generate_risk_report(spark, data_dir, str(report_dir))
            )
        }
    assert [row["chart_no"] for row in manifest.values()] == [1, 2, 3, 4, 5]
    assert sorted(caplog.messages) == sorted(
        f"saved {path}" for path in report_dir.iterdir()
    )
    peak_columns = {
        "fraud_probability_histogram": "density",
        "anomaly_score_histogram": "transactions",
        "store_category_matrix": "avg_fraud_prob",
        "top_defect_product_series": "damaged_returns",
    }
    for name, peak_column in peak_columns.items():
        expected = run_sql(read_statement(name), data_dir)
        assert_same_rows(spark.read.parquet(str(report_dir / name)), expected)
        assert manifest[name]["data_rows"] == expected.num_rows
        assert manifest[name]["peak"] == pytest.approx(
            expected.to_pandas()[peak_column].max()
        )
    threshold = pytest.approx(
        brute_force.load_scored_history(data_dir)["sigma_threshold"][0]
    )
    assert [row["threshold"] for row in manifest.values()] == [
        None,
        threshold,
        threshold,
        None,
        None,
    ]

    pivot_pdf = (
        spark.read.parquet(str(report_dir / "store_category_table"))
        .toArrow()
        .to_pandas()
        .set_index("store_location")
    )
    for cell in collect_dicts(
        run_sql(read_statement("store_category_matrix"), data_dir)
    ):
        actual = pivot_pdf.loc[
            cell["store_location"],
            f"{cell['column_no']:02d} {cell['product_category']}",
        ]
        assert actual == pytest.approx(cell["avg_fraud_prob"] or np.nan, nan_ok=True)
