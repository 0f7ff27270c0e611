"""Export the risk report as a folder of chart datasets for use in any plotting or dashboard tool."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.concurrency import map_concurrently
from tillwatch.operators import charts
from tillwatch.operators.defects import worst_product_series
from tillwatch.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

SCORED_COLUMNS = (
    *charts.SAMPLE_COLUMNS,
    "fraud_flag",
    "store_location",
    "product_category",
)

# Maps each chart's primary dataset to the column that determines its scale, in report order.
_CHARTS = {
    "fraud_probability_histogram": "density",
    "anomaly_score_histogram": "transactions",
    "risk_quadrant_sample": None,
    "store_category_matrix": "avg_fraud_prob",
    "top_defect_product_series": "damaged_returns",
}


def write_report(
    scored_df: DataFrame, transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Write each dataset to a subdirectory of the same name and return a per-chart summary of the saved data.

    Existing output is overwritten. `scored_df` is scanned repeatedly, so pass a materialized DataFrame.
    """
    spark = scored_df.sparkSession
    scales = charts.Scales.of(scored_df)

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}"
        df.write.parquet(path, mode="overwrite")
        logger.info("saved %s", path)
        return spark.read.schema(df.schema).parquet(path)

    builders: dict[str, Callable[[], DataFrame]] = {
        "fraud_probability_histogram": lambda: charts.probability_histogram(
            scored_df, scales=scales
        ),
        "fraud_probability_density": lambda: charts.probability_curves(scored_df),
        "anomaly_score_histogram": lambda: charts.score_histogram(
            scored_df, scales=scales
        ),
        "anomaly_score_density": lambda: charts.score_curve(scored_df),
        "risk_quadrant_sample": lambda: charts.quadrant_sample(
            scored_df, scales=scales
        ),
        "store_category_matrix": lambda: charts.heat_map_cells(scored_df),
        "top_defect_product_series": lambda: worst_product_series(transactions),
    }
    with scratch_scope(spark):
        datasets = dict(
            zip(
                builders,
                map_concurrently(
                    spark, lambda name: write_dataset(name, builders[name]()), builders
                ),
            )
        )
    write_dataset(
        "store_category_table", charts.pivot_heat_map(datasets["store_category_matrix"])
    )
    return reduce(
        DataFrame.union,
        [
            _summarise_chart(chart_no, name, datasets[name])
            for chart_no, name in enumerate(_CHARTS, 1)
        ],
    )


def _summarise_chart(chart_no: int, name: str, df: DataFrame) -> DataFrame:
    def max_or_null(column: str | None) -> Column:
        return (F.max(column) if column in df.columns else F.lit(None)).cast("double")

    return df.agg(
        F.lit(chart_no).alias("chart_no"),
        F.lit(name).alias("data_set"),
        F.count("*").alias("data_rows"),
        max_or_null(_CHARTS[name]).alias("peak"),
        max_or_null("threshold").alias("threshold"),
    )
