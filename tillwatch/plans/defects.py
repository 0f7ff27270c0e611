"""Plans that detect product defects from spikes in damaged returns."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.statistics import OUTLIER_SIGMAS
from tillwatch.operators import defects
from tillwatch.plans import inputs
from tillwatch.sources.tables import DataDir


def defect_timeseries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute daily damaged returns, mean price and transaction count per product, ordered by product and date."""
    return defects.daily_series(inputs.read_history(spark, data_dir)).orderBy(
        "product_id", "date"
    )


def top_defect_product_series(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the daily series of the product with the most damaged returns in a single day."""
    return defects.worst_product_series(inputs.read_history(spark, data_dir))


def defect_flags(
    spark: SparkSession, data_dir: DataDir, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return the days with both signs of a mass defect: a spike in damaged returns and a lower price than usual."""
    return defects.flagged_days(inputs.read_history(spark, data_dir), sigmas)


def defect_episodes(
    spark: SparkSession, data_dir: DataDir, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Group runs of spike days into episodes.

    An episode that spans many stores suggests a product defect rather than a store's handling.
    """
    return defects.find_spike_episodes(inputs.read_history(spark, data_dir), sigmas)


def defect_spike_ranking(
    spark: SparkSession, data_dir: DataDir, top: int = 100
) -> DataFrame:
    """Return the `top` products by peak daily damaged returns, with their price drop as of the peak day."""
    return defects.largest_spikes(inputs.read_history(spark, data_dir), top)
