"""Intermediate tables of the corpus jobs, which hold no more disk than the current step needs.

They lie in the shared scratch space, so a lost executor costs only the tasks of that step.
"""

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame

from tillwatch.sources.scratch import new_scratch_path, scratch_scope

_STEP_SETTINGS = {
    # Release a step's shuffles when it ends, not at some later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch of texts is held several times over on its way to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialise(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to a new scratch table and read them from there. The session's settings are left as they were."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    # A setting that is in force already may be another thread's, which will put it back.
    before = {
        name: old
        for name, value in _STEP_SETTINGS.items()
        if (old := spark.conf.get(name)) != value
    }
    try:
        for name in before:
            spark.conf.set(name, _STEP_SETTINGS[name])
        rows.write.parquet(path, compression="zstd")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of a DataFrame: its result is stored, and the scratch tables that it made are removed."""

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, step.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return materialise(step(rows, *args, **kwargs), path)

    return run


def materialise_in_passes(
    waves: int, share_of: Callable[[int], DataFrame]
) -> DataFrame:
    """Store one share of a result after the other, so that only one share's shuffles are on disk at a time."""
    return reduce(
        DataFrame.union, (materialise(share_of(wave)) for wave in range(waves))
    )
