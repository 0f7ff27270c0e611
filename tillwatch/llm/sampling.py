"""Size-limited sampling of labelled text for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.storage import materialise
from tillwatch.operators.ranking import with_running_total

# Broadcast up to this many sampled ids to avoid shuffling the texts.
_MAX_BROADCAST_IDS = 1_000_000


def training_sample(
    texts: DataFrame, labels: DataFrame, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Sample rows of `labels` (one per doc_id) with their full `text`, in seeded order, up to `max_bytes` in total."""
    sizes = texts.select("doc_id", (F.octet_length("text") + 1).alias("size")).filter(
        F.col("size") <= max_bytes
    )
    order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    cumulative = with_running_total(
        materialise(labels.join(sizes, "doc_id")), "so_far", F.col("size"), order
    )
    sampled = materialise(
        cumulative.filter(F.col("so_far") <= max_bytes).select(*labels.columns)
    )
    return materialise(
        texts.join(
            F.broadcast(sampled) if sampled.count() <= _MAX_BROADCAST_IDS else sampled,
            "doc_id",
        )
    )
