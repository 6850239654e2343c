"""Size-limited, stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from tidewheel.llm.frames import sanitized_text
from tidewheel.session import checkpointed

MAX_LABELS = 512


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, *, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample whole texts with their labels, up to ``max_documents`` and ``max_bytes`` in total.

    Both limits are split evenly across labels. Texts are sampled by hash, so duplicates count once
    and the sample does not depend on partitioning. Rows with a null id or label are excluded, as
    are texts that are empty or exceed the per-label byte quota.

    Args:
        labels: ``doc_id`` and ``label``, with at most ``MAX_LABELS`` distinct labels.

    Returns:
        ``text``, ``label`` and ``draw``, a text hash that gives a deterministic pseudo-random order.
    """
    texts = docs.select("doc_id", "text", xxhash64("text").alias("draw"))
    labelled = checkpointed(
        texts.select("doc_id", "draw", octet_length("text").alias("n_bytes"))
        .join(labels.where("label IS NOT NULL"), "doc_id")
        .select("label", "draw", "n_bytes")
        .distinct()
    )
    n_labels = max(labelled.select("label").distinct().count(), 1)
    if n_labels > MAX_LABELS:
        raise ValueError(
            f"there are {n_labels} different labels; at most {MAX_LABELS} are allowed"
        )
    doc_quota = max_documents // n_labels
    byte_quota = max_bytes // n_labels

    # Downsample each label first to keep the window partitions small, even for skewed labels.
    eligible = labelled.where(col("n_bytes").between(1, byte_quota))
    downsampled = eligible.join(
        broadcast(eligible.groupBy("label").count()), "label"
    ).where(col("draw") / 2.0**64 + 0.5 <= (2 * doc_quota + 100) / col("count"))
    label_window = Window.partitionBy("label").orderBy("draw")
    within_quota = (count("*").over(label_window) <= doc_quota) & (
        F.sum("n_bytes").over(label_window) <= byte_quota
    )
    selected = (
        downsampled.withColumn("fits", within_quota)
        .where("fits")
        .select("draw", "label")
    )
    sample = texts.join(broadcast(selected), "draw")
    return sample.select("draw", sanitized_text().alias("text"), "label").distinct()
