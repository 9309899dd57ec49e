"""Bounded samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int,
                    max_labels: int = 200) -> DataFrame:
    """About ``per_label`` rows of each label, never more than twice as many in all.

    Rows are chosen by a hash of ``key``, so reruns choose the same. Of more
    than ``max_labels`` labels the most frequent ones count. Rows without a
    label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_labels).collect()
    draw = F.pmod(F.xxhash64(key), F.lit(_STEPS))
    chosen = F.lit(False)
    for value, count in counts:
        chosen |= (F.col(label) == F.lit(value)) & (draw < int(min(1, per_label / count) * _STEPS))
    return rows.where(chosen).limit(2 * per_label * max(1, len(counts)))


def collected(sample: DataFrame, key: str) -> list[Row]:
    """The rows in an order that does not depend on partitions."""
    return sorted(sample.collect(), key=lambda r: str(r[key]))
