"""Ordered work inside groups that may be huge.

Window functions partition by their group key, so every row of one group meets
in one task. A crawler session or a dominant area can hold a third of a table.
The functions here cut every group into parts by a value that follows the
order, such as the hour of a time. Windows then work on (key, part), and a
summary with one row per part tells each part about its neighbours: as extra
rows that take part in the window and are dropped afterwards. A row's part
depends on the row alone, so results never depend on partitions or sampling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               part: Column, prev_name: str | None = "prev",
               next_name: str | None = "next") -> DataFrame:
    """Each row with ``value`` of the previous and next row of its group.

    Equivalent to lag/lead over Window.partitionBy(keys).orderBy(order).
    ``part`` must never decrease along the order. Rows that tie on the order
    must have equal values. ``value`` must be non-NULL, so a NULL result means
    the group ends there.
    """
    rows = df.withColumn(PART, part)
    entry = F.struct(*order, value)
    ends = rows.groupBy(*keys, PART).agg(F.min(entry).alias("_first"), F.max(entry).alias("_last"))
    along = Window.partitionBy(*keys).orderBy(PART)
    around = F.array_compact(F.array(F.lag("_last").over(along), F.lead("_first").over(along)))
    borders = (ends.select(*keys, PART, around.alias("_around"))
               .select(*keys, PART, F.inline("_around")).withColumn("_border", F.lit(True)))
    within = Window.partitionBy(*keys, PART).orderBy(*order)
    out = rows.withColumn("_border", F.lit(False)).unionByName(borders, allowMissingColumns=True)
    if prev_name:
        out = out.withColumn(prev_name, F.lag(value).over(within))
    if next_name:
        out = out.withColumn(next_name, F.lead(value).over(within))
    return out.where(~F.col("_border")).drop("_border", PART)


def ordered_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       parts: Mapping[str, tuple[Column, Column]],
                       name: str = "row_number") -> DataFrame:
    """row_number() over (partition by keys order by order), part by part.

    ``parts`` maps names of helper columns to their value and their sort
    expression; sorting by them must agree with ``order``. A part's numbers
    start after the row count of the parts before it.
    """
    rows = df.withColumns({part: column for part, (column, _) in parts.items()})
    before = (Window.partitionBy(*keys).orderBy(*[sort for _, sort in parts.values()])
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(*keys, *parts).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, *parts, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_step"),
                      F.lit(0).alias("_place")))
    within = (Window.partitionBy(*keys, *parts).orderBy("_place", *order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumns({"_step": F.lit(1).cast("long"), "_place": F.lit(1)})
            .unionByName(starts, allowMissingColumns=True)
            .withColumn(name, F.sum("_step").over(within).cast("int"))
            .where("_place = 1").drop("_step", "_place", *parts))
