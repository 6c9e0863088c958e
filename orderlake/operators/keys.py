"""Key continuation: number new rows after the highest existing key.

Keys must be dense (m+1 ... m+n), unique, and ordered by a grouping column
(smaller delivery_id, smaller keys).  A global ``row_number()`` would pull
every row into one task, so numbering is done with per-group offsets:

0. the highest existing key is one aggregated scalar;
1. rows get a stable line id and are written out, so a recomputed task
   cannot renumber them;
2. rows are counted per (group, source partition) - a small table - and a
   running sum over it gives each block its first key;
3. inside a block (bounded by one input partition) ``row_number`` adds the
   position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.warehouse import Warehouse


def continue_keys(existing_keys: DataFrame, rows: DataFrame, group_col: str, key_name: str,
                  scratch: Warehouse) -> DataFrame:
    """``rows`` with a new ``key_name`` continuing after max(existing_keys), 0 if there are none."""
    top = existing_keys.agg(F.coalesce(F.max(existing_keys.columns[0]), F.lit(0)).alias("m")).first()["m"]
    scratch.write("scratch", "key_rows",
                  rows.withColumn("_line", F.monotonically_increasing_id())
                  .withColumn("_block", F.shiftright("_line", 33)))
    staged = scratch.read("scratch", "key_rows")
    blocks = staged.groupBy(group_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(group_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    in_block = Window.partitionBy(group_col, "_block").orderBy("_line")
    return (staged.join(offsets.select(group_col, "_block", "_offset"), [group_col, "_block"])
            .withColumn(key_name, (F.lit(top) + F.col("_offset") + F.row_number().over(in_block)).cast("bigint"))
            .drop("_line", "_block", "_offset", "_n"))
