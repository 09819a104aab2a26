"""Running totals and joins that no task has to do alone where one key holds much of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ways to add up: the aggregate, and how two of its results combine.
SUM = (F.sum, Column.__add__)
XOR = (F.bit_xor, Column.bitwiseXOR)


def running(rows: DataFrame, group: list[str], part: Column, order: list[Column | str], way: tuple,
            **values: Column) -> DataFrame:
    """rows with one new column per value: its total from the group's first row to this one.

    A group is cut into parts.  The parts' own totals are added up first, so a
    part only has to know what comes before it, and no task handles a whole group.

    part is a whole number, never null, that doesn't fall in the group's order;
    order decides within a part.  Group columns must not be null.  rows is read
    twice, so it should be a stored table or cheap to make.
    """
    total, combined = way
    rows = rows.select("*", part.alias("_part"), *[c.alias(f"_value_{n}") for n, c in values.items()])
    keys = [*group, "_part"]
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys).agg(*[total(f"_value_{n}").alias(n) for n in values])
              .select(*keys, *[total(n).over(earlier).alias(f"_before_{n}") for n in values])
              .where(" or ".join(f"_before_{n} is not null" for n in values)))
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in rows.columns if c != "_part" and not c.startswith("_value_")]
    return rows.join(before, keys, "left").select(*kept, *[
        combined(F.coalesce(f"_before_{n}", F.lit(0)), total(f"_value_{n}").over(here)).alias(n) for n in values])


#: A key counts as busy when more than this share of the rows has it, so there are fewer busy keys than this.
BUSY_KEYS = 1000


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], uses: str, total: int) -> DataFrame:
    """rows joined with the columns of table, which has each of keys once; rows without a match go.

    The column `uses` of table says how many of the `total` rows have the key.
    Busy keys, fewer than BUSY_KEYS, are looked up by broadcast, so only the
    rest is shuffled by key.  uses itself isn't kept.
    """
    busy = F.col(uses) > total / BUSY_KEYS
    near = rows.join(F.broadcast(table.where(busy).drop(uses).withColumn("_found", F.lit(True))), keys, "left")
    new = [c for c in table.columns if c != uses and c not in keys]
    rest = near.where(F.col("_found").isNull()).drop("_found", *new).join(table.where(~busy).drop(uses), keys)
    return near.where("_found").drop("_found").unionByName(rest)
