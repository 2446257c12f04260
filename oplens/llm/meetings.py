"""Who meets whom in lists of any length, split into blocks that fit a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In a list, equals meet each other, and hosts meet guests.
EQUAL, HOST, GUEST = range(3)


def meetings(lists: DataFrame, size: int) -> DataFrame:
    """Add ``block``, ``x`` and ``y`` to rows with a ``list`` and a ``role``, once for each block that a row has to meet.

    Rows with equal list, x and y meet, about ``size`` of each side. Every two
    equals are in different blocks or meet where x is y. Rows that meet nobody
    are left out. ``lists`` also needs a ``key`` that tells its rows apart.
    """
    roles = {r: F.ceil(F.count_if(F.col("role") == r) / size).cast("int").alias(f"blocks{r}") for r in (EQUAL, HOST, GUEST)}
    sizes = lists.groupBy("list").agg(F.count_if(F.col("role") == EQUAL).alias("equals"), *roles.values()).where(
        f"equals > 1 OR blocks{HOST} > 0 AND blocks{GUEST} > 0")
    equal, host = F.col("role") == EQUAL, F.col("role") == HOST
    mine = F.when(equal, F.col(f"blocks{EQUAL}")).when(host, F.col(f"blocks{HOST}")).otherwise(F.col(f"blocks{GUEST}"))
    theirs = F.when(equal, F.col(f"blocks{EQUAL}")).when(host, F.col(f"blocks{GUEST}")).otherwise(F.col(f"blocks{HOST}"))
    return (lists.join(sizes, "list").withColumn("block", F.pmod(F.hash("key"), mine)).where(theirs > 0)
            .withColumn("with", F.explode(F.sequence(F.lit(0), theirs - 1)))
            .select(*lists.columns, "block",
                    F.when(equal, F.least("block", "with")).when(host, F.col("block")).otherwise(F.col("with")).alias("x"),
                    F.when(equal, F.greatest("block", "with")).when(host, F.col("with")).otherwise(F.col("block")).alias("y")))
