"""Distributed global order: places and running sums without one partition.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task. Here
Spark first deals the rows out by range, so that tasks hold consecutive stretches
of the order. Each stretch is numbered on its own, and the count and sum of all
stretches before it are added. Ranges run over the value and its tie-break, so a
value that most rows share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def ordered_scan(df: DataFrame, order_col: str, tiebreak: Sequence[str] = (), *,
                 descending: bool = False, groups: Sequence[str] = (), value: str | None = None) -> DataFrame:
    """Add ``pos`` (1-based place within its group), ``group_n`` and, when
    ``value`` is given, ``run_sum`` (running sum through this row) and
    ``group_sum``.

    Order is ``order_col`` (descending when asked) then ``tiebreak``
    ascending; together they must tell rows of a group apart and not be NULL.
    ``groups`` may be any number of groups of any size. The rows are stored
    once with the number of their stretch, so that every pass sees the same
    ones.
    """
    groups = list(groups)
    order = [F.desc(order_col) if descending else F.asc(order_col), *map(F.asc, tiebreak)]
    ranged = materialize(df.repartitionByRange(*map(F.asc, groups), *order).withColumn("_stretch", F.spark_partition_id()))

    sums = {"_n": F.count("*")} | ({"_s": F.sum(value)} if value else {})
    stretches = ranged.groupBy(*groups, "_stretch").agg(*(total.alias(name) for name, total in sums.items()))
    earlier = Window.partitionBy(*groups).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*groups)
    offsets = stretches.select(*groups, "_stretch", *(
        column for name in sums for column in (
            F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before"), F.sum(name).over(group).alias(f"{name}_all"))))

    within = Window.partitionBy(*groups, "_stretch").orderBy(*order)
    out = ranged.join(offsets, [*groups, "_stretch"]).withColumns(
        {"pos": F.col("_n_before") + F.row_number().over(within), "group_n": F.col("_n_all")})
    if value:
        running = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumns({"run_sum": F.col("_s_before") + running, "group_sum": F.col("_s_all")})
    return out.drop("_stretch", *(f"{name}_{part}" for name in sums for part in ("before", "all")))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    groups: Sequence[str] = (), extra: dict | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group (0-based place ``(n - 1) * q``).

    Equal values are counted first, so a common value is one row, and the
    two values around each place are read off their running counts. Returns one
    row per group with ``n`` and one double column per name in ``probs``;
    NULL-valued rows are skipped. ``extra`` maps further output names to
    aggregate functions of the value column (mean, deviation, ...).
    """
    groups = list(groups)
    values = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    if extra:
        values = materialize(values)
    counted = ordered_scan(values.groupBy(*groups, "_v").agg(F.count("*").alias("_c")), "_v", groups=groups, value="_c")
    places = {name: (F.col("group_sum") - 1) * F.lit(q) for name, q in probs.items()}
    at = lambda place: F.max(F.when((F.col("run_sum") - F.col("_c") <= place) & (place < F.col("run_sum")), F.col("_v")))
    picked = counted.groupBy(*groups).agg(
        F.max("group_sum").alias("n"),
        *(column for name, h in places.items() for column in (
            at(F.floor(h)).alias(f"_{name}_lo"), at(F.ceil(h)).alias(f"_{name}_hi"), F.max(h - F.floor(h)).alias(f"_{name}_f"))))
    if extra:
        more = values.groupBy(*groups).agg(*(aggregate("_v").alias(name) for name, aggregate in extra.items()))
        picked = picked.join(more, groups) if groups else picked.crossJoin(F.broadcast(more))
    between = lambda name: F.col(f"_{name}_lo") + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))
    return picked.select(*groups, "n", *(extra or ()), *(between(name).alias(name) for name in probs))
