"""Latest version per key, with conflicts.

Each candidate row carries an ordering (ingestion time first, then any
tie-breakers).  The latest version of a key is the row with the greatest
ordering; identical copies count once, and a key whose top rows differ is a
conflict.  One aggregation finds both: the minimum of (negated ordering,
values) and the maximum of (ordering, values) both pick top rows, and they
differ exactly when two distinct rows share the top ordering.  Rows are dealt
out by their key before the aggregation, so one copy of each is shuffled and
sorted once; aggregating first would sort whole input splits on disk and shuffle
both extremes, two copies of nearly every row.  Analyses that need a few of the
values name them, and only those travel.  Where the number of rows is known, they
are dealt out in pieces that a task can sort in memory, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Sorting and comparing whole feed rows takes up to 900 bytes each.
ROWS_PER_TASK = 250_000


@dataclass
class Versions:
    """current: one row per key with the winning values.  conflicts: keys whose
    differing rows tie at the top ordering, with that ordering's first part.
    retained: the rows that must be kept to merge further batches exactly:
    the top row of each key, or both extreme top rows of a conflict, with
    ``tied`` true on the rows of a conflict."""

    current: DataFrame
    conflicts: DataFrame
    retained: DataFrame


def latest_values(order: Sequence[Column], values: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate: the ``values`` of a group's latest row as a struct, NULL if its
    latest rows differ.  ``among`` limits it to the rows where it is true."""
    vals = F.struct(*values).alias("v")

    def row(order: Sequence[Column]) -> Column:
        whole = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], vals)
        return whole if among is None else F.when(among, whole)

    low, high = F.min(row([F.lit(0) - o for o in order])), F.max(row(order))
    return F.when(low["v"].eqNullSafe(high["v"]), high["v"])


def deal_out(rows: DataFrame, columns: Sequence[str], n_rows: int | None) -> DataFrame:
    """Rows with equal ``columns`` together, at most about ROWS_PER_TASK rows to a task."""
    pieces = -(-(n_rows or 0) // ROWS_PER_TASK)
    if pieces <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*columns)
    # Neighbouring rows are much alike: ranges keep them together, so that less is
    # shuffled than with hashed columns, the more so the more pieces there are.
    return rows.repartitionByRange(pieces, *columns)


def latest_versions(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], values: Sequence[str], dealt_by: Sequence[str] | None = None,
    wanted: Sequence[str] | None = None, n_rows: int | None = None,
) -> Versions:
    """Reduce ``rows`` to the latest version of each key.

    ``order`` are non-NULL integral columns, compared left to right; the
    greatest wins.  ``values`` are the columns of the winning row to keep.
    The aggregate sorts by ``key``, so its output is ordered by ``key`` as
    given: a leading partition column spares a partitioned write its sort.
    Rows are dealt out by ``dealt_by``, some columns of the key (all, if not
    given); later groupings that include these columns need no further shuffle.
    ``n_rows``, if known, bounds what a task has to sort.

    If only some of the values are ``wanted``, the results hold no others.  The
    rest still tells copies from conflicts, but a 64-bit hash of it is shuffled
    and compared in its place.
    """
    if wanted is not None:
        rest = [c for c in values if c not in key and c not in wanted]
        # Hashing skips NULLs, so it also takes in where they are.
        digest = F.xxhash64(*[part for c in rest for part in (F.col(c), F.col(c).isNull())])
        ranks = [o.alias(f"_rank{i}") for i, o in enumerate(order)]
        wanted = [c for c in wanted if c not in key]
        rows, order, values = rows.select(*key, *ranks, *wanted, digest.alias("_rest")), [F.col(f"_rank{i}") for i in range(len(order))], [*wanted, "_rest"]
    lo_order = [(F.lit(0) - o).alias(f"_o{i}") for i, o in enumerate(order)]
    hi_order = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    kept = [c for c in values if c not in key]
    # Key columns are equal within a group, so only the rest are compared.
    vals = F.struct(*[F.col(c) for c in kept]).alias("v")
    agg = deal_out(rows, dealt_by or key, n_rows).groupBy(*key).agg(
        F.min(F.struct(*lo_order, vals)).alias("_lo"),
        F.max(F.struct(*hi_order, vals)).alias("_hi"),
    )
    # The values are compared as one nested struct: a condition over each
    # field, renamed later, would make the optimizer derive a constraint per
    # combination of renamed fields.
    same = F.col("_lo.v").eqNullSafe(F.col("_hi.v"))
    current = agg.where(same).select(*key, *[F.col(f"_lo.v.{c}").alias(c) for c in kept])
    conflicts = agg.where(~same).select(*key, F.col("_hi._o0").alias("top_order"))
    both = F.array_distinct(
        F.array(
            F.struct(*[F.col(f"_lo.v.{c}").alias(c) for c in kept]),
            F.struct(*[F.col(f"_hi.v.{c}").alias(c) for c in kept]),
        )
    )
    retained = agg.select(*key, F.explode(both).alias("_r"), (~same).alias("tied")).select(
        *key, *[F.col(f"_r.{c}").alias(c) for c in kept], "tied"
    )
    return Versions(current=current, conflicts=conflicts, retained=retained)
