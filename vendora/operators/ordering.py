"""Ordered computations that stay parallel: running sums, positions, neighbours.

A window with only ``ORDER BY`` (no ``PARTITION BY``) moves every row into a
single task, and a window partitioned by a skewed key puts the hot key's rows
in one task.  The operators here work in two levels instead:

1. ``repartitionByRange`` on the full sort key cuts the rows into ``blocks``
   contiguous ranges of roughly equal size (Spark samples the key to choose
   the bounds).  A hot group is spread over as many blocks as its rows need,
   because the order columns inside the group split it further.
2. Inside each block an ordinary window (partitioned by block, and group)
   computes local running values.  Plain numbering without groups needs no
   window at all: the checkpointed blocks are sorted inside, so a row's
   position in its partition is its local number.
3. One small row per block (its totals and its last group) is turned into
   per-block offsets with a window over at most ``blocks`` rows, broadcast
   back, and added to the local values.

The block-tagged rows are checkpointed once (see ``with_blocks``) because the
local and the summary branches must agree on which block each row is in.

What is broadcast is one row per block, so its size is bounded by the block
count, never by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..sources.workspace import materialize

BLOCK = "_blk"
_GROUP = "_grp"


def default_blocks(df: DataFrame) -> int:
    """One block per shuffle partition of the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_blocks(df: DataFrame, sort_keys: Sequence, blocks: int | None = None) -> DataFrame:
    """Range-partition rows on the sort keys and tag each row with its block number.

    The range bounds come from a sample whose seed depends on the plan, so two
    evaluations of the same partitioning may cut the rows differently.  The
    tagged rows are therefore checkpointed once into the session's checkpoint
    folder: every later branch (local windows, per-block summaries) reads the
    same block assignment, and a lost executor re-reads the checkpoint instead
    of re-sampling.
    """
    n = blocks or default_blocks(df)
    keys = [_col(k) for k in sort_keys]
    tagged = df.repartitionByRange(n, *keys).withColumn(BLOCK, F.spark_partition_id())
    return materialize(tagged)


def prefix_sums(df: DataFrame, order: Sequence, values: Mapping[str, Column],
                partition_by: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Add inclusive running sums of each value, in ``order`` within each group.

    ``values`` maps an output name to a numeric Column.  Each output is the sum
    of the non-NULL values of this and all earlier rows of the group; it is
    NULL while all of them are NULL, as ``SUM() OVER (ROWS UNBOUNDED
    PRECEDING)`` is.  ``order`` must make rows unique within a group when the
    result should not depend on how ties fall.
    """
    groups = list(partition_by)
    order_cols = [_col(c) for c in order]
    sort_keys = [F.col(g) for g in groups] + order_cols
    names = list(values)
    base = df.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    if groups:
        base = base.withColumn(_GROUP, F.struct(*[F.col(g) for g in groups]))
    ranged = with_blocks(base, sort_keys, blocks)

    local_w = (W.partitionBy(BLOCK, *groups).orderBy(*order_cols)
               .rowsBetween(W.unboundedPreceding, W.currentRow))
    local = ranged.select(
        "*",
        *[F.sum(f"_v_{n}").over(local_w).alias(f"_ls_{n}") for n in names],
        *[F.count(f"_v_{n}").over(local_w).alias(f"_lc_{n}") for n in names],
    )

    offsets = _block_offsets(ranged, names, bool(groups))
    joined = local.join(F.broadcast(offsets), BLOCK, "left")
    if groups:
        continues = F.col(_GROUP).eqNullSafe(F.col("_first_grp"))
    else:
        continues = F.lit(True)
    outputs = {}
    for n in names:
        off_s = F.when(continues, F.col(f"_os_{n}"))
        off_c = F.coalesce(F.when(continues, F.col(f"_oc_{n}")), F.lit(0))
        total_c = F.col(f"_lc_{n}") + off_c
        outputs[n] = F.when(
            total_c > 0,
            F.coalesce(F.col(f"_ls_{n}"), F.lit(0)) + F.coalesce(off_s, F.lit(0)),
        )
    result = joined.withColumns(outputs)
    helper = [c for c in result.columns if c.startswith("_") and c not in df.columns]
    return result.drop(*helper)


def _block_offsets(ranged: DataFrame, names: list[str], grouped: bool) -> DataFrame:
    """Per block: sums and non-NULL counts of all earlier rows that continue into it.

    Without groups every earlier row counts.  With groups only the rows of the
    block's first group that lie in earlier blocks count; since rows are sorted
    by group first, those are the trailing rows of the preceding blocks.
    """
    order_w = W.orderBy(BLOCK)
    if not grouped:
        per_block = ranged.groupBy(BLOCK).agg(
            *[F.sum(f"_v_{n}").alias(f"_bs_{n}") for n in names],
            *[F.count(f"_v_{n}").alias(f"_bc_{n}") for n in names],
        )
        # One row per block: a window over at most ``blocks`` rows.
        before = order_w.rowsBetween(W.unboundedPreceding, -1)
        return per_block.select(
            BLOCK,
            *[F.sum(f"_bs_{n}").over(before).alias(f"_os_{n}") for n in names],
            *[F.sum(f"_bc_{n}").over(before).alias(f"_oc_{n}") for n in names],
        )

    bounds = ranged.groupBy(BLOCK).agg(
        F.min(_GROUP).alias("_first_grp"), F.max(_GROUP).alias("_last_grp")
    )
    tail = (
        ranged.join(F.broadcast(bounds), BLOCK)
        .where(F.col(_GROUP).eqNullSafe(F.col("_last_grp")))
        .groupBy(BLOCK, "_first_grp", "_last_grp")
        .agg(*[F.sum(f"_v_{n}").alias(f"_ts_{n}") for n in names],
             *[F.count(f"_v_{n}").alias(f"_tc_{n}") for n in names])
    )
    # Running totals of each group's trailing rows across consecutive blocks.
    run_w = W.partitionBy("_last_grp").orderBy(BLOCK).rowsBetween(W.unboundedPreceding, 0)
    tail = tail.select(
        BLOCK, "_first_grp", "_last_grp",
        *[F.sum(f"_ts_{n}").over(run_w).alias(f"_rs_{n}") for n in names],
        *[F.sum(f"_tc_{n}").over(run_w).alias(f"_rc_{n}") for n in names],
    )
    prev_group = F.lag("_last_grp").over(order_w)
    carries = prev_group.eqNullSafe(F.col("_first_grp")) & prev_group.isNotNull()
    return tail.select(
        BLOCK, "_first_grp",
        *[F.when(carries, F.lag(f"_rs_{n}").over(order_w)).alias(f"_os_{n}") for n in names],
        *[F.when(carries, F.lag(f"_rc_{n}").over(order_w)).alias(f"_oc_{n}") for n in names],
    )


def sequence_numbers(df: DataFrame, order: Sequence, out: str = "seq",
                     partition_by: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """1, 2, 3... in ``order`` within each group (globally without groups).

    Without groups no window is needed: the checkpointed blocks are sorted
    inside, so a row's position in its block is its place in the partition
    (``monotonically_increasing_id`` holds the partition in its upper bits
    and the row's index in the lower 33), and one count per block gives the
    offsets.  ``order`` must be unique for the numbering to be stable.
    """
    if partition_by:
        return prefix_sums(df, order, {out: F.lit(1)}, partition_by, blocks) \
            .withColumn(out, F.col(out).cast("long"))
    order_cols = [_col(c) for c in order]
    n = blocks or default_blocks(df)
    tagged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols) \
        .withColumn(BLOCK, F.spark_partition_id())
    ranged = materialize(tagged)
    in_block = F.monotonically_increasing_id() - F.shiftleft(F.col(BLOCK).cast("long"), 33) + 1
    local = ranged.withColumn("_rn", in_block)
    counts = ranged.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    before = W.orderBy(BLOCK).rowsBetween(W.unboundedPreceding, -1)
    # One row per block: a window over at most ``blocks`` rows.
    starts = counts.select(BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = local.join(F.broadcast(starts), BLOCK).withColumn(
        out, (F.col("_start") + F.col("_rn")).cast("long"))
    return numbered.drop(BLOCK, "_rn", "_start")


def neighbours(df: DataFrame, order: Sequence, value: str, lags: Sequence[int] = (1,),
               leads: Sequence[int] = (), blocks: int | None = None,
               prefix: str = "") -> DataFrame:
    """Add ``lag_k`` / ``lead_k`` columns of ``value`` in one global order.

    Inside a block the values come from an ordinary lag/lead window.  Rows near
    a block edge look their neighbour up in a broadcast table of edge rows: the
    first ``max(leads)`` and last ``max(lags)`` rows of every block, keyed by
    global position.  That table has at most ``blocks * (max lag + max lead)``
    rows.
    """
    max_lag = max(lags, default=0)
    max_lead = max(leads, default=0)
    order_cols = [_col(c) for c in order]
    ranged = with_blocks(df, order_cols, blocks)
    w = W.partitionBy(BLOCK).orderBy(*order_cols)
    whole = W.partitionBy(BLOCK)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_cnt"),
        *[F.lag(value, k).over(w).alias(f"_lag{k}") for k in lags],
        *[F.lead(value, k).over(w).alias(f"_lead{k}") for k in leads],
    )
    per_block = ranged.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    starts = per_block.select(
        BLOCK,
        F.coalesce(F.sum("_n").over(W.orderBy(BLOCK).rowsBetween(W.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
    )
    positioned = local.join(F.broadcast(starts), BLOCK).withColumn(
        "_pos", F.col("_start") + F.col("_rn")
    )
    edges = positioned.where(
        (F.col("_rn") <= max_lead) | (F.col("_rn") > F.col("_cnt") - max_lag)
    ).select(F.col("_pos").alias("_epos"), F.col(value).alias("_eval"))
    edges = F.broadcast(edges)

    result = positioned
    for k in lags:
        e = edges.select(F.col("_epos").alias(f"_ep_lag{k}"), F.col("_eval").alias(f"_ev_lag{k}"))
        result = result.join(e, F.col("_pos") - k == F.col(f"_ep_lag{k}"), "left")
        result = result.withColumn(
            f"{prefix}lag_{k}",
            F.when(F.col("_rn") > k, F.col(f"_lag{k}")).otherwise(F.col(f"_ev_lag{k}")),
        )
    for k in leads:
        e = edges.select(F.col("_epos").alias(f"_ep_lead{k}"),
                         F.col("_eval").alias(f"_ev_lead{k}"))
        result = result.join(e, F.col("_pos") + k == F.col(f"_ep_lead{k}"), "left")
        result = result.withColumn(
            f"{prefix}lead_{k}",
            F.when(F.col("_rn") + k <= F.col("_cnt"), F.col(f"_lead{k}"))
            .otherwise(F.col(f"_ev_lead{k}")),
        )
    helper = [c for c in result.columns if c.startswith("_") and c not in df.columns]
    return result.drop(*helper)


def last_known(df: DataFrame, order: Sequence, value: Column, out: str,
               partition_by: Sequence[str], blocks: int | None = None) -> DataFrame:
    """Add the latest non-NULL ``value`` of this and all earlier rows of the group.

    Every block's latest value travels with its group; a row that finds none in
    its own block takes the latest one of the blocks before, if that belongs to its
    group.  ``order`` must be unique among rows that have a value.
    """
    groups = list(partition_by)
    order_cols = [_col(c) for c in order]
    ranged = with_blocks(df.withColumns({"_v": value, _GROUP: F.struct(*groups)}),
                         [F.col(g) for g in groups] + order_cols, blocks)
    local = (W.partitionBy(BLOCK, *groups).orderBy(*order_cols)
             .rowsBetween(W.unboundedPreceding, W.currentRow))
    newest = F.max(F.when(F.col("_v").isNotNull(),
                          F.struct(F.col(_GROUP), *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                                   F.col("_v"))))
    before = W.orderBy(BLOCK).rowsBetween(W.unboundedPreceding, -1)
    # One row per block: a window over at most ``blocks`` rows.
    carried = ranged.groupBy(BLOCK).agg(newest.alias("_seen")).select(
        BLOCK, F.last("_seen", ignorenulls=True).over(before).alias("_seen"))
    found = ranged.withColumn("_here", F.last("_v", ignorenulls=True).over(local)) \
        .join(F.broadcast(carried), BLOCK)
    same_group = F.col("_seen")[_GROUP].eqNullSafe(F.col(_GROUP))
    return found.withColumn(out, F.coalesce("_here", F.when(same_group, F.col("_seen")["_v"]))) \
        .select(*df.columns, out)
