"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of cells. Each shard owns the cells that its virtual nodes fall on,
and a key belongs to the next virtual node clockwise. A shard takes keys up to its
capacity; further keys go on clockwise to the next shard with room. Only the keys that
overflow leave their home shard, so a new shard or new keys move few rows.

Keys are placed in ring order. The walk needs no rows, only the number of keys between
neighbouring virtual nodes, so it runs over ``shards * replicas`` counts at any table
size. Each row then finds its shard from its rank between two virtual nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACES = "array<struct<arc:int,first:bigint,last:bigint,shard:int,slot:bigint>>"

# For each arc in ring order, offer its keys to the shards met clockwise from it. ``free``
# is the room left in each shard; a place says which ranks of an arc went to which shard,
# and at which slot of the shard they begin.
WALK = f"""
aggregate(arcs, named_struct('free', capacity, 'places', cast(array() as {PLACES})),
  (ring, arc) -> aggregate(
    arc.route,
    named_struct('done', 0L, 'free', ring.free, 'places', ring.places),
    (s, shard) -> if(arc.n = s.done or s.free[shard] = 0, s, named_struct(
      'done', s.done + least(arc.n - s.done, s.free[shard]),
      'free', transform(s.free, (room, i) ->
        if(i = shard, room - least(arc.n - s.done, room), room)),
      'places', concat(s.places, array(named_struct(
        'arc', arc.arc, 'first', s.done, 'last', s.done + least(arc.n - s.done, s.free[shard]) - 1,
        'shard', shard, 'slot', capacity[shard] - s.free[shard]))))),
    s -> named_struct('free', s.free, 'places', s.places)),
  ring -> ring.places)
"""


def _ring(spark: SparkSession, shards: int, replicas: int, cells: int) -> DataFrame:
    """Each cell of the ring with the virtual node that serves it: cell, arc, home."""
    node = F.struct(F.col("cell").alias("arc"), F.col("shard").alias("home"))
    nodes = (
        spark.range(shards * replicas)
        .select(
            (F.col("id") / replicas).cast("int").alias("shard"),
            F.pmod(F.xxhash64((F.col("id") / replicas).cast("int"), F.col("id") % replicas), F.lit(cells))
            .cast("int")
            .alias("cell"),
        )
        .groupBy("cell")
        .agg(F.min("shard").alias("shard"))
        .withColumn("node", node)
    )
    # From the last cell back to the first, the latest node seen is the next one clockwise.
    # Cells beyond the last node belong to the first node of the ring.
    back = Window.orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(cells)
        .select(F.col("id").cast("int").alias("cell"))
        .join(nodes, "cell", "left")
        .select(
            "cell",
            F.coalesce(
                F.last("node", ignorenulls=True).over(back),
                F.last("node", ignorenulls=True).over(whole),
            ).alias("node"),
        )
        .select("cell", "node.arc", "node.home")
    )


def assign_shards(
    rows: DataFrame,
    key: str,
    shards: int = 8,
    slack: float = 0.0,
    replicas: int = 64,
    cells: int = 16384,
) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    With ``slack`` 0 the row counts of two shards differ by one at most. A positive slack
    lets a shard hold that share more than the mean, and moves fewer rows as keys come
    and go. Rows that repeat a key are rows of their own on one spot of the ring; a null
    key has a spot too. An empty table gives no rows. Columns named shard or slot are
    replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    # The caller's columns travel as one, so that their names cannot clash with those below.
    packed = F.struct(*[F.col(f"`{c}`") for c in sorted(kept)]) if kept else F.lit(None)
    rows = rows.select(F.col(key).alias("_ring_key"), packed.alias("_ring_row"))
    ring = _ring(spark, shards, replicas, cells)
    spot = F.pmod(F.xxhash64("_ring_key"), F.lit(cells)).cast("int")
    counts = rows.groupBy(spot.alias("cell")).agg(F.count("*").alias("n"))
    filled = ring.join(F.broadcast(counts), "cell", "left").fillna(0, ["n"])

    total = F.col("total")
    nodes = (
        filled.groupBy("arc", "home")
        .agg(F.sum("n").alias("n"))
        .agg(F.array_sort(F.collect_list(F.struct("arc", "home", "n"))).alias("arcs"), F.sum("n").alias("total"))
    )
    places = (
        nodes.withColumn("_homes", F.expr("transform(arcs, a -> a.home)"))
        .select(
            F.expr(
                "transform(arcs, (a, i) -> named_struct('arc', a.arc, 'n', a.n, 'route', array_distinct("
                "concat(slice(_homes, i + 1, size(_homes)), slice(_homes, 1, i)))))"
            ).alias("arcs"),
            "total",
        )
        .withColumn(
            "capacity",
            F.transform(
                F.sequence(F.lit(0), F.lit(shards - 1)),
                lambda shard: (
                    F.floor(total / shards) + F.when(shard < total % shards, 1).otherwise(0)
                    if slack == 0
                    else F.ceil(total * (1 + slack) / shards)
                ).cast("long"),
            ),
        )
        # The outer form keeps the planner from running the walk again as a filter.
        .select(F.inline_outer(F.expr(WALK)))
        .select(F.col("arc").alias("_ring_arc"), "first", "last", "shard", F.col("slot").alias("_ring_slot"))
    )
    before = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select(
        F.col("cell").alias("_ring_cell"),
        F.col("arc").alias("_ring_arc"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_ring_before"),
    )
    in_cell = Window.partitionBy("_ring_cell").orderBy(F.xxhash64("_ring_key"), "_ring_row")
    ranked = (
        rows.withColumn("_ring_cell", spot)
        .withColumn("_ring_rank", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(starts), "_ring_cell")
        .withColumn("_ring_rank", F.col("_ring_rank") + F.col("_ring_before"))
    )
    placed = ranked.join(F.broadcast(places), "_ring_arc").where(F.col("_ring_rank").between(F.col("first"), F.col("last")))
    return placed.select(
        *[F.col("_ring_row")[c].alias(c) for c in kept], "shard", (F.col("_ring_slot") + F.col("_ring_rank") - F.col("first")).alias("slot")
    )
