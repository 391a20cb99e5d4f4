"""Partition the pairwise comparisons within arbitrarily large blocks into cells of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import Store
from tillhouse.operators.frames import lookup_join


def assign_tiles(
    members: DataFrame,
    tile_size: int,
    meetings: Sequence[Sequence[int]] = ((0,),),
    complete: bool = True,
) -> DataFrame:
    """Assign each row of ``members`` (``block``, ``member``, ``kind``, ...) a ``tile`` and replicate it per ``cell``.

    Within a block, members of each kind are hash-partitioned into tiles of about ``tile_size`` rows. A cell is a pair
    of tiles, or a tile paired with itself. ``meetings[k]`` lists the kinds that kind ``k`` must be compared with. Each
    required pair of members appears on opposite sides of exactly one cell. If ``complete`` is False, each tile is
    paired only with itself.
    """
    num_kinds = len(meetings)
    tile_counts = [
        F.ceil(F.count_if(F.col("kind") == kind) / tile_size).cast("int")
        for kind in range(num_kinds)
    ]
    blocks = members.groupBy("block").agg(
        F.array(*tile_counts).alias("tiles"), F.count("*").alias("in_block")
    )
    return _assign_cells(
        lookup_join(
            members, blocks.filter("in_block > 1").drop("in_block"), "block", "inner"
        ),
        meetings,
        complete,
    )


def tile_skewed_blocks(members: DataFrame, tile_size: int, store: Store) -> DataFrame:
    """Assign tiles like ``assign_tiles``, for members of a single kind where most blocks fit in one tile.

    Only oversized blocks go into the lookup table. If it is small enough to broadcast, ``members`` is not shuffled.
    """
    skewed_blocks = store(
        members.groupBy("block").count().filter(F.col("count") > tile_size)
    )
    tile_counts = F.array(F.ceil(F.coalesce("count", F.lit(1)) / tile_size).cast("int"))
    members_with_counts = lookup_join(members, skewed_blocks, "block").withColumns(
        {"tiles": tile_counts, "kind": F.lit(0)}
    )
    return _assign_cells(members_with_counts.drop("count"), ((0,),), complete=True)


def _assign_cells(
    members: DataFrame, meetings: Sequence[Sequence[int]], complete: bool
) -> DataFrame:
    num_kinds = len(meetings)

    def get_tile_ids(kind: int) -> Column:
        return F.transform(
            F.array_repeat(F.lit(kind), F.col("tiles")[kind]),
            lambda tile_kind, i: i * num_kinds + tile_kind,
        )

    tile_index = F.pmod(
        F.xxhash64("member", "block"), F.col("tiles")[F.col("kind")]
    ).cast("int")
    members = members.withColumn("tile", tile_index * num_kinds + F.col("kind"))
    partner_tiles = [
        F.when(F.col("kind") == kind, F.concat(*map(get_tile_ids, partner_kinds)))
        for kind, partner_kinds in enumerate(meetings)
    ]
    members = members.withColumn(
        "partner", F.explode(F.coalesce(*partner_tiles)) if complete else F.col("tile")
    )
    cell = F.struct(
        "block",
        F.least("tile", "partner").alias("low"),
        F.greatest("tile", "partner").alias("high"),
    )
    return members.withColumn("cell", cell).drop("block", "kind", "tiles", "partner")


def group_by_cell(tiled_members: DataFrame) -> DataFrame:
    """Return one row per cell with at least two ``members``; ``one_tile`` flags a tile paired with itself.

    Cells are sorted within each partition so that a retried task processes them in the same order.
    """
    member = F.struct(*tiled_members.drop("cell").columns)
    # Map-side aggregation would not reduce the shuffle, since a cell's members are spread across partitions.
    grouped = (
        tiled_members.repartition("cell")
        .groupBy("cell")
        .agg(F.collect_list(member).alias("members"))
    )
    sorted_cells = grouped.filter("size(members) > 1").sortWithinPartitions("cell")
    return sorted_cells.selectExpr("cell.low = cell.high AS one_tile", "members")
