"""Shards by a weighted hash tree of regions, racks and shards.

From the root, a document draws one exponential waiting time per child, hashed
from its id and the child's name and divided by the child's weight, and goes to
the earliest. A child's share is its weight's, and a document moves only if a
child whose weight grew wins it or one whose weight shrank loses it: nothing
moves between subtrees whose weights stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Region -> rack -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

RACK_SHARDS = 4
REGION_RACKS = 2
#: Documents numbered together; a shard has as many such blocks as it needs.
BLOCK_ROWS = 2048


def even_tree(shards: int) -> Tree:
    """Equal weights: four shards to a rack, two racks to a region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // RACK_SHARDS
        tree.setdefault(f"region-{rack // REGION_RACKS}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree and one more shard in a region of its own.

    No other subtree's weight changes, so rows move only into the new shard. A
    shard added to an existing rack would raise its rack's and region's weights
    too, and rows could move anywhere below that region.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: float | Mapping) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _descend(key: Column, path: str, node: Mapping) -> Column:
    live = {name: child for name, child in node.items() if _weight(child) > 0}
    if not live:
        raise ValueError(f"no child of {path or 'the tree'} has a positive weight")

    def wait(name, child) -> Column:
        # 52 hashed bits as a number above 0 and below 1.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return -F.log(u) / F.lit(_weight(child))

    draws = [F.struct(wait(name, child).alias("wait"), F.lit(i).alias("child")) for i, (name, child) in enumerate(live.items())]
    chosen = F.array_min(F.array(*draws))["child"]
    below = [_descend(key, f"{path}/{name}", child) if isinstance(child, Mapping) else F.lit(name) for name, child in live.items()]
    if not any(isinstance(child, Mapping) for child in live.values()):
        return F.element_at(F.array(*below), chosen + 1)
    out = F.when(chosen == 0, below[0])
    for i, column in enumerate(below[1:], 1):
        out = out.when(chosen == i, column)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number that the key's draws lead to; null keys share one shard."""
    return _descend(F.coalesce(key.cast("string"), F.lit("")), "", tree)


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", grown: Tree | None = None) -> DataFrame:
    """The rows with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers a shard's rows from 0 without gaps. Rows are numbered in
    blocks whose sizes are summed first, so no task holds a whole shard. Equal
    ids go to the same shard. ``grown_shard`` is the shard under ``grown``, or
    null without it. Columns of these names are replaced.
    """
    # The input stays together in one column, so its names cannot clash with those used here.
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    grown_shard = shard_of(F.col(id_col), grown) if grown else F.lit(None)
    placed = docs.select(row, shard_of(F.col(id_col), tree).cast("int").alias("shard"), grown_shard.cast("int").alias("grown_shard")).checkpoint()
    blocks = placed.count() // BLOCK_ROWS + 1
    # The block depends on every plain column, so repeated ids do not pile up either.
    plain = [F.col("row").getField(name) for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    placed = placed.withColumn("block", F.pmod(F.xxhash64(*plain, F.lit("block")), F.lit(blocks)))
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*plain))
    numbered = placed.withColumn("rank", rank).join(starts, ["shard", "block"])
    kept = [F.col("row").getField(name).alias(name) for name in docs.columns if name not in ("shard", "slot", "grown_shard")]
    return numbered.select(*kept, "shard", (F.col("start") + F.col("rank") - 1).alias("slot"), "grown_shard")
