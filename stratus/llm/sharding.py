"""Placing documents on shards by descending a weighted hash tree.

The tree has regions, racks and shards. At each level every child draws
a number from the document's key and the child's name, scaled by the
child's weight, and the best draw wins. A draw depends on nothing but
key, name and weight: when a weight changes, documents move only into or
out of that subtree, and the rest stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.running import running_total
from stratus.llm.shared import settle

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 2
SHARDS = 16


def even_tree(shards: int) -> Tree:
    """A tree of equal shards, filled rack by rack and region by region; to add shards later, see :func:`grown_tree`."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region-{rack // RACKS_PER_REGION}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def grown_tree(tree: Tree, shard: int) -> Tree:
    """``tree`` with a further shard in a region of its own.

    No weight inside the old regions changes, so the new shard takes
    documents from all of them and none moves between old shards.
    """
    region = f"region-of-{shard}"
    if region in tree or any(shard in shards for racks in tree.values() for shards in racks.values()):
        raise ValueError(f"the tree has shard {shard} already")
    return {**tree, region: {f"rack-of-{shard}": {shard: 1.0}}}


def best_draw(key: Column, children: dict[str, float], then: dict[str, Column]) -> Column:
    """The value in ``then`` of the child that wins the weighted draw for ``key``."""
    if len(children) == 1:
        return then[next(iter(children))]
    # -ln(u) / weight: the least of these falls on each child in proportion to its weight.
    uniform = lambda name: (F.pmod(F.xxhash64(key, F.lit(name)), F.lit(1 << 52)) + F.lit(1)) / F.lit(float(1 << 52))
    draws = F.array_min(F.array(*(
        F.struct((-F.log(uniform(name)) / F.lit(weight)).alias("draw"), F.lit(place).alias("place"))
        for place, (name, weight) in enumerate(children.items()))))
    place = draws["place"]
    chosen = None
    for at, name in enumerate(children):
        chosen = F.when(place == at, then[name]) if chosen is None else chosen.when(place == at, then[name])
    return chosen


def tree_shard(key: Column, tree: Tree) -> Column:
    """The shard of a key. Children of weight 0 get nothing; a null key is a key like any other."""
    regions, region_then = {}, {}
    for region, racks in tree.items():
        rack_weights, rack_then = {}, {}
        for rack, shards in racks.items():
            live = {f"{region}/{rack}/{shard}": float(weight) for shard, weight in shards.items() if weight > 0}
            if live:
                rack_weights[f"{region}/{rack}"] = sum(live.values())
                rack_then[f"{region}/{rack}"] = best_draw(
                    key, live, {name: F.lit(int(name.rsplit("/", 1)[1])) for name in live})
        if rack_weights:
            regions[region] = sum(rack_weights.values())
            region_then[region] = best_draw(key, rack_weights, rack_then)
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    return best_draw(key, regions, region_then)


def place_documents(documents: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """All rows and columns of ``documents`` with ``shard`` added; a column of that name is replaced."""
    return documents.withColumn("shard", tree_shard(F.col(f"`{key}`"), tree))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 16, its place there, and its shard once a seventeenth is added.

    The new shard opens a region of its own, so it only takes documents.
    """
    text = F.col("text")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    placed = settle(place_documents(documents, even_tree(SHARDS)).withColumn("_one", F.lit(1)))
    return running_total(placed, "shard", "_one", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        tree_shard(F.col("doc_id"), grown_tree(even_tree(SHARDS), SHARDS)).alias("grown_shard"))
