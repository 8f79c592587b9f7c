"""Place rows in shards by descending a tree of regions, racks and shards with weighted hash draws.

Every node has room for some weight, which stays as it is when shards are added or
change.  At each level a key draws a number for every child from a hash, divided by
the child's room, and goes to the child with the least.  In the shard it reaches, it
stays with the chance that the shard's weight has of its room; else it descends
again with new draws.  So a shard gets rows in proportion to its weight.  If its
weight grows, it takes rows only into itself, and if it shrinks, it only gives rows
away; all other keys keep their way down.

Defined cases: a null key is a key like any other; equal keys share a shard, so
rows given twice stay together; a shard of weight 0 gets no rows; columns that have
a name of the result are replaced; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labour_analytics.llm.frames import fields, free_name, saved
from labour_analytics.llm.text_arrays import mixed

#: Region, then rack, then shard number, then its weight and the most it may grow to.
Nodes = Mapping[str, Mapping[str, Mapping[int, tuple[float, float]]]]

RACK_SHARDS = 4
REGION_RACKS = 2
#: Rows that are numbered in one go.
NUMBERED_TOGETHER = 100_000


class Tree:
    """The shards below each rack and the racks below each region, with their room."""

    def __init__(self, nodes: Nodes) -> None:
        self.nodes = nodes
        leaves = [(shard, weight, room) for racks in nodes.values() for shards in racks.values() for shard, (weight, room) in shards.items()]
        if not any(weight for _, weight, _ in leaves):
            raise ValueError("no shard has any weight")
        self.shares = {shard: weight / room for shard, weight, room in leaves}
        self.places = {shard: (region, rack) for region, racks in nodes.items() for rack, shards in racks.items() for shard in shards}

    def descend(self, hashes: np.ndarray) -> np.ndarray:
        """The shard of every key, given as a 64-bit hash."""
        shard = np.full(len(hashes), -1)
        left, attempt = np.arange(len(hashes)), 0
        while len(left):
            draws = mixed(hashes[left] + np.uint64(attempt))
            reached = self._down(draws, self.nodes, "")
            kinds, place = np.unique(reached, return_inverse=True)
            share = np.array([self.shares[s] for s in kinds.tolist()])[place]
            stays = _unit(draws, "stays") <= share
            shard[left[stays]] = reached[stays]
            left, attempt = left[~stays], attempt + 1
        return shard

    def _down(self, draws: np.ndarray, children: Mapping, path: str) -> np.ndarray:
        """The shard that each draw leads to below one node."""
        names = list(children)
        least = np.argmin([-np.log(_unit(draws, f"{path}/{name}")) / _room(children[name]) for name in names], axis=0)
        out = np.empty(len(draws), np.int64)
        for i, name in enumerate(names):
            here = np.flatnonzero(least == i)
            if len(here):
                out[here] = name if isinstance(children[name], tuple) else self._down(draws[here], children[name], f"{path}/{name}")
        return out


def _room(node: tuple[float, float] | Mapping) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_room, node.values()))


def _unit(draws: np.ndarray, path: str) -> np.ndarray:
    """A number above 0 and up to 1 for each draw at the node ``path``."""
    return ((mixed(draws ^ np.uint64(zlib.crc32(path.encode()) + 1)) >> np.uint64(11)) + np.uint64(1)) / float(1 << 53)


def even_tree(shards: int, most: int) -> Tree:
    """``shards`` shards of weight 1, four to a rack and two racks to a region, with room for ``most``."""
    nodes: dict[str, dict[str, dict[int, tuple[float, float]]]] = {}
    for shard in range(most):
        rack = shard // RACK_SHARDS
        nodes.setdefault(f"region-{rack // REGION_RACKS}", {}).setdefault(f"rack-{rack % REGION_RACKS}", {})[shard] = (float(shard < shards), 1.0)
    return Tree(nodes)


def numbered(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard, in the order of hashed parts and of ``key`` in each.

    A shard is numbered in parts of about ``NUMBERED_TOGETHER`` rows, so that no
    task has to hold or sort a whole shard.
    """
    part, before = free_name(rows, "part"), free_name(rows, "before")
    parts = 1 + rows.count() // NUMBERED_TOGETHER
    rows = rows.withColumn(part, F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("part")), F.lit(parts)).cast("int"))
    sizes = rows.groupBy(F.col(shard).alias("of_shard"), F.col(part).alias("of_part")).agg(F.count("*").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("of_shard").orderBy("of_part"))
    sizes = sizes.select("of_shard", "of_part", (upto - F.col("size")).alias(before))
    place = F.row_number().over(Window.partitionBy(shard, part).orderBy(key)) - 1
    joined = rows.withColumn(slot, place).join(sizes, (F.col(shard) == F.col("of_shard")) & (F.col(part) == F.col("of_part")))
    return joined.withColumn(slot, F.col(slot) + F.col(before)).drop(part, before, "of_shard", "of_part")


def place_rows(rows: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """``rows`` with their region, rack, shard and slot, and their shard in the ``grown`` tree."""
    found = fields(string="region rack", int="shard grown_shard") if grown else fields(string="region rack", int="shard")
    kept = rows.drop(*found.names, "slot")
    hashed, names = free_name(kept, "hash_of_key"), [*kept.columns, *found.names]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            shard = tree.descend(hashes)
            region, rack = zip(*map(tree.places.get, shard.tolist())) if len(shard) else ((), ())
            columns = [pa.array(region, pa.string()), pa.array(rack, pa.string()), pa.array(shard, pa.int32())]
            if grown:
                columns.append(pa.array(grown.descend(hashes), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    placed = kept.withColumn(hashed, F.xxhash64(F.col(key).cast("string"))).mapInArrow(place, StructType([*kept.schema.fields, *found.fields]))
    return numbered(saved(placed, "placed"), "shard", key)
