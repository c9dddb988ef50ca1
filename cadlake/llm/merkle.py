"""A manifest of a corpus: one root digest, and for each row a proof that it belongs to it.

Each row becomes a leaf, the SHA-256 digest of its columns. The leaves of a
source, in the order of their ids, form a tree in which every three neighbours
have one parent; the sources' roots form another tree above them. Whoever holds
the root can check a row with the row and its proof alone.

Trees are built in blocks of 2,187 nodes, seven levels at a time, so no task
holds a whole source. A parent keeps a copy of its hash state from before each
of its children. A changed leaf is folded to the root from there: the state is
resumed, and only the new digest and the siblings to its right are hashed.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from cadlake.llm import jobs

FANOUT = 3
# Levels that are folded in one task.
HEIGHT = 7
BLOCK = FANOUT ** HEIGHT

NODE = "tree string, position bigint, size bigint, digest string"
PATH = "tree string, position bigint, before array<string>, after array<string>, subroot string"


def leaf_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of some columns: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels_above(nodes: int) -> int:
    """Levels between some neighbouring nodes and the one root over them."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


class Block:
    """The tree over some neighbouring nodes, with the hash states its parents keep."""

    def __init__(self, digests: list[bytes], levels: int):
        self.levels = []
        for _ in range(levels):
            states, parents = [], []
            for first in range(0, len(digests), FANOUT):
                state = sha256()
                for child in digests[first:first + FANOUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((digests, states))
            digests = parents
        self.root = digests[0]

    def siblings(self, place: int) -> tuple[list[str], list[str]]:
        """What stands before and after a node and its ancestors, from the lowest level up."""
        before, after = [], []
        for digests, _ in self.levels:
            first = place - place % FANOUT
            before.append(b"".join(digests[first:place]).decode())
            after.append(b"".join(digests[place + 1:first + FANOUT]).decode())
            place //= FANOUT
        return before, after

    def folded(self, place: int, digest: bytes) -> bytes:
        """The block's root if the node at ``place`` were ``digest``."""
        for digests, states in self.levels:
            state = states[place].copy()
            state.update(digest)
            state.update(b"".join(digests[place + 1:place - place % FANOUT + FANOUT]))
            digest = state.hexdigest().encode()
            place //= FANOUT
        return digest


class Ancestors:
    """The parents above a block, each with its hash state from before the child below."""

    def __init__(self, before: list[str], after: list[str]):
        self.parents = [(sha256(b.encode()), a.encode()) for b, a in zip(before, after)]

    def folded(self, digest: bytes) -> bytes:
        for held, after in self.parents:
            state = held.copy()
            state.update(digest)
            state.update(after)
            digest = state.hexdigest().encode()
        return digest


def _block(nodes: pa.Table) -> tuple[pa.Table, Block]:
    """The nodes of one block in order, and the tree over them."""
    nodes = nodes.sort_by("position")
    size = nodes["size"][0].as_py()
    return nodes, Block([d.encode() for d in nodes["digest"].to_pylist()], HEIGHT if size > BLOCK else levels_above(size))


def _above(path: pa.Table) -> dict:
    return path.to_pylist()[0] if path.num_rows else {"before": [], "after": [], "subroot": None}


def _parents(nodes: pa.Table) -> pa.Table:
    nodes, block = _block(nodes)
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // BLOCK],
                     "size": [-(-nodes["size"][0].as_py() // BLOCK)], "digest": [block.root.decode()]})


def _paths(nodes: pa.Table, path: pa.Table) -> pa.Table:
    nodes, block = _block(nodes)
    above = _above(path)
    sides = [block.siblings(k) for k in range(len(nodes))]
    return pa.table({"tree": nodes["tree"], "position": nodes["position"],
                     "before": pa.array([b + above["before"] for b, _ in sides], pa.list_(pa.string())),
                     "after": pa.array([a + above["after"] for _, a in sides], pa.list_(pa.string())),
                     "subroot": pa.array([above["subroot"]] * len(nodes), pa.string())})


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted across the cluster; a row's position is its place in its
    partition plus the tree's rows in earlier partitions.
    """
    rows = jobs.stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, their blocks' roots, those blocks' roots and so on, up to one node a tree."""
    floors = [nodes.select("tree", "position", "size", "digest")]
    while (floors[-1].agg(F.max("size")).first()[0] or 0) > 1:
        floors.append(jobs.stored(_blocks(floors[-1]).applyInArrow(_parents, NODE), "merkle-nodes"))
    return floors


def _paths_down(floors: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The ways from the nodes of the lowest floor to the root, given those from the top floor's parents."""
    for nodes in reversed(floors):
        paths = jobs.stored(_blocks(nodes).cogroup(paths.groupBy("tree", "position")).applyInArrow(_paths, PATH),
                            "merkle-paths")
    return paths


def manifest(leaves: DataFrame, with_proofs: bool = False) -> DataFrame:
    """Roots and checks for ``leaves`` (``id``, ``source``, ``leaf`` and ``claimed``).

    ``leaf`` is the digest of a row when the manifest is made, ``claimed`` that
    of the row to check. Adds ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (digest of the siblings on the way up, from left to right,
    level by level) and ``folded_root``, the root that ``claimed`` leads to. With
    ``with_proofs`` the siblings themselves follow, in ``before`` and ``after``.

    Sources are ordered as text, null first. Rows with one id are ordered by
    their leaf. An empty table gives no rows.
    """
    jobs.python_ready(leaves)
    rows = _in_order(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                     .withColumnRenamed("leaf", "digest"), "id", "digest")
    floors = _floors(rows)
    tops = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = jobs.stored(_in_order(tops, "name"), "merkle-sources")
    above = _paths_down(_floors(sources), leaves.sparkSession.createDataFrame([], PATH))
    above = sources.join(above.drop("tree"), "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after", F.col("digest").alias("subroot"))
    paths = _paths_down(floors[1:], above)

    def checked(nodes: pa.Table, path: pa.Table) -> pa.Table:
        nodes, block = _block(nodes)
        above = _above(path)
        ancestors = Ancestors(above["before"], above["after"])
        root = ancestors.folded(block.root).decode()
        proofs, folded, befores, afters = [], [], [], []
        upper = [b + a for b, a in zip(above["before"], above["after"])]
        for k, claimed in enumerate(nodes["claimed"].to_pylist()):
            before, after = block.siblings(k)
            proofs.append(sha256("".join([b + a for b, a in zip(before, after)] + upper).encode()).hexdigest())
            folded.append(ancestors.folded(block.folded(k, claimed.encode())).decode())
            if with_proofs:
                befores.append(before + above["before"])
                afters.append(after + above["after"])
        out = {"id": nodes["id"], "leaf": nodes["digest"], "subroot": pa.array([above["subroot"]] * len(nodes), pa.string()),
               "root": [root] * len(nodes), "proof_sha256": proofs, "folded_root": folded}
        if with_proofs:
            out |= {"before": pa.array(befores, pa.list_(pa.string())), "after": pa.array(afters, pa.list_(pa.string()))}
        return pa.table(out)

    schema = (f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string") + (", before array<string>, after array<string>" if with_proofs else "")
    return _blocks(rows).cogroup(paths.groupBy("tree", "position")).applyInArrow(checked, schema)


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents below ``root``, checked against a damaged copy.

    In the copy, half of the documents (by the checksum of their ids) have lost
    the line feeds of their texts. ``verified`` says which rows still lead to the root.
    """
    docs = jobs.table(spark, root, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lost = F.when(jobs.fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(F.col("doc_id").alias("id"), "source", leaf_digest([*columns, F.col("text")]).alias("leaf"),
                         leaf_digest([*columns, lost]).alias("claimed"))
    return manifest(jobs.stored(leaves, "leaves")).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
