"""The corpus manifest against a plain version that rebuilds every tree. All rows are made up for the tests."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadlake.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree int"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node the siblings before and after on every level."""
    ways = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for first in below[k]:
                    ways[first].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest(nodes[k] for k in run) for run in runs]
    return nodes[0], ways


def plain(rows) -> set[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    built = {s: tree([leaf(r) for r in trees[s]]) for s in sources}
    root, above = tree([built[s][0] for s in sources]) if sources else ("", [])
    out = []
    for s, upper in zip(sources, above):
        for r, way in zip(trees[s], built[s][1]):
            lost = zlib.crc32(str(r[0]).encode() if r[0] is not None else b"") % 2 == 0 and r[4] is not None
            node = leaf((*r[:4], r[4].replace("\n", "") if lost else r[4]))
            for before, after in way + upper:
                node = digest([*before, node, *after])
            proof = digest(x for before, after in way + upper for x in before + after)
            out.append((r[0], leaf(r), built[s][0], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sources", [
    {"hot": 5000, None: 10, "b": 1, "é": 3, "": 4, "B": 2188}, {"one": 1}, {None: 2187}, {}], ids=str)
def test_manifest_equals_trees_built_whole(spark, tmp_path, sources):
    rows = [(1000 * k + i, s, None if i % 5 == 0 else "en", i, (None, "", "é:-", "two\nlines", "x\n\ny")[i % 5])
            for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    if len(sources) > 2:
        # Repeated rows, one id with different texts, and no id at all.
        rows += [rows[0], rows[0], (rows[1][0], "hot", None, 1, "other"), (None, "hot", None, None, None)]
    spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.corpus_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows)


def test_siblings_lead_to_the_root(spark):
    leaves = spark.range(2500).select("id", F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    for r in merkle.manifest(leaves.withColumn("claimed", F.col("leaf")), with_proofs=True).collect():
        node = r.leaf
        for before, after in zip(r.before, r.after):
            node = digest([before, node, after])
        assert node == r.root == r.folded_root
