"""Finds test-set passages in training documents and removes what holds them.

Texts are compared as sequences of words: runs of letters and digits, with
A-Z in lower case. The windows of the test items (ten words each) form a hash
set that every task holds while it scans its documents, so documents are
never shuffled. A hash that matches is confirmed on the words themselves.

Items are taken in blocks of bounded size, so a large test collection means
more scans, not a larger set.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import bytesview, jobs

WINDOW = 10

# Bytes of item text in one block; the set of its windows takes about 20 times that.
BLOCK_BYTES = 8 << 20

_STEPS = np.random.default_rng(7).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)
FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>>"


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for k in range(length):
            out += hashes[k:k + n] * _STEPS[k]
    return out


class WindowSet:
    """The windows of some items, by their words, with the items they come from."""

    def __init__(self, items: pa.Table):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        found: dict[int, list[np.ndarray]] = defaultdict(list)
        ids = items["id"].combine_chunks()
        for texts in bytesview.chunks(items["text"]):
            words = texts.words(bytesview.ALPHANUMERIC)
            hashes = words.hashes()
            for k in range(len(texts)):
                first, last = words.bounds[k], words.bounds[k + 1]
                length = min(WINDOW, last - first)
                if not length:
                    continue
                found[length].append(_window_hashes(hashes[first:last], length))
                item = ids[texts.first + k].as_py()
                for j in range(first, last - length + 1):
                    self.items[_joined(words, j, length)] |= {item} - {None}
        self.hashes = {length: np.unique(np.concatenate(parts)) for length, parts in found.items()}
        self.maybe = {}
        for length, hashes in self.hashes.items():
            self.maybe[length] = np.zeros(1 << 22, bool)
            self.maybe[length][hashes >> np.uint64(42)] = True

    def scan(self, texts: bytesview.Texts) -> tuple[np.ndarray, dict[int, tuple[set[int], set[str]]]]:
        """Words of each text, and for texts with hits the hit words and their items."""
        words = texts.words(bytesview.ALPHANUMERIC)
        hashes, owners = words.hashes(), words.owners()
        hit: dict[int, tuple[set[int], set[str]]] = {}
        for length, known in self.hashes.items():
            windows = _window_hashes(hashes, length)
            at = np.flatnonzero(self.maybe[length][windows >> np.uint64(42)])
            at = at[owners[at] == owners[at + length - 1]]
            at = at[known[np.minimum(np.searchsorted(known, windows[at]), len(known) - 1)] == windows[at]]
            for j in at.tolist():
                items = self.items.get(_joined(words, j, length))
                if items is not None:
                    text = int(owners[j])
                    places, sources = hit.setdefault(text, (set(), set()))
                    places.update(range(j - words.bounds[text], j - words.bounds[text] + length))
                    sources |= items
        return words.counts(), hit


def _joined(words: bytesview.Words, first: int, length: int) -> bytes:
    data = words.texts.data
    return b" ".join(data[words.starts[k]:words.ends[k]].tobytes() for k in range(first, first + length))


def with_hits(docs: DataFrame, items: DataFrame, found: str, text_column: str = "text",
              item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``found``: its number of words, the positions of
    words inside any occurrence of an item's window, and the ids of those items.

    An item of fewer than ten words is one window; one without words has none.
    Null texts have no words. Windows of an item without an id count as hits.
    """
    spark = jobs.python_ready(docs)
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna(subset="text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        windows = spark.sparkContext.broadcast(WindowSet(part))

        @F.arrow_udf(FOUND)
        def scan(column: pa.Array) -> pa.Array:
            counts, places, sources = [], [None] * len(column), [None] * len(column)
            for texts in bytesview.chunks(column):
                n_words, hit = windows.value.scan(texts)
                counts.append(n_words)
                for k, (where, which) in hit.items():
                    places[texts.first + k], sources[texts.first + k] = sorted(where), sorted(which)
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array([x or [] for x in places], pa.list_(pa.int32())),
                 pa.array([x or [] for x in sources], pa.list_(pa.string()))], ["n_words", "hits", "items"])

        if not block:
            docs = docs.withColumn(found, scan(F.col(text_column)))
        else:
            now = f"{found}_{block}"
            docs = jobs.stored(docs, "scanned").withColumn(now, scan(F.col(text_column))).withColumn(found, F.struct(
                F.col(now).n_words.alias("n_words"), F.array_union(f"{found}.hits", f"{now}.hits").alias("hits"),
                F.array_union(f"{found}.items", f"{now}.items").alias("items"))).drop(now)
    return docs


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its words, hit words and contaminating items.

    ``items_sha256`` is the digest of the items' ids, sorted as text and joined
    by commas (of an empty text if there are none).
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return with_hits(rows, items, "found").select(
        F.col("id").alias(id_column), F.col("found.n_words").alias("n_words"),
        F.size("found.hits").cast("long").alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns."""
    return with_hits(docs, items, "__hits", text_column).filter(F.size("__hits.hits") == 0).drop("__hits")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` against all items of the ``benchmark`` table."""
    return contamination(jobs.table(spark, root, "documents"), jobs.table(spark, root, "benchmark"))
