"""Which tokens of one vocabulary stand for which of another, over a whole corpus.

Every text is encoded with both. Where tokens of both end at the same byte, the
text is cut into groups; the tokens of a group are linked with each other. How
many documents hold a link of two tokens tells how well the two go together.

There are far more links than memory. Tasks sort what they find by first token,
second token and document, and write it in compressed runs, parted by first
token. Runs are merged, at most ``FAN`` at a time, until each part has one list of
pairs with their document counts. As all pairs of a first token follow each
other there, its best partners are known at once. The counts then go back
through the same merges to each run, and from there to its documents.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import jobs
from cadlake.llm.vocabularies import BytePairs, SentencePieces, parts

# Bytes of text in a run, parts of each run, and runs merged together.
RUN_BYTES = 4 << 20
PARTS = 64
FAN = 256
# Groups with more links than this are counted by distinct tokens.
LARGE = 1 << 12

FACTS = pa.struct([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                   ("n_links", pa.int64()), ("groups_sha256", pa.string())])
RUNS = pa.schema([("run", pa.int64()), ("part", pa.int32()), ("pairs", pa.binary()), ("held", pa.binary()),
                  ("docs", pa.binary()), ("times", pa.binary()), ("facts", pa.list_(FACTS))])
FACT_COLUMNS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
RUN_SCHEMA = ("run bigint, part int, pairs binary, held binary, docs binary, times binary, "
              "facts array<struct<id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>>")


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes as the largest needs, compressed."""
    values = values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))
    return bytes([values.itemsize]) + zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), f"u{data[0]}").astype(np.int64)


def packed_pairs(pairs: np.ndarray) -> bytes:
    """Ascending numbers, as the steps between them."""
    return packed(np.diff(pairs, prepend=0))


def unpacked_pairs(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


class Pairs:
    """Numbers for pairs of tokens, in the order of parts, first tokens and second tokens."""

    def __init__(self, first: int, second: int):
        self.stride = -(-first // PARTS)
        self.second = second
        self.bounds = np.arange(PARTS + 1) * self.stride * second

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((a % PARTS) * self.stride + a // PARTS) * self.second + b

    def tokens(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = pairs // self.second
        return place % self.stride * PARTS + place // self.stride, pairs % self.second


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.diff(values, prepend=-1))


class Aligned:
    """The tokens of some texts by both vocabularies, and the groups they share.

    ``a`` and ``b`` hold the tokens of all texts, one after another, and
    ``lengths_a`` and ``lengths_b`` their bytes. As both end with each text, no
    group reaches across texts.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.a, self.b = a, b
        ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
        self.closes_a, self.closes_b = (
            y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x if len(y) else np.zeros(0, bool)
            for x, y in ((ends_a, ends_b), (ends_b, ends_a)))
        self.group_a = np.cumsum(self.closes_a) - self.closes_a
        self.group_b = np.cumsum(self.closes_b) - self.closes_b
        self.many_a, self.many_b = np.bincount(self.group_a), np.bincount(self.group_b)
        self.first_a, self.first_b = np.cumsum(self.many_a) - self.many_a, np.cumsum(self.many_b) - self.many_b

    def links(self, numbers: Pairs, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs, texts and how often a text holds a pair, in this order.

        ``owner`` is the text of each group, one of ``owners``.
        """
        size = self.many_a * self.many_b
        at = np.flatnonzero(size[self.group_a] <= LARGE)
        group = self.group_a[at]
        often = self.many_b[group]
        left, group = np.repeat(at, often), np.repeat(group, often)
        right = np.arange(len(left)) - np.repeat(np.cumsum(often) - often - self.first_b[self.group_a[at]], often)
        records, times = np.unique(numbers.number(self.a[left], self.b[right]) * owners + owner[group], return_counts=True)
        large = np.flatnonzero(size > LARGE)
        if len(large):
            found = [(records, times)]
            for g in large:
                a, often_a = np.unique(self.a[self.first_a[g]:][:self.many_a[g]], return_counts=True)
                b, often_b = np.unique(self.b[self.first_b[g]:][:self.many_b[g]], return_counts=True)
                found.append(((numbers.number(a[:, None], b) * owners + owner[g]).ravel(), np.outer(often_a, often_b).ravel()))
            records, place = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
            times = np.bincount(place, np.concatenate([t for _, t in found])).astype(np.int64)
        return records // owners, records % owners, times

    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, ``a1,a2|b1;a3|b2``, and where each token's part of it ends, in that order."""
        n = len(self.a) + len(self.b)
        tokens, ends_with = np.empty(n, np.int64), np.empty(n, np.uint8)
        at_a = np.arange(len(self.a)) + self.first_b[self.group_a]
        at_b = np.arange(len(self.b)) + (self.first_a + self.many_a)[self.group_b]
        for at, values, closes, last in ((at_a, self.a, self.closes_a, "|"), (at_b, self.b, self.closes_b, ";")):
            tokens[at] = values
            ends_with[at] = np.where(closes, ord(last), ord(","))
        digits = len(str(int(tokens.max()))) if n else 1
        signs = np.empty((n, digits + 1), np.uint8)
        for k in range(digits):
            signs[:, k] = tokens // 10 ** (digits - 1 - k) % 10 + ord("0")
        signs[:, digits] = ends_with
        shown = np.ones((n, digits + 1), bool)
        for k in range(digits - 1):
            shown[:, k] = tokens >= 10 ** (digits - 1 - k)
        return signs[shown], np.cumsum(shown.sum(1))


def _run(run: int, ids: list, texts: list[str | None], first, second) -> Iterator[pa.RecordBatch]:
    """The run of some documents: a row for each part, and with the first one the facts of each document."""
    a, b, many_a, many_b = [], [], [], []
    for text in texts:
        found = [(first.spaced(p), second.spaced(p)) for p in parts(text)] if text else []
        if any(x is None or y is None for x, y in found):
            found = []
        a += [np.array(x, np.int64) for x, _ in found]
        b += [np.array(y, np.int64) for _, y in found]
        many_a.append(sum(len(x) for x, _ in found))
        many_b.append(sum(len(y) for _, y in found))
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    both = Aligned(a, b, first.lengths[a], second.lengths[b])
    owner = np.repeat(np.arange(len(ids)), many_a)[both.closes_a]
    groups = np.bincount(owner, minlength=len(ids))
    links = np.bincount(owner, both.many_a * both.many_b, minlength=len(ids))
    written, ends = both.written()
    last = np.cumsum(np.add(many_a, many_b))
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], last])]
    # The text of a document's groups has no sign after the last one.
    digests = [sha256(written[s:e - 1]).hexdigest() if e > s else "" for s, e in pairwise(cuts.tolist())]
    facts = [dict(zip(FACTS.names, row)) for row in zip(ids, many_a, many_b, groups.tolist(), links.astype(int).tolist(), digests)]

    numbers = Pairs(first.size, second.size)
    pair, doc, times = both.links(numbers, owner, len(ids))
    starts = _starts(pair)
    pairs, held = pair[starts], np.diff(starts, append=len(pair))
    rows = []
    bounds = np.searchsorted(pairs, numbers.bounds)
    edges = np.append(starts, len(pair))[bounds]
    for part, ((i, j), (s, e)) in enumerate(zip(pairwise(bounds), pairwise(edges))):
        if i < j or not part:
            rows.append({"run": run, "part": part, "pairs": packed_pairs(pairs[i:j]), "held": packed(held[i:j]),
                         "docs": packed(doc[s:e]), "times": packed(times[s:e]), "facts": None if part else facts})
    yield pa.RecordBatch.from_pylist(rows, RUNS)


def link_runs(docs: DataFrame, first, second, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes all documents and stores the runs of their links."""
    shared = jobs.python_ready(docs).sparkContext.broadcast((first, second))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = shared.value
        run, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > RUN_BYTES:
                    yield from _run(run, ids, texts, a, b)
                    run, ids, texts, size = run + 1, [], [], 0
        if ids:
            yield from _run(run, ids, texts, a, b)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return jobs.stored(rows.mapInArrow(written, RUN_SCHEMA), "link-runs")


def _by_first(pairs: np.ndarray, held: np.ndarray, second: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    first = pairs // second
    for s, e in pairwise([*_starts(first).tolist(), len(pairs)]):
        yield int(first[s]), pairs[s:e], held[s:e]


def merged(runs: list[tuple[np.ndarray, np.ndarray]], second: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted lists of pairs with counts as one list; the counts of equal pairs are added."""
    pairs, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    in_order = heapq.merge(*[_by_first(*run, second) for run in runs], key=itemgetter(0))
    for _, same in groupby(in_order, itemgetter(0)):
        _, p, h = zip(*same)
        if len(p) > 1:
            found, place = np.unique(np.concatenate(p), return_inverse=True)
            p, h = [found], [np.bincount(place, np.concatenate(h)).astype(np.int64)]
        pairs += p
        held += h
    return np.concatenate(pairs), np.concatenate(held)


def _merged_rows(second: int):
    def merge(rows: pa.Table) -> pa.Table:
        pairs, held = merged([(unpacked_pairs(p), unpacked(h)) for p, h in zip(rows["pairs"].to_pylist(), rows["held"].to_pylist())], second)
        return pa.table({"run": rows["next"][:1], "part": rows["part"][:1], "pairs": [packed_pairs(pairs)], "held": [packed(held)]})
    return merge


def _handed_down(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The corpus counts of a merged list, for each run that went into it."""
    pairs, counts, best = (f(above[c][0].as_py()) for f, c in ((unpacked_pairs, "pairs"), (unpacked, "counts"), (unpacked, "best")))
    at = [np.searchsorted(pairs, unpacked_pairs(p)) for p in rows["pairs"].to_pylist()]
    return pa.table({"run": rows["run"], "part": rows["part"], "pairs": rows["pairs"],
                     "counts": [packed(counts[k]) for k in at], "best": [packed(best[k]) for k in at]})


COUNTED = "run bigint, part int, pairs binary, counts binary, best binary"


def counted(runs: DataFrame, second: int) -> tuple[DataFrame, DataFrame]:
    """Document counts of all pairs, over the corpus: one list for each part, and the same for each run.

    ``best`` marks the pairs with the highest count of their first token.
    """
    floors, many = [], runs.select("run").distinct().count()
    rows = runs.select("run", "part", "pairs", "held")
    while not floors or many > 1:
        many = -(-many // FAN) or 1
        floors.append(rows.withColumn("next", F.pmod(F.xxhash64("run"), F.lit(many))))
        rows = jobs.stored(floors[-1].groupBy("part", "next").applyInArrow(
            _merged_rows(second), "run bigint, part int, pairs binary, held binary"), "merged-runs")

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for p, h in zip(batch["pairs"], batch["held"]):
                first, held = unpacked_pairs(p.as_py()) // second, unpacked(h.as_py())
                starts = _starts(first)
                top = np.maximum.reduceat(held, starts) if len(held) else held
                best.append(packed((held == np.repeat(top, np.diff(starts, append=len(held)))).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["run"], batch["part"], batch["pairs"], batch["held"], pa.array(best, pa.binary())],
                                             ["run", "part", "pairs", "counts", "best"])

    total = counts = jobs.stored(rows.mapInArrow(ranked, COUNTED), "pair-counts")
    for floor in reversed(floors):
        counts = jobs.stored(floor.groupBy("part", "next").cogroup(counts.groupBy("part", "run")).applyInArrow(
            _handed_down, COUNTED), "run-counts")
    return total, counts


def token_pairs(total: DataFrame, first: int, second: int) -> DataFrame:
    """The counted pairs as rows: both tokens, the documents that link them, and whether ``b`` is a best partner of ``a``.

    ``first`` and ``second`` are the sizes of the vocabularies.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, c, best in zip(batch["pairs"], batch["counts"], batch["best"]):
                a, b = Pairs(first, second).tokens(unpacked_pairs(p.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(unpacked(c.as_py())),
                                                  pa.array(unpacked(best.as_py()) > 0)], ["a", "b", "documents", "best"])
    return total.mapInArrow(rows, "a bigint, b bigint, documents bigint, best boolean")


def _summed(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For each document of a run: its facts, its best links, and the counts of all its links."""
    facts = next(f for f in runs["facts"].to_pylist() if f is not None)
    found = {p: (unpacked(c), unpacked(b)) for p, c, b in
             zip(*(counts[x].to_pylist() for x in ("part", "counts", "best")))}
    best, total = np.zeros((2, len(facts)), np.int64)
    for part, *data in zip(*(runs[x].to_pylist() for x in ("part", "held", "docs", "times"))):
        held, docs, times = map(unpacked, data)
        count, is_best = (np.repeat(x, held) * times for x in found[part])
        total += np.bincount(docs, count, len(facts)).astype(np.int64)
        best += np.bincount(docs, is_best, len(facts)).astype(np.int64)
    out = pa.Table.from_pylist(facts, pa.schema(list(FACTS)))
    return out.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def document_links(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per document: tokens by both vocabularies, groups, links, how many
    links are best ones, the sum of all links' counts, and a digest of the groups.

    Texts that are null, empty or changed by a tokenizer have no tokens.
    """
    return runs.drop("pairs").groupBy("run").cogroup(counts.drop("pairs").groupBy("run")).applyInArrow(
        _summed, f"id bigint, {FACT_COLUMNS}, groups_sha256 string, n_best bigint, count_sum bigint")


def corpus_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root``, with the byte-pair and the sentence-piece
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    first = BytePairs(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    second = SentencePieces(os.path.join(folder, "piece_bpe_32k.model"))
    runs = link_runs(jobs.table(spark, root, "documents"), first, second)
    _, counts = counted(runs, second.size)
    return document_links(runs, counts).select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                                               "count_sum", "groups_sha256")
