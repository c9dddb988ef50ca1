"""Removes long passages that occur more than once in a corpus, to the byte.

A byte goes when a string of ``LENGTH`` bytes around it also starts anywhere
else. Suffixes of the texts are sorted to find such strings, but only where one
can be:

1. Every string of ``LENGTH`` bytes has an anchor: the shorter string inside it
   with the smallest hash. Equal strings have equal anchors, so only starts
   whose anchor is repeated matter. Neighbouring starts mostly share an anchor;
   the suffix from the first to the end of the last one's string stands for all.
2. Tasks sort these suffixes and exchange them as front-coded runs: each keeps
   only what differs from the one before. The receiving task merges the runs
   with a loser tree that compares strings from their known common prefix on.
3. Equal suffixes come out together and are repeated as a whole. Where those
   of one anchor differ, their strings are compared one by one.
4. An anchor that very many texts share would be too much for one task. The
   strings with such an anchor are counted by their hashes instead, all over
   the cluster.

Equal texts are treated once, with their number. The copies of a text meet in
one task for that, unless there are very many: then each task reduces its own
first, and gets what is to be cut from them instead of sending them on.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import bytesview, jobs

LENGTH = 400
ANCHOR = 64
SPAN = LENGTH - ANCHOR + 1

# Bytes of text whose places are looked at together; the work arrays take about 120 times that.
PIECE = 1 << 18

# Bytes of suffixes that a task sorts at a time, and suffixes that one merge takes on average.
RUN_BYTES = 16 << 20
MERGED = 20_000

# Places of one anchor up to which its suffixes meet in one task.
CROWD = 4096

# Strings of more common anchors that a task compares with each other before they are counted.
HELD = 1 << 20

# Copies of one text up to which they meet in one task.
COPIES = 500


def _sliding(values: np.ndarray, best: np.ufunc, edge: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``SPAN`` consecutive values, by their first place."""
    n = len(values)
    blocks = np.full((-(-n // SPAN) + 1) * SPAN, edge, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, SPAN)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[SPAN - 1:SPAN - 1 + n])


def pieces(column: pa.Array) -> Iterator[tuple[bytesview.Texts, int]]:
    """The texts in small pieces, and where in its text a piece begins.

    A long text comes in several pieces. Each has all strings that start in it
    and not in the next one, so every string is in exactly one.
    """
    for texts in bytesview.chunks(column, lower=False, size=PIECE):
        if len(texts) > 1 or len(texts.data) <= PIECE + LENGTH:
            yield texts, 0
            continue
        for first in range(0, len(texts.data) - LENGTH + 1, PIECE):
            data = texts.data[first:first + PIECE + LENGTH - 1]
            yield bytesview.Texts(texts.first, data, np.array([0, len(data)])), first


def anchors(texts: bytesview.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place: the hash of the anchor-sized string there, that of the
    anchor of the string starting there, and whether one starts there."""
    n = len(texts.data)
    places = np.arange(max(n - ANCHOR + 1, 0))
    hashes = np.full(n, 2**64 - 1, np.uint64)
    hashes[:len(places)] = texts.range_hashes(places, places + ANCHOR)
    starts = np.zeros(n + 1, np.int64)
    lengths = np.diff(texts.offsets)
    long = lengths >= LENGTH
    np.add.at(starts, texts.offsets[:-1][long], 1)
    np.add.at(starts, texts.offsets[1:][long] - LENGTH + 1, -1)
    return hashes, _sliding(hashes, np.minimum, 2**64 - 1), np.cumsum(starts[:-1]) > 0


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, _ in pieces(batch.column(1)):
            hashes, least, starts = anchors(texts)
            # A place is an anchor if a string that contains it has no smaller hash.
            held = np.where(starts, least, 0).astype(np.uint64)
            of_earlier = _sliding(held[::-1], np.maximum, 0)[::-1]
            at = np.flatnonzero((of_earlier == hashes) & (of_earlier > 0))
            owner = np.searchsorted(texts.offsets, at, "right") - 1 + texts.first
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(hashes[at].view(np.int64))],
                                             ["text_key", "anchor"])


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    end, step = min(len(a), len(b)), 16
    while known < end and a[known:known + step] == b[known:known + step]:
        known = min(known + step, end)
        step *= 2
    while step > 1 and known < end:
        step //= 2
        if a[known:known + step] == b[known:known + step]:
            known = min(known + step, end)
    return known


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the length each shares with the one before, and the rest."""
    shared, rest, before = [], [], b""
    for string in strings:
        same = common_prefix(before, string, 0)
        shared.append(same)
        rest.append(string[same:])
        before = string
    return shared, rest


def merge(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """Merge sorted front-coded runs: each string, the length it shares with the
    one before it in the result, its run and its place there.

    A loser tree. ``shared[r]`` is the length that the current string of run
    ``r`` shares with the string that last beat it (or with the last result, on
    the winner's path). Of two strings, the one that shares more with the last
    result comes first; only equal lengths need a comparison, from there on.
    """
    count = len(runs)
    current: list[bytes | None] = [r[1][0] if r[1] else None for r in runs]
    shared, place, losers = [0] * count, [0] * count, [-1] * count

    def beats(a: int, b: int) -> bool:
        if current[a] is None or current[b] is None:
            return current[b] is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        same = common_prefix(current[a], current[b], shared[a])
        first = current[a][same:same + 1] <= current[b][same:same + 1]
        shared[b if first else a] = same
        return first

    def play(run: int) -> int:
        node = (run + count) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if not beats(run, losers[node]):
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = -1
    for run in range(count):
        winner = max(winner, play(run))
    while current[winner] is not None:
        yield current[winner], shared[winner], winner, place[winner]
        place[winner] += 1
        lengths, rest = runs[winner]
        if place[winner] < len(rest):
            shared[winner] = lengths[place[winner]]
            current[winner] = current[winner][:shared[winner]] + rest[place[winner]]
        else:
            current[winner] = None
        winner = play(winner)


def _suffixes(merges: int):
    def run(held: dict[bytes, list[tuple[int, int, int]]]) -> Iterator[pa.RecordBatch]:
        by_merge = defaultdict(list)
        for string in held:
            by_merge[int.from_bytes(string[:8], "big") % merges].append(string)
        for number, strings in by_merge.items():
            strings.sort()
            shared, rest = front_coded(strings)
            uses = [held[s] for s in strings]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([shared], pa.list_(pa.int32())), pa.array([rest], pa.list_(pa.binary())),
                 *(pa.array([[u[k] for use in uses for u in use]], pa.list_(pa.int64())) for k in range(3)),
                 pa.array([[len(use) for use in uses]], pa.list_(pa.int32()))],
                ["merge", "shared", "rest", "text_key", "start", "copies", "uses"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the suffixes with repeated anchors."""
        held, size = defaultdict(list), 0
        for batch in batches:
            for texts, begin in pieces(batch.column(1)):
                _, least, starts = anchors(texts)
                for k in range(len(texts)):
                    a, b = texts.offsets[k], texts.offsets[k + 1]
                    if b - a < LENGTH:
                        continue
                    own = least[a:b - LENGTH + 1]
                    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                    last = np.append(first[1:], len(own)) - 1
                    row = texts.first + k
                    known = np.isin(own[first].view(np.int64), batch.column(3)[row].values.to_numpy())
                    key, copies = batch.column(0)[row].as_py(), batch.column(2)[row].as_py()
                    data = texts.data[a:b].tobytes()
                    for i, j in zip(first[known].tolist(), last[known].tolist(), strict=True):
                        string = int(own[i]).to_bytes(8, "big") + data[i:j + LENGTH]
                        size += 0 if string in held else len(string)
                        held[string].append((key, begin + i, copies))
                if size > RUN_BYTES:
                    yield from run(held)
                    held, size = defaultdict(list), 0
        yield from run(held)

    return suffixes


def _repeated(strings: list[bytes], copies: list[int]) -> list[list[tuple[int, int]]]:
    """For distinct suffixes of one anchor: the ranges of starts in each whose string occurs twice."""
    if len(strings) == 1 and copies[0] > 1:
        return [[(0, len(strings[0]) - LENGTH)]]
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    texts = bytesview.Texts(0, data, np.concatenate([[0], np.cumsum(sizes)]))
    counts = sizes - LENGTH + 1
    before = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(before[-1]) + np.repeat(texts.offsets[:-1] - before[:-1], counts)
    _, which = np.unique(texts.range_hashes(places, places + LENGTH), return_inverse=True)
    twice = np.bincount(which, np.repeat(copies, counts))[which] > 1
    out = []
    for a, b in zip(before[:-1], before[1:], strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], twice[a:b], [False]]).astype(np.int8)))
        out.append([(int(x), int(y) - 1) for x, y in zip(edges[::2], edges[1::2], strict=True)])
    return out


def _merge_group(group: pa.Table) -> pa.Table:
    """The starts of repeated strings, as ranges, from all runs of one merge."""
    runs = list(zip(group["shared"].to_pylist(), group["rest"].to_pylist(), strict=True))
    offsets = [np.concatenate([[0], np.cumsum(u)]) for u in group["uses"].to_pylist()]
    keys, starts, copies = ([x.values.to_numpy() for x in group[c]] for c in ("text_key", "start", "copies"))
    out_key, out_first, out_last = [], [], []
    for _, members in groupby(merge(runs), key=lambda m: m[0][:8]):
        strings, number, uses = [], [], []
        for string, shared, run, place in members:
            if not strings or shared < len(string) or len(strings[-1]) + 8 != len(string):
                strings.append(string[8:])
                number.append(0)
                uses.append([])
            own = slice(offsets[run][place], offsets[run][place + 1])
            number[-1] += int(copies[run][own].sum())
            uses[-1].append((keys[run][own], starts[run][own]))
        for ranges, use in zip(_repeated(strings, number), uses, strict=True):
            for first, last in ranges:
                for key, start in use:
                    out_key.append(key)
                    out_first.append(start + first)
                    out_last.append(start + last)
    joined = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
    return pa.table({"text_key": joined(out_key), "first": joined(out_first), "last": joined(out_last)})


USES = "part long, anchor long, hash long, copies long, text_key array<long>, start array<long>"


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string with one of the given anchors, by its hash: how many texts have it, and where.

    Some texts at a time, one ``part``, give one row for each distinct string, however many of them hold it.
    """
    def distinct(part: int, batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        anchor, string, row, start = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((string, anchor))
        anchor, string, row, start = anchor[order], string[order], row[order], start[order]
        key, copies = (batch.column(k).to_numpy()[row] for k in (0, 2))
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1])])[:len(row)])
        bounds = pa.array(np.append(first, len(row)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(part, pa.int64()), len(first)), pa.array(anchor[first]), pa.array(string[first]),
             pa.array(np.add.reduceat(copies, first) if len(first) else copies),
             pa.ListArray.from_arrays(bounds, pa.array(key)), pa.ListArray.from_arrays(bounds, pa.array(start))],
            ["part", "anchor", "hash", "copies", "text_key", "start"])

    part = 0
    for batch in batches:
        found, held = [], 0
        for texts, begin in pieces(batch.column(1)):
            _, least, starts = anchors(texts)
            wanted = batch.column(3).slice(texts.first, len(texts)).flatten().to_numpy()
            at = np.flatnonzero(starts & np.isin(least.view(np.int64), wanted))
            owner = np.searchsorted(texts.offsets, at, "right") - 1
            found.append((least[at].view(np.int64), texts.range_hashes(at, at + LENGTH).view(np.int64),
                          owner + texts.first, begin + at - texts.offsets[owner]))
            held += len(at)
            if held > HELD:
                yield distinct(part, batch, found)
                part, found, held = part + 1, [], 0
        if held:
            yield distinct(part, batch, found)
            part += 1


def _ranges(strings: pa.Table) -> pa.Table:
    """Where one part of the texts has the given strings: a row for each run of starts."""
    key, start = (pc.list_flatten(strings[c]).to_numpy() for c in ("text_key", "start"))
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)])[:len(key)])
    last = np.append(first[1:], len(key))[:len(first)] - 1
    return pa.table({"text_key": key[first], "first": start[first], "last": start[last]})


def covered(ranges: pa.StructArray | None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of bytes under strings whose starts are given as ranges."""
    if ranges is None or not len(ranges):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = ranges.field(0).to_numpy(), ranges.field(1).to_numpy() + LENGTH
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytesview.flat(batch.column(1))
        removed, spans, digests, texts = [], [], [], []
        for k in range(len(batch)):
            text = data[offsets[k]:offsets[k + 1]]
            ranges = batch.column(2)[k]
            starts, ends = covered(ranges.values if ranges.is_valid else None)
            removed.append(int((ends - starts).sum()))
            spans.append(len(starts))
            texts.append(b"".join(text[a:b].tobytes() for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)))
            digests.append(hashlib.sha256(texts[-1]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digests, pa.string()), pa.array(texts, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its size, what was removed, and the ``kept`` bytes with their digest.

    Matches stay within a document, may overlap, and are judged on the texts as
    given. Null texts are empty, and texts under 400 bytes stay whole. A cut may
    fall inside a character, so ``kept`` is binary.
    """
    jobs.python_ready(docs)
    id_type = docs.schema[id_column].dataType.simpleString()
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    long = keyed.filter(F.octet_length("text") >= LENGTH)
    # Common texts are few, since each has many copies.
    common = jobs.stored(keyed.groupBy("text_key").agg(F.count("*").alias("n")).filter(F.col("n") > COPIES).select("text_key"),
                         "common-texts")
    found = jobs.stored(long.select("text_key", "text").mapInArrow(_anchors, "text_key long, anchor long"), "anchors")
    repeated = jobs.stored(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select(
        "anchor", (F.col("n") > CROWD).alias("is_crowded")), "repeated")
    # Crowded anchors are few, since each has many places. Their places stay where they are.
    crowds = F.broadcast(repeated.filter("is_crowded"))
    places = found.join(crowds, "anchor").unionByName(
        found.join(crowds, "anchor", "left_anti").join(repeated.filter("NOT is_crowded"), "anchor"))
    wanted = jobs.stored(places.groupBy("text_key")
                         .agg(F.collect_set(F.when(~F.col("is_crowded"), F.col("anchor"))).alias("anchors"),
                              F.collect_set(F.when(F.col("is_crowded"), F.col("anchor"))).alias("crowded")), "repeated-anchors")
    total, crowded = (n or 0 for n in wanted.agg(F.sum(F.size("anchors")), F.sum(F.size("crowded"))).first())

    def having(column: str) -> DataFrame:
        """The distinct texts with such anchors, and their number."""
        own = wanted.filter(F.size(column) > 0).select("text_key", column)

        def distinct(texts: DataFrame) -> DataFrame:
            return (texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies")).join(own, "text_key")
                    .select("text_key", "text", "copies", column))

        others = long.join(F.broadcast(common), "text_key", "left_anti").join(own.select("text_key"), "text_key", "left_semi")
        return distinct(others).unionByName(distinct(long.join(F.broadcast(common), "text_key", "left_semi")))

    suffixes = (having("anchors")
                .mapInArrow(_suffixes(-(-total // MERGED) or 1), "merge long, shared array<int>, rest array<binary>, "
                            "text_key array<long>, start array<long>, copies array<long>, uses array<int>"))
    ranges = suffixes.groupBy("merge").applyInArrow(_merge_group, "text_key long, first long, last long")
    if crowded:
        strings = jobs.stored(having("crowded"), "crowded-texts").mapInArrow(_strings, USES).withColumn("task", F.spark_partition_id())
        twice = jobs.stored(strings.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).filter("n > 1")
                            .select("anchor", "hash"), "repeated-strings")
        # The strings of a part come together again, so that a text has a few ranges instead of a row for each string.
        ranges = ranges.unionByName(strings.join(twice, ["anchor", "hash"], "left_semi").select("task", "part", "text_key", "start")
                                    .groupBy("task", "part").applyInArrow(_ranges, "text_key long, first long, last long"))
    ranges = jobs.stored(ranges.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "repeated-ranges")
    of_common = F.broadcast(common.join(ranges, "text_key", "left"))
    return (keyed.join(F.broadcast(common), "text_key", "left_anti").join(ranges, "text_key", "left")
            .unionByName(keyed.join(of_common, "text_key")).select("id", "text", "ranges")
            .mapInArrow(_cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_column))


def corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each document below ``root``."""
    return without_repeats(jobs.table(spark, root, "documents")).drop("kept")
