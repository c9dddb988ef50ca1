"""Groups of near-duplicate documents, by MinHash bands and odd sketches.

Two documents are linked when their sets of five-word shingles are at least
``alike`` per cent alike; linked documents form groups, and one of each group
stays.

1. Each distinct shingle set gets MinHash values, hashed in bands, and an odd
   sketch: a bitmap of the parities of its MinHash values. Two sketches differ
   in the more bits the less alike the sets are.
2. Sets that share a band meet at the band's smallest set, their hub. Pairs
   are never written out: a task takes the sets of one hub and walks from set to
   linked set. Sketches rule out most partners; full sets confirm the links.
   The sets of a very large hub are divided, and each part meets the hub.
3. The walks' links are joined to connected components. Sets of a divided hub
   that are still apart from its largest component then meet all other parts;
   near copies of one text are mostly joined by now, so few have to.

The number of bands follows from ``alike``: a pair that is just as alike shares
one of them with a probability of 0.999998, and more alike pairs more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import bytesview, jobs

SHINGLE = 5
ALIKE = 85  # per cent, if nothing else is asked for

# MinHash values of a band, and the share of just linked pairs that may miss all bands.
ROWS, MISSED = 6, 2e-6
SKETCH_BITS = 512

# Shingles of a hub's sets that one task compares at first (twice as many when parts
# meet), and what a set counts at least. So a part has 8,192 sets at most.
PART, LEAST = 1 << 22, 1 << 9

_rng = np.random.default_rng(11)
_STEPS = _rng.integers(0, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def bands_for(alike: int) -> int:
    """How many bands a pair that is ``alike`` per cent alike needs to share one."""
    return math.ceil(math.log(MISSED) / math.log(1 - (alike / 100) ** ROWS))


def most_different(alike: int) -> int:
    """Bits in which the sketches of a pair that is ``alike`` per cent alike can
    differ: six standard deviations over the expected number.

    Each MinHash value that differs flips two random bits.
    """
    samples, apart, bits = bands_for(alike) * ROWS, 1 - alike / 100, SKETCH_BITS
    flips = 2 * samples * apart
    one, two = (1 - 2 / bits) ** flips, (1 - 4 / bits) ** flips
    of_places = bits / 4 * (1 - two) + bits**2 / 4 * (two - one**2)
    of_flips = 4 * samples * apart * (1 - apart) * one**2
    return math.ceil(bits / 2 * (1 - one) + 6 * math.sqrt(of_places + of_flips))


def shingle_sets(texts: bytesview.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of the texts, as 52-bit hashes, ascending
    for each text, and where each text's begin."""
    words = texts.words(bytesview.SPACED)
    hashes, counts = words.hashes(), words.counts()
    owners = words.owners()
    n = len(hashes) - SHINGLE + 1
    shingles = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE if n > 0 else 0):
        shingles += hashes[k:k + n] * _STEPS[k]
    whole = owners[:max(n, 0)] == owners[SHINGLE - 1:] if n > 0 else np.zeros(0, bool)
    shingles, owners = bytesview.mix(shingles[whole]), owners[:max(n, 0)][whole]
    # Texts of fewer words: the whole sequence is one shingle.
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        alone = np.array([sum(int(h) * int(s) for h, s in zip(hashes[words.bounds[t]:words.bounds[t + 1]], _STEPS, strict=False))
                          + int(counts[t]) & 2**64 - 1 for t in short], np.uint64)
        shingles, owners = np.concatenate([shingles, bytesview.mix(alone)]), np.concatenate([owners, short])
    # Sorted with the text's number in the upper 12 bits.
    keys = owners.astype(np.uint64) << np.uint64(52) | shingles >> np.uint64(12)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    owners = keys >> np.uint64(52)
    return keys & np.uint64(2**52 - 1), np.searchsorted(owners, np.arange(len(texts) + 1, dtype=np.uint64))


def signatures(sets: np.ndarray, starts: np.ndarray, n_bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each (not empty) set: its identity, band hashes and odd sketch."""
    n_samples = n_bands * ROWS
    factors, terms = np.random.default_rng(12).integers(0, 2**32, (n_samples, 2), dtype=np.uint32).T
    factors = factors | np.uint32(1)
    identity = np.add.reduceat(bytesview.mix(sets.copy()), starts).view(np.int64)
    short = (sets >> np.uint64(20)).astype(np.uint32)
    samples = np.empty((n_samples, len(starts)), np.uint32)
    work = np.empty_like(short)
    for k in range(n_samples):
        np.multiply(short, factors[k], out=work)
        work ^= terms[k]
        samples[k] = np.minimum.reduceat(work, starts)
    bands = np.zeros((n_bands, len(starts)), np.uint64)
    for row in range(ROWS):
        bands = bytesview.mix((bands ^ samples[row::ROWS]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(row))
    bands ^= bytesview.mix(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
    places = bytesview.mix(samples.astype(np.uint64) << np.uint64(16) | np.arange(n_samples, dtype=np.uint64)[:, None])
    bits = np.bincount(((places % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(starts)) * SKETCH_BITS).ravel(),
                       minlength=len(starts) * SKETCH_BITS) & 1
    return identity, bands.T.view(np.int64), np.packbits(bits.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def _sign(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in bytesview.chunks(batch.column(2)):
            sets, bounds = shingle_sets(texts)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            part = batch.slice(texts.first, len(texts))
            columns = [part.column(0), part.column(1), pa.array(sizes.astype(np.int64))]
            if len(filled):
                identity, bands, sketches = signatures(sets, bounds[:-1][filled], n_bands)
                at = np.full(len(texts), -1)
                at[filled] = np.arange(len(filled))
                at = pa.array(at, mask=at < 0)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(bands).ravel()), n_bands).cast(pa.list_(pa.int64()))
                columns += [pa.array(identity).take(at), lists.take(at), pa.array([x.tobytes() for x in sketches], pa.binary()).take(at)]
            else:
                columns += [pa.nulls(len(texts), t) for t in (pa.int64(), pa.list_(pa.int64()), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_shingles", "set_id", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in bytesview.chunks(batch.column(1)):
            sets, bounds = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(sets.view(np.int64)))], ["set_id", "shingles"])


def linked(members: pa.Table, alike: int = ALIKE) -> pa.Table:
    """Links that connect all sets which are connected among ``members``."""
    members = members.combine_chunks()
    ids = members["set_id"].to_numpy()
    lists = members["shingles"].combine_chunks()
    flat, bounds = np.unique(lists.values.to_numpy(), return_inverse=True)[1], lists.offsets.to_numpy().astype(np.int64)
    sketches = np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
    sizes = np.diff(bounds)
    marked = np.zeros(int(flat.max(initial=0)) + 1, np.int64)
    left, found, most = np.arange(len(ids)), ([], []), most_different(alike)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1) <= most
            near &= (100 * np.minimum(sizes[left], sizes[one]) >= alike * np.maximum(sizes[left], sizes[one]))
            near = np.flatnonzero(near)
            if not len(near):
                continue
            own = flat[bounds[one]:bounds[one + 1]]
            marked[own] = 1
            partners = left[near]
            starts = np.cumsum(sizes[partners]) - sizes[partners]
            places = np.repeat(bounds[partners] - starts, sizes[partners]) + np.arange(sizes[partners].sum())
            both = np.add.reduceat(marked[flat[places]], starts)
            marked[own] = 0
            confirmed = 100 * both >= alike * (sizes[partners] + sizes[one] - both)
            found[0].extend([ids[one]] * int(confirmed.sum()))
            found[1].extend(ids[partners[confirmed]])
            queue.extend(partners[confirmed])
            left = np.delete(left, near[confirmed])
    return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``), the smallest node it is connected with.

    Every round each node passes the smallest node it knows to its neighbours:
    first to the larger ones, then to the smaller ones. That halves long chains,
    so the number of rounds grows with the logarithm of a group's size.
    """
    edges = jobs.stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = jobs.stored(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), parts).cast("int")


def _parts(members: DataFrame) -> DataFrame:
    """The sets of each hub in parts (``p``, ``q``) of about ``PART``; the hub itself is in all of them."""
    parts = members.groupBy("hub").agg(F.ceil(F.sum("size") / PART).cast("int").alias("parts"))
    own = F.when(F.col("hub") == F.col("set_id"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(_part(F.col("parts"))))
    return members.join(parts, "hub").select("hub", "set_id", F.explode(own).alias("p")).withColumn("q", F.col("p"))


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of parts (``p``, ``q``) in which the sets of divided hubs meet that aren't connected yet.

    The sets outside a hub's largest component meet all its sets; those inside
    needn't meet each other. So what is sent grows with the number outside.
    """
    divided = members.groupBy("hub").agg(F.sum("size").alias("size")).filter(F.col("size") > PART).select("hub")
    rooted = members.join(divided, "hub").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "hub", "set_id", "size", F.coalesce("root", "set_id").alias("root"))
    largest = (rooted.groupBy("hub", "root").agg(F.sum("size").alias("size")).groupBy("hub")
               .agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("all"))
               .filter("main.size < all")
               .select("hub", F.col("main.root").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / PART).cast("int").alias("outer"),
                       F.ceil(F.col("main.size") / PART).cast("int").alias("inner")))
    outside = F.col("root") != F.col("main")
    part = F.when(outside, _part(F.col("outer"))).otherwise(F.col("outer") + _part(F.col("inner")))
    other = F.explode(F.sequence(F.lit(0), F.col("outer") + F.when(outside, F.col("inner")).otherwise(0) - 1))
    return (rooted.join(largest, "hub").select("hub", "set_id", part.alias("part"), other.alias("other")).filter("part <> other")
            .select("hub", "set_id", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")))


def grouped(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", alike: int = ALIKE) -> DataFrame:
    """Each row's id, ``text_key``, ``n_shingles``, and ``component_id``: the smallest id of its group.

    Null texts and texts without words have no shingles and are groups of their
    own. Rows without an id belong to groups but don't name them.
    """
    jobs.python_ready(docs)
    n_bands = bands_for(alike)
    id_type = docs.schema[id_column].dataType.simpleString()
    text_key = F.xxhash64(text_column).alias("text_key")
    signed = jobs.stored(docs.select(F.col(id_column).alias("id"), text_key, F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _sign(batches, n_bands), f"id {id_type}, text_key long, n_shingles long, set_id long, bands array<long>, sketch binary"), "signatures")
    distinct = signed.filter("n_shingles > 0").select(
        "set_id", "text_key", "bands", "sketch", F.greatest("n_shingles", F.lit(LEAST)).alias("size")).dropDuplicates(["set_id"])
    banded = distinct.select("set_id", "size", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
            .filter("hub <> last").select("band", "hub"))
    members = jobs.stored(banded.join(hubs, "band").select("hub", "set_id", "size").distinct(), "hub-members")
    wanted = distinct.join(members.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "text_key", "sketch")
    texts = (docs.select(text_key, F.col(text_column).alias("text")).join(wanted.select("set_id", "text_key"), "text_key")
             .groupBy("text_key", "set_id").agg(F.first("text").alias("text")).select("set_id", "text"))
    sets = texts.mapInArrow(_sets, "set_id long, shingles array<long>").join(wanted.select("set_id", "sketch"), "set_id")
    walk = lambda dealt: jobs.stored(dealt.join(sets, "set_id").groupBy("hub", "p", "q").applyInArrow(
        lambda members: linked(members, alike), "a long, b long"), "links")
    links = walk(_parts(members))
    roots = components(links)
    apart = jobs.stored(_apart(members, roots), "apart")
    if not apart.isEmpty():
        roots = components(links.unionByName(walk(apart)))
    rooted = signed.select("id", "text_key", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "id", "text_key", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    # Stored, so that Spark can split a large group over several tasks when it joins the names.
    names = jobs.stored(rooted.filter("n_shingles > 0").groupBy("root").agg(F.min("id").alias("name")), "group-names")
    return rooted.join(names, "root", "left").select(
        F.col("id").alias(id_column), "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", alike: int = ALIKE) -> DataFrame:
    """One row per row of ``docs``: ``n_shingles``, ``component_id`` and whether it is ``kept``.

    The document whose id names the group is kept; if no row of a group has an
    id, all are.
    """
    return grouped(docs, id_column, text_column, alike).drop("text_key").withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", alike: int = ALIKE) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; of repeated rows one stays."""
    kept = grouped(docs, id_column, text_column, alike).filter(F.col(id_column).eqNullSafe(F.col("component_id"))).select(
        F.col(id_column).alias("__id"), F.col("text_key").alias("__key"))
    return (docs.join(kept, docs[id_column].eqNullSafe(kept["__id"]) & (F.xxhash64(docs[text_column]) == kept["__key"]), "left_semi")
            .dropDuplicates([id_column, text_column]))


def corpus_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The groups of all documents below ``root``."""
    return near_duplicates(jobs.table(spark, root, "documents"))
