"""ZIP archives of the landing area, read as register lines on the executors.

Spark's own readers deliver the bytes, so archives can lie on any storage that
Spark can read, and a storage error fails the task and is tried again. Whatever
goes wrong with the bytes after that is damage: it gives one reject for the
archive, and the others are read.

1. The bytes are read in splits, also within one archive, and stored in small
   pieces (``archive_pieces``).
2. The directory at the end of each archive names its members (``read_directories``).
3. Members are dealt to tasks by size. Each task gets the pieces of its members
   in order and unpacks them as a stream (``unpack_members``).

Every archive is read once. Beside the lines, the same pass gives a row per
member with its number of lines and its first line, so nothing later reads the
lines to find members that must be skipped.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.config import LINES_SCHEMA
from cadlake.functions.columns import month_from_path
from cadlake.operators.joins import stored_side
from cadlake.session import scratch_path, ship_package
from cadlake.sources.lines import fields_frame

BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

# Lines per Arrow batch handed back to the JVM, and bytes read from a member at a time.
BATCH_ROWS = 65536
CHUNK_BYTES = 8 << 20
# Bytes at the end of an archive that are searched for its directory first; a longer directory is then read whole.
TAIL_BYTES = 1 << 20
# Tasks that members are dealt to, at most.
MOST_TASKS = 10_000

PIECES = "path string, block bigint, place bigint, size bigint, data binary"
MEMBERS = ("path string, file_path string, length bigint, outcome string, detail string, tail bigint, member int, member_name string, "
           "stored_name string, first bigint, stop bigint, method int, flags int, packed bigint, unpacked bigint, checksum bigint")
MEMBER_COLUMNS = ("file_path", "member", "member_name", "stored_name", "method", "flags", "packed", "unpacked", "checksum")
UNPACKED = T.StructType([T.StructField("kind", T.StringType()), *LINES_SCHEMA.fields,
                         T.StructField("lines", T.LongType()), T.StructField("problem", T.StringType())])


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return unquote(path).rstrip("/")


def relative_path(path_col: str, root: str):
    """Archive path relative to the landing root, as the listing names it."""
    return F.regexp_replace(F.col(path_col), "^.*?" + re.escape(_root_path(root)) + "/", "")


def list_archives(spark: SparkSession, root: str, pattern: str = "*.zip") -> DataFrame:
    """Every archive under ``root`` (recursively) with its relative path.

    ``content`` is never selected, so listing reads no file data. Spark leaves
    out files of no bytes.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root))
    return files.select("path", relative_path("path", root).alias("file_path"), "modificationTime", "length")


def _as_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins what the text reader split at line feeds, up to 1,024 of them at a time."""
    current, place = None, 0
    for batch in batches:
        file = batch["path"].dictionary_encode().indices.to_numpy()
        block = batch["block"].to_numpy()
        changes = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
        rows = []
        for first, last in pairwise([0, *changes.tolist(), len(batch)]):
            if first == last:
                continue
            split = (batch["path"][first].as_py(), int(block[first]))
            if split != current:
                current, place = split, 0
            for k in range(first, last, 1024):
                data = b"\n".join(batch["data"][k:min(k + 1024, last)].to_pylist()) + b"\n"
                rows.append({"path": unquote(split[0]), "block": split[1], "place": place, "size": len(data), "data": data})
                place += len(data)
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("path", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("data", pa.binary())]))


def archive_pieces(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """The bytes of the listed archives: ``path``, ``start`` in the archive, ``size`` and ``data``.

    Spark's text reader takes files in splits and ends each row at a line feed;
    any other byte passes unchanged. A row belongs to the split it starts in,
    so a split's first byte follows from the bytes of the splits before it.
    """
    # Names only, as Spark lists them on its driver too; signs of patterns are escaped.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", r.path) for r in listing.select("path").toLocalIterator()]
    if not paths:
        return spark.createDataFrame([], "path string, start bigint, size bigint, data binary")
    rows = spark.read.format("text").option("lineSep", "\n").load(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("data"))
    pieces = stored_side(rows.mapInArrow(_as_pieces, PIECES), "archive-pieces")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("path", "block").agg(F.sum("size").alias("bytes")).select(
        "path", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(stored_side(blocks, "archive-splits"), ["path", "block"]).select(
        "path", (F.col("before") + F.col("place")).alias("start"), "size", "data")


def _described(exc: Exception) -> str:
    if isinstance(exc, MemoryError):
        raise exc
    return f"{type(exc).__name__}: {exc}"


def _directory(archive: pa.Table, pieces: pa.Table) -> pa.Table:
    """The members of one archive, from its last bytes."""
    row = {k: archive[k][0].as_py() for k in ("path", "file_path", "length", "tail")}
    pieces = pieces.sort_by("start")
    first = pieces["start"][0].as_py() if len(pieces) else 0
    data = b"".join(pieces["data"].to_pylist())[:row["length"] - first]
    members = []
    try:
        end = data.rfind(b"PK\5\6")
        # The directory, what follows it, and the longer form of its end.
        needed = int.from_bytes(data[end + 12:end + 16], "little") + len(data) - end + 200
        if first and end >= 0 and row["tail"] < needed <= row["length"]:
            return pa.Table.from_pylist([row | {"outcome": "longer", "tail": needed}], _members_arrow())
        with zipfile.ZipFile(io.BytesIO(data)) as found:
            # The end names the number of entries, unless there are too many for its two bytes.
            if int.from_bytes(data[end + 10:end + 12], "little") not in (len(found.infolist()), 0xFFFF):
                raise zipfile.BadZipFile("directory has lost entries")
            infos = sorted((i for i in found.infolist() if not i.is_dir()), key=lambda i: i.header_offset)
            stops = [i.header_offset for i in infos[1:]] + [found.start_dir]
        for k, (i, stop) in enumerate(zip(infos, stops)):
            if first + i.header_offset < 0 or i.header_offset + 30 > stop:
                row |= {"outcome": "damaged", "detail": f"BadZipFile: no place for member {i.filename}"}
                return pa.Table.from_pylist([row], _members_arrow())
            members.append(row | {
                "outcome": "read", "member": k, "member_name": i.filename, "stored_name": i.orig_filename,
                "first": first + i.header_offset, "stop": first + stop, "method": i.compress_type, "flags": i.flag_bits,
                "packed": i.compress_size, "unpacked": i.file_size, "checksum": i.CRC})
    except Exception as exc:
        members = [row | {"outcome": "unreadable", "detail": _described(exc)}]
    return pa.Table.from_pylist(members or [row | {"outcome": "read"}], _members_arrow())


def _members_arrow() -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, MEMBERS.split(","))])


def read_directories(listing: DataFrame, pieces: DataFrame) -> DataFrame:
    """One row per member, and one for each archive that has none or can't be used (``outcome``, ``detail``)."""
    def found(archives: DataFrame) -> DataFrame:
        ends = pieces.join(archives.select("path", F.col("length").alias("_length"), F.col("tail").alias("_tail")), "path").where(
            F.col("start") + F.col("size") > F.col("_length") - F.col("_tail")).select("path", "start", "data")
        return stored_side(archives.groupBy("path").cogroup(ends.groupBy("path")).applyInArrow(_directory, MEMBERS), "archive-members")

    members = found(listing.select("path", "file_path", "length", F.lit(TAIL_BYTES).cast("long").alias("tail")))
    longer = members.where(F.col("outcome") == "longer")
    if longer.isEmpty():
        return members
    return members.where(F.col("outcome") != "longer").unionByName(found(longer.select("path", "file_path", "length", "tail")))


class _Stream(io.RawIOBase):
    """Pieces of bytes, one after another, as a file that is read once."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not len(self.rest):
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _opened(member: dict, pieces: Iterator[bytes]):
    """One member as a file of its unpacked bytes, which fails at its end if its checksum doesn't fit."""
    source = io.BufferedReader(_Stream(pieces))
    header = source.read(30)
    name, extra = (int.from_bytes(header[k:k + 2], "little") for k in (26, 28))
    stored = source.read(name).decode("utf-8" if member["flags"] & 0x800 else "cp437")
    source.read(extra)
    if header[:4] != b"PK\3\4" or stored != member["stored_name"]:
        raise zipfile.BadZipFile("member isn't where the directory says")
    if member["flags"] & 1:
        raise zipfile.BadZipFile("member is encrypted")
    info = zipfile.ZipInfo(member["member_name"])
    info.compress_type, info.compress_size, info.file_size, info.CRC = (member[k] for k in ("method", "packed", "unpacked", "checksum"))
    return zipfile.ZipExtFile(source, "r", info)


def _iter_member_lines(stream) -> Iterator[bytes]:
    """Lines of one member without terminators (LF, with CR stripped)."""
    pending = b""
    while True:
        chunk = stream.read(CHUNK_BYTES)
        if not chunk:
            break
        parts = (pending + chunk).split(b"\n")
        pending = parts.pop()
        for line in parts:
            yield line[:-1] if line.endswith(b"\r") else line
    if pending:
        yield pending[:-1] if pending.endswith(b"\r") else pending


_UNPACKED_ARROW = pa.schema([("kind", pa.string()), ("file_path", pa.string()), ("member_name", pa.string()), ("line_no", pa.int64()),
                             ("raw_line", pa.binary()), ("lines", pa.int64()), ("problem", pa.string())])


def _lines_batch(member: dict, start: int, lines: list[bytes]) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array(["lines"] * n), pa.array([member["file_path"]] * n), pa.array([member["member_name"]] * n),
         pa.array(range(start, start + n), pa.int64()), pa.array(lines, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())],
        schema=_UNPACKED_ARROW)


def _member_rows(member: dict, pieces: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """All lines of a member, then a row with their number, the first one, and what is wrong with the member."""
    held, start, first, problem = [], 1, None, None
    try:
        with _opened(member, pieces) as stream:
            for line in _iter_member_lines(stream):
                held.append(line)
                if len(held) >= BATCH_ROWS:
                    first = held[0] if start == 1 else first
                    yield _lines_batch(member, start, held)
                    start, held = start + len(held), []
    except Exception as exc:
        problem = _described(exc)
    if held:
        first = held[0] if start == 1 else first
        yield _lines_batch(member, start, held)
    yield pa.RecordBatch.from_pylist([{"kind": "members", "file_path": member["file_path"], "member_name": member["member_name"],
                                       "raw_line": first, "lines": start + len(held) - 1, "problem": problem}], _UNPACKED_ARROW)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members one after another, from their pieces in order."""
    rows = ((*(batch[c][k].as_py() for c in MEMBER_COLUMNS), batch["data"][k]) for batch in batches for k in range(len(batch)))
    for _, pieces in groupby(rows, itemgetter(0, 1)):
        head = next(pieces)
        data = (row[-1].as_py() for group in ([head], pieces) for row in group)
        yield from _member_rows(dict(zip(MEMBER_COLUMNS, head)), data)


def unpack_members(members: DataFrame, pieces: DataFrame) -> DataFrame:
    """The lines of all members, and a row for each member (``kind`` tells which).

    Members are numbered from the largest on and dealt to tasks in turn; there
    is one row per member file to number.
    """
    tasks = min(max(members.count(), 1), MOST_TASKS)
    turn = F.row_number().over(Window.orderBy(F.desc("packed"), "file_path", "member")) - 1
    dealt = stored_side(members.select("path", "first", "stop", *MEMBER_COLUMNS, (turn % tasks).cast("int").alias("task")), "dealt-members")
    begin, end = F.greatest("start", "first"), F.least(F.col("start") + F.col("size"), "stop")
    parts = (pieces.join(dealt, "path").where(begin < end)
             .select("task", begin.alias("start"), *MEMBER_COLUMNS,
                     F.substring("data", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")).alias("data")))
    return (parts.repartitionById(tasks, "task").sortWithinPartitions("file_path", "member", "start")
            .select(*MEMBER_COLUMNS, "data").mapInArrow(_unpack, UNPACKED))


@dataclass
class ArchiveInput:
    """Unpacked archives.

    ``archives`` has a row for each with its ``outcome``: ``read``, ``damaged`` or
    ``unreadable``, and ``detail``. An archive that is damaged anywhere gives no
    lines at all. ``members`` holds ``lines`` and ``n_fields`` (of the first
    line) of each member of the others, and ``lines`` their lines.
    """

    archives: DataFrame
    members: DataFrame
    lines: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.archives.where(F.col("outcome") != "read").select(
            "file_path", F.lit("unreadable").alias("reason"), "detail", "outcome")

    def short_members(self, min_fields: int) -> DataFrame:
        """Members whose first line has too few fields."""
        return self.members.where((F.col("n_fields") < min_fields) & (F.col("lines") > 0))

    def kept_lines(self, min_fields: int) -> DataFrame:
        """The lines of all other members."""
        kept = self.members.where(F.col("n_fields") >= min_fields).select("file_path", "member_name").distinct()
        return self.lines.join(stored_side(kept, "kept-members"), ["file_path", "member_name"], "left_semi")


def read_archives(spark: SparkSession, root: str, listing: DataFrame | None = None, path: str | None = None) -> ArchiveInput:
    """Every archive under ``root`` (or of a given ``listing``), unpacked once.

    The lines are stored by month below ``path`` (or the checkpoint folder), so
    period filters skip whole folders. In a ``path`` that is used again, months
    that aren't among the archives stay as they are.
    """
    ship_package(spark)
    listing = stored_side((listing if listing is not None else list_archives(spark, root)).select("path", "file_path", "length"), "archives")
    pieces = archive_pieces(spark, listing)
    directories = read_directories(listing, pieces)
    named = directories.where(F.col("member").isNotNull())
    month = month_from_path("file_path")
    path = path or scratch_path(spark, "lines")
    (unpack_members(named, pieces).withColumns({"ano": F.coalesce(F.substring(month, 1, 4), F.lit("none")),
                                                "mes": F.coalesce(F.substring(month, 6, 2), F.lit("none"))})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "ano", "mes").parquet(path))
    partitions = [T.StructField(c, T.StringType()) for c in ("ano", "mes")]
    stored = spark.read.schema(T.StructType(UNPACKED.fields + partitions)).parquet(path)

    # A kept folder can hold members of archives that are gone or have changed.
    found = stored.where(F.col("kind") == "members").join(named.select("file_path", "member_name").distinct(),
                                                          ["file_path", "member_name"], "left_semi")
    counted = stored_side(fields_frame(found, {}, clean=False, keys=("file_path", "member_name", "lines", "problem")), "members")
    damage = counted.where(F.col("problem").isNotNull()).groupBy("file_path").agg(F.min_by("problem", "member_name").alias("problem"))
    archives = stored_side(
        directories.groupBy("file_path").agg(F.first("outcome").alias("outcome"), F.first("detail").alias("detail"))
        .join(damage, "file_path", "left").select(
            "file_path", F.when(F.col("problem").isNotNull(), "damaged").otherwise(F.col("outcome")).alias("outcome"),
            F.coalesce("problem", "detail").alias("detail")), "archive-outcomes")
    members = stored_side(counted.join(archives.where(F.col("outcome") == "read"), "file_path", "left_semi").select(
        "file_path", "member_name", "n_fields", "lines"), "members")
    lines = stored.where(F.col("kind") == "lines").select(*LINES_SCHEMA.names, "ano", "mes").join(
        members.select("file_path", "member_name").distinct(), ["file_path", "member_name"], "left_semi")
    return ArchiveInput(archives, members, lines)
