"""Archives on any storage, in splits, with many members, and damaged in any way.

All archive contents and all damage are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from cadlake.sources import archives


def lines_of(seed: int, n: int) -> list[bytes]:
    draw = random.Random(seed)
    return [b";".join(b'"%d"' % draw.randrange(10 ** 9) for _ in range(draw.randint(1, 40))) for _ in range(n)]


def archive(path: str, members: dict[str, list[bytes]], method: int = zipfile.ZIP_DEFLATED) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", method) as out:
        for name, lines in members.items():
            out.writestr(name, b"\n".join(lines))
    return path


def found_lines(found: archives.ArchiveInput) -> collections.Counter:
    return collections.Counter((r.file_path, r.member_name, r.line_no, bytes(r.raw_line)) for r in found.lines.collect())


def as_lines(path: str, members: dict[str, list[bytes]]) -> list[tuple]:
    return [(path, name, k, line) for name, lines in members.items() for k, line in enumerate(lines, 1)]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_archives_in_many_splits_on_storage_that_only_spark_reads(spark, tmp_path, small_splits):
    members = {"A": lines_of(1, 500), "dir/B é": lines_of(2, 90), "C": [b"one line"], "D": []}
    names = {"ano=2025/mes=01/a (1)+b%20c.zip": zipfile.ZIP_DEFLATED, "2025-02/{x}[1]*.zip": zipfile.ZIP_STORED,
             "2025-02/z.zip": zipfile.ZIP_BZIP2}
    for name, method in names.items():
        archive(f"{tmp_path}/{name}", members, method)
    spark.conf.set("fs.viewfs.mounttable.register.link./landing", f"file://{tmp_path}")
    found = archives.read_archives(spark, "viewfs://register/landing")
    assert found_lines(found) == collections.Counter(row for name in names for row in as_lines(name, members))
    assert {(r.member_name, r.lines) for r in found.members.collect()} == {(k, len(v)) for k, v in members.items()}
    assert {r.n_fields for r in found.members.where("member_name = 'C'").collect()} == {1}


def test_each_large_member_has_its_own_task(spark, tmp_path):
    archive(f"{tmp_path}/a.zip", {f"M{k}": lines_of(k, 300) for k in range(4)})
    listing = archives.list_archives(spark, str(tmp_path))
    pieces = archives.archive_pieces(spark, listing)
    rows = archives.unpack_members(archives.read_directories(listing, pieces), pieces)
    tasks = rows.select("member_name", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == 4 == len({r.task for r in tasks})


def test_directory_longer_than_the_first_look(spark, tmp_path, monkeypatch, small_splits):
    members = {f"member {k:04}": [b"%d" % k] for k in range(300)}
    archive(f"{tmp_path}/many.zip", members)
    archive(f"{tmp_path}/few.zip", {"M": [b"x"]})
    monkeypatch.setattr(archives, "TAIL_BYTES", 200)
    found = archives.read_archives(spark, str(tmp_path))
    assert found_lines(found) == collections.Counter(as_lines("many.zip", members) + [("few.zip", "M", 1, b"x")])


def test_any_damage_is_one_reject(spark, tmp_path):
    """Each archive has one changed bit, is cut short or is none at all. None stops the run or gives wrong lines."""
    members = {"A": lines_of(3, 4), "B": lines_of(4, 2)}
    whole = open(archive(f"{tmp_path}/whole.zip", members), "rb").read()
    damaged = {"text.zip": b"no archive\n", "end.zip": b"PK\5\6" + bytes(30)}
    damaged |= {f"bit{k}.zip": whole[:k // 8] + bytes([whole[k // 8] ^ 1 << k % 8]) + whole[k // 8 + 1:]
                for k in random.Random(5).sample(range(len(whole) * 8), 400)}
    damaged |= {f"cut{k}.zip": whole[:k] for k in range(1, len(whole), 97)}
    for name, data in damaged.items():
        with open(f"{tmp_path}/{name}", "wb") as out:
            out.write(data)
    found = archives.read_archives(spark, str(tmp_path))
    outcomes = {r.file_path: r.outcome for r in found.archives.collect()}
    assert outcomes.keys() == {"whole.zip", *damaged} and outcomes["whole.zip"] == "read" and outcomes["text.zip"] == "unreadable"
    assert set(outcomes.values()) == {"read", "damaged", "unreadable"}
    assert found.unreadable.count() == sum(x != "read" for x in outcomes.values()) > 350
    lines = collections.defaultdict(list)
    for r in found.lines.collect():
        lines[r.file_path].append((r.line_no, bytes(r.raw_line)))
    wanted = sorted((k, line) for _, _, k, line in as_lines("", members))
    # Bits of dates, rights and member names don't touch the lines.
    assert all(sorted(lines[name]) == wanted or name in ("end.zip",) for name, outcome in outcomes.items() if outcome == "read")
    assert lines.keys() <= {name for name, outcome in outcomes.items() if outcome == "read"}
