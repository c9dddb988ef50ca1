"""Links between the tokens of two vocabularies against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadlake.llm import token_alignment, vocabularies

WORDS = "aligned tokens of naïve Übergröße 12,345.67 $x_y don't 東京都 🙂🙃 <s> <|endoftext|> \n\n  \t a e qqqzzxx".split(" ")


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    return (vocabularies.BytePairs(f"{folder}/byte_bpe_50k.tiktoken"), vocabularies.SentencePieces(f"{folder}/piece_bpe_32k.model"))


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def plain(rows) -> list[tuple]:
    """All links one by one, with tokens and their bytes from the libraries themselves."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The signs that stand for bytes in the first vocabulary's entries.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def b_bytes(k: int) -> bytes:
        piece = b_model.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()

    docs = []
    for key, body in rows:
        groups = []
        if body:
            a = [(k, bytes(signs[c] for c in a_model.id_to_token(k))) for k in a_model.encode(" " + body, add_special_tokens=False).ids]
            b = [(k, b_bytes(k)) for k in b_model.encode(body)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + body).encode():
                left, right, size_a, size_b = [], [], 0, 0
                a.reverse(), b.reverse()
                while a or b:
                    if size_a <= size_b and a:
                        k, x = a.pop()
                        left.append(k)
                        size_a += len(x)
                    else:
                        k, x = b.pop()
                        right.append(k)
                        size_b += len(x)
                    if size_a == size_b:
                        groups.append((left, right))
                        left, right = [], []
        docs.append((key, groups))
    links = [collections.Counter((a, b) for left, right in groups for a in left for b in right) for _, groups in docs]
    held = collections.Counter(pair for found in links for pair in found)
    top = collections.Counter()
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    out = []
    for (key, groups), found in zip(docs, links):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((key, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(found.values()),
                    sum(n for p, n in found.items() if held[p] == top[p[0]]), sum(n * held[p] for p, n in found.items()),
                    sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{}, {"RUN_BYTES": 200, "FAN": 3, "LARGE": 2}], ids=["usual", "small"])
def test_links_equal_plain_ones(spark, tmp_path, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(token_alignment, name, value)
    rows = [(k, text(k, 1 + k * 3)) for k in range(30)] + [(40, None), (41, ""), (42, " "), (43, "\x00"), (44, text(3, 10)), (None, "word")]
    rows.append(rows[5])
    spark.createDataFrame([(*r, 1, "own") for r in rows], "doc_id long, text string, n_a int, part string").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, token_alignment.corpus_alignment(spark, str(tmp_path)).collect()), key=str) == plain(rows)


def test_large_groups_count_distinct_tokens(encoders, monkeypatch):
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 5, 60), draw.integers(0, 4, 60)
    both = token_alignment.Aligned(a, b, np.full(60, 2), np.where(np.arange(60) % 20 < 18, 1, 11))
    owner = np.arange(len(both.many_a)) // 2
    numbers = token_alignment.Pairs(5, 4)
    every = both.links(numbers, owner, len(owner))
    monkeypatch.setattr(token_alignment, "LARGE", 0)
    assert all((x == y).all() for x, y in zip(every, both.links(numbers, owner, len(owner)), strict=True))


def test_no_documents(spark, encoders):
    docs = spark.createDataFrame([], "doc_id long, text string")
    runs = token_alignment.link_runs(docs, *encoders)
    total, counts = token_alignment.counted(runs, encoders[1].size)
    assert token_alignment.document_links(runs, counts).collect() == [] == token_alignment.token_pairs(total, 1, 1).collect()


def test_pairs_as_rows(spark, encoders):
    docs = spark.createDataFrame([(1, "tokens"), (2, "tokens tokens"), (3, "other")], "doc_id long, text string")
    total, _ = token_alignment.counted(token_alignment.link_runs(docs, *encoders), encoders[1].size)
    pairs = token_alignment.token_pairs(total, encoders[0].size, encoders[1].size)
    own = {(a, b) for a in encoders[0].spaced("tokens") for b in encoders[1].spaced("tokens")}
    assert {(r.a, r.b) for r in pairs.filter(F.col("documents") == 2).collect()} == own and pairs.filter("best").count() > 0


def test_long_texts_in_parts(encoders):
    body = " ".join(text(k, 2000) for k in range(20))
    pieces = list(vocabularies.parts(body))
    assert len(pieces) > 3 and " ".join(pieces) == body
    for e in encoders:
        assert [t for p in pieces for t in e.spaced(p)] == e.spaced(body)
    assert encoders[0].count(body) == len(encoders[0].encode(body))


def test_long_gaps(encoders):
    """Gaps below and above the limit give the same tokens, also beyond what the pattern can take."""
    first = encoders[0]
    for gap, after in (("   \n", "x"), ("\n", "don't"), (" ", "1"), (" ", ""), ("\t", ",")):
        for n in (9_999, 10_001):
            body = "word" + gap * n + after
            assert first.encode(body) == first._encoding.encode_ordinary(body)
    assert len(first.encode("a" + " " * 1_000_000 + "b")) == 1_000_001
    assert np.sum(first.lengths[first.encode("a" + " \n" * 1_000_000 + "b")]) == 2_000_002
