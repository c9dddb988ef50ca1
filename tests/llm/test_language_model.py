"""Byte-level scores against a plain context-tree version that follows the definition."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from cadlake.llm import context_tree, language_model

DEPTH = context_tree.DEPTH


def weighted(samples, depth=0):
    """log probability that the weighted tree gives to the bits of ``samples``, pairs of a context and a bit."""
    if not samples:
        return 0.0
    ones = sum(bit for _, bit in samples)
    own = (math.lgamma(len(samples) - ones + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(len(samples) + 1)
           - math.log(math.pi))
    if depth == DEPTH:
        return own
    children = {}
    for context, bit in samples:
        children.setdefault(context[depth], []).append((context, bit))
    return np.logaddexp(own, sum(weighted(c, depth + 1) for c in children.values())) - math.log(2)


def coded(text):
    """Each byte of a text as it is coded, with the classes of the bytes before it."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    data = b"\n" * DEPTH + " ".join(re.findall(r"[^\x20\x09-\x0D]+", lower)).encode() + b"\n"
    classes = context_tree.CLASS[np.frombuffer(data, np.uint8)].tolist()
    return [(tuple(classes[i - DEPTH:i][::-1]), data[i]) for i in range(DEPTH, len(data))]


def plain_scores(learnt, texts):
    """log10 probability of each text after the texts learnt."""
    seen = {}
    for text in learnt:
        for context, byte in coded(text):
            for level in range(8):
                seen.setdefault((level, byte >> (8 - level)), []).append((context, byte >> (7 - level) & 1))
    out = []
    for text in texts:
        total = 0.0
        for context, byte in coded(text):
            for level in range(8):
                before = seen.get((level, byte >> (8 - level)), [])
                total += weighted(before + [(context, byte >> (7 - level) & 1)]) - weighted(before)
        out.append(total / math.log(10))
    return out


@pytest.mark.parametrize("resolution", [1 << 23, 40, 0])
def test_scores_equal_a_plain_context_tree(spark, monkeypatch, resolution):
    """Whether the predictions are sent to the tasks, joined, or both."""
    monkeypatch.setattr(language_model, "CONTEXT_RESOLUTION", resolution)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["the", "Then", "other", "é€", "7", "ab\tc"], k=4)) for _ in range(25)]
    texts += ["", None, "  ", "zzz unseen!", texts[0], "the the the the the the"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in language_model.score_documents(
        spark.createDataFrame(rows, "doc_id int, text string, score string")).collect()}
    assert {r.held_out for r in found.values()} == {True, False}
    wanted = plain_scores([t for i, t, _ in rows if not found[i].held_out], texts)
    for i, score in enumerate(wanted):
        assert found[i].score == pytest.approx(score, rel=1e-4), texts[i]
        assert found[i].bits_per_byte == pytest.approx(-score / math.log10(2) / len(coded(texts[i])), rel=1e-4)


def test_bytes_after_a_context_sum_to_one():
    """Also where only some of them were seen, and after a context that wasn't."""
    draw = np.random.default_rng(5)
    contexts = np.unique(draw.integers(0, 1 << 5 * DEPTH, 40))
    keys = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counts = draw.poisson(0.05, len(keys)) * draw.integers(1, 1000, len(keys))
    counts[:256] = 0
    logs = context_tree.byte_logs(keys, counts, context_tree.mix_above(*context_tree.sums_below(keys, counts)))
    assert np.allclose((10 ** logs).reshape(-1, 256).sum(axis=1), 1)


def test_parts_stay_whole_across_batches():
    import pyarrow as pa

    width = 1 << context_tree.BELOW_SPLIT
    keys = np.sort(np.random.default_rng(1).integers(0, 30 * width, 500))
    for size in (1, 3, 50, 500):
        batches = [pa.RecordBatch.from_arrays([pa.array(keys[k:k + size])] * 2, ["key", "n"]) for k in range(0, 500, size)]
        blocks = [block for block, _ in language_model._whole_parts(iter(batches))]
        assert np.array_equal(np.concatenate(blocks), keys)
        parts = [set((b // width).tolist()) for b in blocks]
        assert sum(map(len, parts)) == len(set.union(*parts))


def test_sorted_keys_are_looked_up_with_their_repeats():
    import pyarrow as pa

    known = language_model._Frequent(pa.table({"key": [7, 3, 9], "log": [-0.5, -1.0, -2.0]}))
    logs, found = known.in_order(np.array([1, 3, 3, 8, 9, 9, 12]))
    assert logs.tolist() == [0, -1, -1, 0, -2, -2, 0] and found.tolist() == [False, True, True, False, True, True, False]
    assert [len(x) for x in known.in_order(np.zeros(0, np.int64))] == [0, 0]
