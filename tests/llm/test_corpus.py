"""The corpus operators against plain versions of what they compute.

All texts, labels, conversations and personal values are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadlake.llm import (chat, decontamination, jobs, language_model, near_duplicates, packing, pseudonyms,
                         quality, repeated_passages, token_counts, toxicity)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "ka lo mi tu ve sho ran dé".split() for b in "n r st ble po qui".split()]
LOWER = {c: c + 32 for c in range(65, 91)}


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(n))


def edited(text: str, *places: int) -> str:
    parts = text.split(" ")
    for p in places:
        parts[p] = "edited"
    return " ".join(parts)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows; with columns named as results are."""
    long, passage = words(1, 300), words(2, 120)
    texts = [long, long, edited(long, 150), edited(long, 40, 200), edited(long, *range(0, 300, 9)), passage,
             words(3, 80) + "\n" + passage + "\n" + words(4, 90), passage + " " + passage, "One TWO three", "one two THREE",
             "", None, " \t\n", "word", "x" * 3000, "é" * 900, words(5, 30_000)]
    rows = [(i, t, "en", 1.0, True) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", 1.0, True), (None, long, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, kept boolean").cache()


def same(rows, wanted) -> None:
    assert collections.Counter(map(tuple, rows)) == collections.Counter(wanted)


def test_near_duplicates(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = SPACED.findall((r.text or "").translate(LOWER))
        sets.append({tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = collections.defaultdict(list)
    for g, r in zip(group, rows):
        ids[g].append(r.doc_id)
    name = lambda g: min((i for i in ids[g] if i is not None), default=None)
    same(near_duplicates.near_duplicates(docs).collect(),
         [(r.doc_id, len(s), name(g), r.doc_id == name(g)) for r, s, g in zip(rows, sets, group)])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r, g in zip(rows, group) if r.doc_id == name(g)}


def test_the_pipeline_drops_copies_from_80_per_cent_on(spark, tmp_path):
    # Each edit inside a text of 304 words changes 5 of its 300 shingles: 82 % and 79 % alike.
    pairs = [(2 * k + j, edited(words(50 + k, 304), *range(10, 10 + 10 * n * j, 10)))
             for k, n in enumerate([6] * 10 + [7] * 10) for j in (0, 1)]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()}
    assert kept == {*range(0, 20, 2), *range(20, 40)}


@pytest.mark.parametrize("part", [1, 3])
def test_large_hubs_are_compared_in_parts(spark, docs, monkeypatch, part):
    # A chain besides the other rows: each text is linked with the next few only.
    chain, text = [], words(77, 300)
    for i in range(30):
        text = edited(text, 10 * i)
        chain.append((100 + i, text))
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(chain, "doc_id long, text string"))
    whole = {tuple(r) for r in near_duplicates.near_duplicates(rows).collect()}
    assert {r[2] for r in whole if r[0] and r[0] >= 100} == {100}
    monkeypatch.setattr(near_duplicates, "PART", part * near_duplicates.LEAST)
    assert {tuple(r) for r in near_duplicates.near_duplicates(rows).collect()} == whole


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1])
def test_repeated_passages(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rows, size = docs.select("doc_id", "text").collect(), repeated_passages.LENGTH
    texts = [(r.text or "").encode() for r in rows]
    seen = collections.Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1) if len(t) < 50_000)
    wanted = []
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(t) else 0
        wanted.append((r.doc_id, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    same([(*r[:5], bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()], wanted)


def test_pseudonyms_take_their_secret_from_the_session(spark, tmp_path):
    spark.createDataFrame([(1, "card 4111 1111 1111 1111"), (2, "card 4111 1111 1111 1111")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    texts = lambda: {r.text for r in pseudonyms.corpus_pseudonyms(spark, str(tmp_path)).collect()}
    once, again = texts(), texts()
    assert len(once) == len(again) == 1 and once != again
    spark.conf.set(pseudonyms.KEY_SETTING, "made up")
    assert texts() == texts()
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_stored_tables_can_be_discarded(spark):
    table = jobs.stored(spark.range(3), "short-lived")
    folder = table.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert os.path.isdir(folder)
    jobs.discard(table, "another")
    assert os.path.isdir(folder)
    jobs.discard(table, "short-lived")
    assert not os.path.exists(folder)


def test_long_texts_in_pieces_keep_every_string(monkeypatch):
    texts = [words(6, 3000), "short", words(7, 900), words(6, 3000)]

    def strings():
        column = pa.array(texts)
        least = {int(x) for piece, _ in repeated_passages.pieces(column) for x in repeated_passages.anchors(piece)[1].view(np.int64)}
        batch = pa.RecordBatch.from_arrays([pa.array(range(4)), column, pa.array([1] * 4), pa.array([sorted(least)] * 4)], list("abcd"))
        return sorted((key, start, r["anchor"], r["copies"]) for found in repeated_passages._strings([batch]) for r in found.to_pylist()
                      for key, start in zip(r["text_key"], r["start"], strict=True))

    whole = strings()
    assert len(whole) == sum(max(len(t.encode()) - 399, 0) for t in texts)
    for size in (400, 1000, 4096):
        monkeypatch.setattr(repeated_passages, "PIECE", size)
        assert [r[:3] for r in strings()] == [r[:3] for r in whole]


def test_a_passage_in_very_many_texts_does_not_meet_in_one_task(spark, monkeypatch):
    merge_group, size = repeated_passages._merge_group, repeated_passages.LENGTH

    def small_group(group):
        assert sum(len(x) for x in group["shared"]) <= 4096
        return merge_group(group)

    monkeypatch.setattr(repeated_passages, "_merge_group", small_group)
    passage = words(6, 120)
    texts = [f"{words(2 * i, 12)} {passage} {words(2 * i + 1, 12)}" for i in range(1000, 6000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = [t.encode() for t in texts]
    seen = collections.Counter(hash(t[i:i + size]) for t in coded for i in range(len(t) - size + 1))
    found = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(rows).select("doc_id", "n_removed").collect()}
    for k, t in enumerate(coded):
        twice = [i for i in range(len(t) - size + 1) if seen[hash(t[i:i + size])] > 1]
        assert found[k] == twice[-1] + size - twice[0] >= len(passage.encode())


def test_strings_of_a_common_passage_come_back_as_few_ranges(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 50)
    ranges = repeated_passages._ranges

    def few(strings):
        found = ranges(strings)
        assert len(found) <= 3 * len(set(found["text_key"].to_pylist()))
        return found

    monkeypatch.setattr(repeated_passages, "_ranges", few)
    texts = [f"{words(2 * i, 12)} {words(6, 120)} {words(2 * i + 1, 12)}" for i in range(1000, 1200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.n_spans == 1 for r in repeated_passages.without_repeats(rows).select("n_spans").collect())


def test_copies_of_a_common_text_do_not_meet_in_one_task(spark, monkeypatch):
    cut = repeated_passages._cut

    def few(batches):
        count = 0
        for batch in batches:
            count += len(batch)
            assert count <= 400
            yield from cut(iter([batch]))

    monkeypatch.setattr(repeated_passages, "_cut", few)
    text, passage = words(8, 200), " ".join(words(8, 200).split(" ")[20:120])
    texts = [text, None, "short"] * 700 + [f"before {passage} after", words(9, 200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(16)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(rows).select("doc_id", "n_removed").collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    wanted = [len(text.encode()), 0, 0] * 700 + [len(f" {passage} ".encode()), 0]
    assert found == dict(enumerate(wanted))


def test_merge_of_front_coded_runs():
    draw = random.Random(5)
    strings = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 9))) for _ in range(300)]
    for count in (1, 2, 5, 8):
        runs = [repeated_passages.front_coded(sorted(strings[i::count])) for i in range(count)]
        merged = list(repeated_passages.merge(runs))
        assert [m[0] for m in merged] == sorted(strings)
        assert all(m[1] == repeated_passages.common_prefix(a[0], m[0], 0) for a, m in zip(merged, merged[1:]))


def test_decontamination(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, words(2, 120)[:300]), (2, "one, two: THREE!"), (3, ""), (4, None), (None, "word"), (5, words(9, 40))],
                                  "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item in items.collect():
        w = split(item.text)
        for j in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[j:j + 10])] |= {str(item.item_id)} - {"None"}
    wanted = []
    for r in docs.collect():
        w, hit, found = split(r.text), set(), set()
        for length in {len(k) for k in windows}:
            for j in range(len(w) - length + 1):
                if tuple(w[j:j + length]) in windows:
                    hit |= set(range(j, j + length))
                    found |= windows[tuple(w[j:j + length])]
        wanted.append((r.doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    same(decontamination.contamination(docs, items).collect(), wanted)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    same(decontamination.contamination(docs, items).collect(), wanted)
    clean = decontamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == sum(not w[-1] for w in wanted)


def test_quality_signals_and_cutoffs(spark, docs):
    wanted = []
    for r in docs.collect():
        t = r.text or ""
        w = SPACED.findall(t)
        triples = list(zip(w, w[1:], w[2:]))
        count = collections.Counter(triples)
        lines = [x for x in t.split("\n") if SPACED.search(x)]
        wanted.append((r.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                       len({i + k for i, x in enumerate(triples) if count[x] > 1 for k in range(3)})))
    same([r[:6] for r in quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()], wanted)
    texts = [(i, words(i, 60) if i % 5 else " ".join(x + "##" for x in words(i, 60).split(" ")), "en") for i in range(1500)]
    judged = quality.judge(spark.createDataFrame(texts, "doc_id long, text string, lang string"),
                           spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1500)], "doc_id long, quality int"))
    assert {(r.doc_id % 5 > 0) == r.kept for r in judged.collect()} == {True}


def test_quality_steps_equal_a_plain_choice(spark):
    """Strata of different sizes, one too small to prove anything and one whose good documents look bad."""
    from math import comb

    draw, rows, labels = random.Random(8), [], []
    for stratum, size, odd in (("en", 900, 0.01), ("fr", 150, 0.0), ("es", 60, 0.0), ("de", 400, 0.2)):
        for _ in range(size):
            good = draw.random() < 0.85
            noisy = draw.random() < (odd if good else 0.9)
            rows.append((len(rows), stratum, 100, draw.randint(15, 290) if noisy else 0, draw.randint(450, 650), draw.randint(0, 1),
                         draw.randint(0, 12)))
            labels.append((len(labels), int(good)))
    columns = "id long, stratum string, n_words long, n_symbols long, word_chars long, n_dup_lines long, n_repeat_words long"
    found = {r.stratum: tuple(r)[1:] for r in quality.cutoffs(
        spark.createDataFrame(rows, columns), spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    for stratum in ("en", "fr", "es", "de"):
        mine = [(r[3:], labels[r[0]][1]) for r in rows if r[1] == stratum]
        n, best, chosen = sum(good for _, good in mine), 0, (None,) * 4
        for limits in zip(*quality.CUTOFFS.values()):
            rejected = [good for signals, good in mine if any(x / 100 > limit for x, limit in zip(signals, limits))]
            wrong = sum(rejected)
            chance = sum(comb(n, k) * 0.04**k * 0.96**(n - k) for k in range(wrong + 1))
            if chance > 0.05 / 4:
                break
            if len(rejected) - wrong > best:
                best, chosen = len(rejected) - wrong, limits
        assert found[stratum] == chosen, stratum
    assert found["en"][0] and found["fr"][0] and not found["es"][0] and not found["de"][0]


def test_binomial_limit_is_exact(spark):
    from math import comb

    for n, p, level in ((300, 0.01, 0.05), (900, 0.01, 0.004), (2000, 0.02, 0.001)):
        tail, limit = 0.0, -1
        for k in range(n):
            tail += comb(n, k) * p**k * (1 - p)**(n - k)
            if tail > level:
                break
            limit = k
        found = spark.range(1).select(quality.most_rejections(F.lit(n).cast("long"), p, level)).first()[0]
        assert found == limit


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(1)
    texts, labels = [], []
    for i in range(3000):
        toxic = draw.random() < 0.15
        text = words(i, 60) + (" " + " ".join(draw.sample(["zonk", "grubber", "flimsy"], 2)) if toxic else "")
        texts.append((i, text, 7))
        if draw.random() < 0.6:
            labels.append((i, int(toxic)))
    texts += [(None, None, None), (3001, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, predicted int")
    found = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    toxic = {i for i, t, _ in texts if t and re.search("zonk|grubber|flimsy", t)}
    held_out = [r for r in found if r.held_out and r.doc_id is not None]
    assert sum((r.doc_id in toxic) == (r.predicted == 1) for r in held_out) > 0.98 * len(held_out)
    nothing = toxicity.score_documents(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in nothing.collect()} == {0}


def test_language_model(spark, docs):
    found = language_model.score_documents(docs).collect()
    assert len(found) == docs.count()
    learnt, ends = collections.Counter(), 0
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    held_out = {r.doc_id: r.held_out for r in found}
    for r in docs.collect():
        if not held_out[r.doc_id]:
            learnt.update(SPACED.findall((r.text or "").translate(LOWER)))
            ends += 1
    total, distinct = sum(learnt.values()) + ends, len(learnt) + 1
    for r in found:
        if r.doc_id is not None:
            tokens = [learnt[w] for w in SPACED.findall((rows[r.doc_id] or "").translate(LOWER))] + [ends]
            base = sum(np.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in tokens)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(c > 0 for c in tokens), total)
            assert abs(r.base_score - base) < 1e-3 * abs(base) + 1e-3 and r.score < 0


def test_batches(docs):
    rows = packing.pack(docs, packing.byte_tokens(), context=512, buckets=4, batch_tokens=2048).collect()
    assert sum(r.n_tokens for r in rows) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
    batches = collections.defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded
        batches[r.padded, r.batch].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) * p <= 2048 for (p, _), s in batches.items())


def test_batches_of_the_pipeline_carry_the_cleaned_text(spark, tmp_path):
    # The address is made up for the test.
    texts = {1: "é" * 5000 + " mail jo.doe@example.com", 2: "short", 3: "", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    clean = corpus_pipeline.replace_personal_values(spark, docs, str(tmp_path)).cache()
    pieces = collections.defaultdict(dict)
    for r in corpus_pipeline.pack_batches(spark, clean, str(tmp_path)).collect():
        pieces[r.doc_id][r.piece] = bytes(r.content)
    whole = {i: b"".join(p[k] for k in sorted(p)).decode() for i, p in pieces.items()}
    assert whole == {r.doc_id: r.text or "" for r in clean.collect()}
    assert len(pieces[1]) == 3 and "jo.doe" not in whole[1]


def test_bucket_boundaries_are_the_best():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 17]), np.array([5, 1, 7, 2, 2, 1])
    size = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
    for k in (1, 2, 3, 6, 9):
        best = min(size((*c, 17)) for c in combinations(lengths[:-1].tolist(), min(k, 6) - 1))
        assert size(packing.bucket_boundaries(lengths, counts, k)) == best
    assert packing.bucket_boundaries(lengths[:0], counts[:0], 3) == []


def test_length_histogram(docs, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 100)
    sizes = [len((r.text or "").encode()) for r in docs.collect()]
    found = token_counts.length_histogram(docs, F.coalesce(F.octet_length("text"), F.lit(0))).cache()
    for r in found.collect():
        assert r.docs == sizes.count(r.length) and r.docs_within == sum(s <= r.length for s in sizes)
        assert r.tokens_cut == sum(min(s, r.length) for s in sizes)
    assert token_counts.tokens_at(found, 1000) == sum(min(s, 1000) for s in sizes)
    assert token_counts.length_quantile(found, 0.5) == sorted(sizes)[(len(sizes) - 1) // 2]


def test_pseudonyms(spark):
    rows = ["Call +1 (487) 555-7209, or 487 555 7209.", "Again +1 (487) 555-7209", "card 4111111111111111 and 4111 1111 1111 1111",
            "on 2024-02-29 at 10.20.30.40", "mail jo.Doe7@mail3.example.com!", "Version 2.0 of 2024, 12 words", "", None, "2024-13-01 300.1.1.1",
            "key 04dbebab91ab85687d33eeaaf9ac699e1188f962"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    out = [r.text for r in pseudonyms.pseudonymised(docs, "secret").orderBy("doc_id").collect()]
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[0])[0]
    assert phone in out[1] and phone not in rows[0] and re.fullmatch(r"Call .*, or \d{3} \d{3} \d{4}\.", out[0])
    digits = re.findall(r"\d", re.search(r"card (\d{16}) and", out[2])[1])
    assert sum(int(d) if i % 2 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.sub(" ", "", re.search("and (.*)", out[2])[1]) == "".join(digits) != "4111111111111111"
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d at \d+\.\d+\.\d+\.\d+", out[3]) and out[3] != rows[3]
    assert re.fullmatch(r"mail [a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\d\.[a-z]{7}\.[a-z]{3}!", out[4]) and out[5:9] == rows[5:9]
    assert re.fullmatch("key [0-9a-f]{40}", out[9]) and out[9] != rows[9]


def test_secrets_in_capitals_get_pseudonyms_in_capitals(spark):
    # Made up for the test.
    secret = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    docs = spark.createDataFrame([(0, f"key {secret}"), (1, f"KEY {secret.upper()}")], "doc_id int, text string")
    low, high = (r.text for r in pseudonyms.pseudonymised(docs, "secret").orderBy("doc_id").collect())
    assert re.fullmatch("key [0-9a-f]{40}", low) and secret not in low and high == low.upper()


def test_numbers_with_a_wrong_check_digit_stay(spark):
    # Made up for the test: a card number, the same with another last digit, and a time in milliseconds.
    rows = ["card 4111111111111111.", "order 4111111111111112, 4111 1111 1111 1112", "at 1700000000000"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    out = [r.text for r in pseudonyms.pseudonymised(docs, "secret").orderBy("doc_id").collect()]
    assert out[0] != rows[0] and re.fullmatch(r"card \d{16}\.", out[0]) and out[1:] == rows[1:]


def test_permutation_is_one_to_one(spark):
    parts = F.array((F.col("id") / 12).cast("int"), (F.col("id") % 12).cast("int"))
    out = spark.range(84).select(pseudonyms.permute(parts, F.array(F.lit(7), F.lit(12)), "k").alias("p")).collect()
    assert sorted(tuple(r.p) for r in out) == [(a, b) for a in range(7) for b in range(12)]


def test_only_maximal_conversations_stay(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "bye"), (4, 1, "assistant", "bye"), (5, 1, None, None), (None, 0, "user", "lost"),
             (6, 0, "user", "a<|im_end|>b")]
    docs = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: (r.n_turns, r.text) for r in chat.maximal_conversations(docs).collect()}
    assert found == {2: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"),
                     4: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"),
                     5: (1, "<|im_start|>unknown\n<|im_end|>\n"), 6: (1, "<|im_start|>user\na<im_end>b<|im_end|>\n")}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(none), repeated_passages.without_repeats(none), decontamination.contamination(none, items),
                   quality.judge(none, labels), toxicity.score_documents(none, labels), language_model.score_documents(none),
                   packing.pack(none, packing.byte_tokens()), token_counts.length_histogram(none, F.octet_length("text")),
                   pseudonyms.pseudonymised(none, "k"),
                   chat.maximal_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents_and_no_raw_text(spark, tmp_path):
    """Five stages in a row: toxic, copied and contaminated documents go, and no stored text holds the card number."""
    import glob

    import pandas as pd

    passage = words(50, 30)
    texts = [words(100 + k, 120) + " card 4111111111111111" for k in range(300)]
    texts += [texts[0], words(60, 60) + " " + passage] + [words(1000 + k, 60) + " zornig" * 12 for k in range(150)]
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, int(k >= 302)) for k in range(452)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    scratch = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/scratch"
    known = set(glob.glob(f"{scratch}/*"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 301 not in kept and len(kept & {0, 300}) == 1 and len(kept & set(range(1, 300))) >= 295
    assert len(kept & set(range(302, 452))) <= 5
    stages = [f for f in set(glob.glob(f"{scratch}/*")) - known if f.split("/")[-1].rsplit("-", 1)[0] in dict(corpus_pipeline.STAGES)]
    assert len(stages) == 1 and not pd.read_parquet(stages[0])["text"].str.contains("4111111111111111").any()
