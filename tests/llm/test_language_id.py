"""Language prediction: its kernel against plain sets of n-grams, and its accuracy. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cadlake.llm import language_id

SYLLABLES = {"ab": "ka lo mi tu ve sho ran ber".split(), "cd": "ñu çe öst ürk wij zij schr oel".split(),
             "ef": "при вет мир дом лес река сон хлеб".split()}


def text(language: str, seed: int, n: int = 40) -> str:
    draw = random.Random(f"{language} {seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(n))


def ngrams(text: str) -> set[str]:
    letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    return {letters[i:i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)} if letters.strip() else set()


def test_kernel_counts_shared_ngrams():
    texts = [text(x, k) for x in SYLLABLES for k in range(4)] + ["Ab, c4!", "a"]
    model = language_id.LanguageModel.fitted([language_id.distinct_ngrams(t) for t in texts], [t[0] for t in texts])
    sets = [ngrams(t) for t in texts]
    known = set.union(*sets)
    # Landmarks are ordered by their language, which is the first letter here.
    order = sorted(range(len(texts)), key=lambda k: texts[k][0])
    asked = ["Kalo mi", "при", text("cd", 99), "12 34", "", "zz zz"]
    found = model.likeness([language_id.ngrams(t) for t in asked])
    wanted = [[len(ngrams(t) & sets[k]) / np.sqrt(max(len(ngrams(t) & known), 1) * len(sets[k])) for k in order] for t in asked]
    assert np.allclose(found, wanted, atol=1e-3)


def test_slices_lose_no_ngram(monkeypatch):
    whole = text("cd", 1, 300)
    expected = language_id.distinct_ngrams(whole)
    monkeypatch.setattr(language_id, "SLICE", 7)
    assert (language_id.distinct_ngrams(whole) == expected).all()


@pytest.fixture(scope="module")
def predictions(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("languages"))
    odd = [None, "", " 12 \n", "é", "x" * 3_000_000, text("ef", 1, 300_000)]
    rows = [(i, text(x, i), x, "own") for i, x in enumerate(["ab"] * 300 + ["cd"] * 60 + ["ef"] * 12)]
    rows += [(1000 + i, t, None, "own") for i, t in enumerate(odd)] + [rows[0], (None, text("ab", 5), "ab", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").write.parquet(f"{root}/documents.parquet")
    return rows, language_id.corpus_languages(spark, root).collect()


def test_held_out_texts_are_named(predictions):
    rows, found = predictions
    lang = {r[0]: r[2] for r in rows}
    held = [r for r in found if r.held_out and lang[r.doc_id]]
    assert len(held) > 50 and np.mean([r.lang_pred == lang[r.doc_id] for r in held]) >= 0.97


def test_every_row_has_a_result(predictions):
    rows, found = predictions
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    odd = {r.doc_id: r for r in found if r.doc_id and r.doc_id >= 1000}
    assert [odd[1000 + k].lang_pred for k in range(3)] == ["und"] * 3 and odd[1005].lang_pred == "ef"
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame([(1, "word", None)], schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert [tuple(r) for r in language_id.corpus_languages(spark, f"{tmp_path}/a").collect()] == [(1, False, "und", 0.0)]
    assert language_id.corpus_languages(spark, f"{tmp_path}/b").collect() == []
