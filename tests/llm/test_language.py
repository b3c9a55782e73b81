"""Held-out accuracy, codewords, and texts that have no language."""

from __future__ import annotations

import random

import numpy as np
import pytest

from millrace.llm import language
from millrace.llm.language import codewords, features, predict_languages

ALPHABETS = {"en": "theandofing", "de": "derschungü", "el": "αβγδεζηθ", "ru": "абвгдежз", "es": "ñodelaque", "fr": "éèlesaux", "tr": "ığşçöbir"}


def prose(pick: random.Random, lang: str) -> str:
    return " ".join("".join(pick.choice(ALPHABETS[lang]) for _ in range(pick.randint(1, 8))) for _ in range(pick.randint(5, 60)))


@pytest.mark.parametrize("count", [1, 2, 4, 7])
def test_held_out_accuracy(documents, count):
    pick = random.Random(count)
    rows = [(i, prose(pick, lang), lang, "web") for i in range(400) for lang in [pick.choice(list(ALPHABETS)[:count])]]
    truth = {r[0]: r[2] for r in rows}
    got = predict_languages(documents(rows), "doc_id", "text", "lang").collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 400 and 50 < len(held) < 110
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_codewords_stay_apart():
    for n in (2, 4, 5, 6, 40):
        code = codewords(n)
        assert set(np.unique(code)) == {-1, 1} and (np.abs(code.sum(axis=0)) < n).all()
        least = min(int((code[a] != code[b]).sum()) for a in range(n) for b in range(a))
        assert least >= (1 if n == 2 else 3)


def test_features_cover_the_whole_text(monkeypatch):
    text = "Ab Çd, 12 ef. " * 40 + "zzz"
    whole = features(text)
    monkeypatch.setattr(language, "SLICE_CHARS", 50)
    assert np.abs(features(text) - whole).sum() < 0.6  # cuts between slices count a few sequences twice
    assert features("12 .,") is None and features("") is None


def test_odd_rows(documents):
    rows = [(1, "abc", "en", "a"), (2, None, "en", "a"), (None, "12 !", "en", "a"), (3, "abc", None, "a"), (3, "abc", None, "a")]
    got = predict_languages(documents(rows), "doc_id", "text", "lang").collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [("1", "en"), ("2", "und"), ("3", "en"), ("3", "en"), ("None", "und")]
    assert predict_languages(documents([]), "doc_id", "text", "lang").collect() == []
    unlabelled = predict_languages(documents([(1, "abc", None, "a")]), "doc_id", "text", "lang").collect()
    assert [(r.lang_pred, r.score) for r in unlabelled] == [("und", 0.0)]
