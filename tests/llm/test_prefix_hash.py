"""Spans, extensions and neighbours against plain string operations."""

from __future__ import annotations

import hashlib
import random

import pytest

from millrace.llm.prefix_hash import Hashed, Joined, common_extension, compare_neighbours, fingerprint, likeness, same_span


def shared(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_spans_and_extensions():
    pick = random.Random(1)
    for _ in range(400):
        a, b = ("".join(pick.choice("aé") for _ in range(pick.randint(0, 12))) for _ in range(2))
        b = a[:pick.randint(0, 12)] + b
        x, y = Hashed(a), Hashed(b)
        assert common_extension(x, y) == shared(a, b)
        assert common_extension(x, y, from_end=True) == shared(a[::-1], b[::-1])
        i, j = pick.randint(0, len(a)), pick.randint(0, len(b))
        size = pick.randint(0, min(len(a) - i, len(b) - j))
        assert same_span(x, i, y, j, size) == (a[i:i + size] == b[j:j + size])
        assert fingerprint(Joined(x, i, y, j)) == fingerprint(Hashed(a[:i] + b[:j]))
        assert (fingerprint(x) == fingerprint(y)) == (a == b)


def common_subsequence(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_likeness_counts_all_common_parts():
    pick = random.Random(4)
    text = "".join(pick.choice("abcdefghij klmé") for _ in range(600))
    assert likeness(Hashed(text), Hashed("#" + text[1:-1] + "#")) == 598 / 600
    counted = possible = 0
    for _ in range(40):
        edited = text
        for _ in range(3):
            at = pick.randint(0, len(edited))
            edited = edited[:at] + "x" * pick.randint(0, 9) + edited[at + pick.randint(0, 9):]
        found = likeness(Hashed(text), Hashed(edited)) * max(len(text), len(edited))
        most = common_subsequence(text, edited)
        assert 0.75 * most < found <= most + 1e-6  # edits close to each other may hide what lies between them
        counted, possible = counted + found, possible + most
    assert counted > 0.95 * possible
    unlike = "".join(pick.choice("nopqrstuvw") for _ in range(600))
    assert likeness(Hashed(text), Hashed(unlike)) == 0 and likeness(Hashed(""), Hashed("")) == 1


@pytest.mark.parametrize("parts", [1, 7])
def test_neighbours(spark, documents, parts):
    pick = random.Random(2)
    rows = [(i, "".join(pick.choice("ab 🙂é") for _ in range(pick.randint(0, 300)))) for i in range(90)]
    rows += [(200, None), (201, "x"), (202, "same text"), (203, "same text")]
    got = compare_neighbours(documents(rows).repartition(parts), "doc_id", "text").collect()
    ordered = [(k, t or "") for k, t in sorted(rows, reverse=True)]
    following = {k: n for (k, _), (_, n) in zip(ordered, ordered[1:] + ordered[:1])}
    assert sorted(r.doc_id for r in got) == sorted(k for k, _ in rows)
    for r in got:
        text = dict(ordered)[r.doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[r.doc_id][:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fingerprint(Hashed(text)) and r.edited_fingerprint == fingerprint(Hashed(edited))
        assert 0 <= r.near_next <= 1 and r.near_edited >= 0.5 * (len(text) > 0)
        assert (r.near_edited == 1) == (edited == text) and (r.near_next == 1) == (following[r.doc_id] == text)


def test_odd_rows(documents):
    rows = [(None, "b"), (None, "c"), (1, "a"), (1, "a")]
    got = compare_neighbours(documents(rows), "doc_id", "text").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None", "None"]
    assert compare_neighbours(documents([]), "doc_id", "text").collect() == []
    alone = compare_neighbours(documents([(1, "abcd")]), "doc_id", "text").collect()
    assert [(r.near_next, r.edited_sha256) for r in alone] == [(1.0, hashlib.sha256(b"abab").hexdigest())]
