"""Chunks by their definition; shared passages found and removed, clean text left alone."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import passages
from millrace.llm.passages import chunks, gear, repeated_passages, rolling_hash, without_spans


def words(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choice("abcdeéß") for _ in range(pick.randint(2, 9))) for _ in range(n))


def test_rolling_hash_follows_its_definition():
    data = np.frombuffer(words(random.Random(1), 60).encode(), np.uint8)
    table = gear().tolist()
    wanted = [sum(table[data[i - k]] << k for k in range(passages.WINDOW) if i >= k) % 2**16 for i in range(len(data))]
    assert rolling_hash(data).tolist() == wanted


def test_chunks_start_at_words_and_shift_with_the_text(monkeypatch):
    pick = random.Random(2)
    for _ in range(50):
        text = words(pick, pick.randint(0, 400)).replace("a ", "a\n ")
        begin, end, digests = chunks(text, 20)
        for a, b in zip(begin.tolist(), end.tolist()):
            assert re.match(r"\S", text[a:]) and (a == 0 or text[a - 1].isspace())
            assert len(text[a:b].split()) >= 20
        moved = chunks("new words before " + text, 20)
        assert len(set(digests.tolist()) - set(moved[2].tolist())) <= 5
        monkeypatch.setattr(passages, "SLICE_BYTES", 37)
        assert all((x == y).all() for x, y in zip((begin, end, digests), chunks(text, 20)))
        monkeypatch.undo()
    begin, end, _ = chunks("same " * 1000, 20)
    assert len(begin) > 5 and (np.diff(begin) <= 5 * passages.MOST_WORDS).all()


@pytest.fixture(scope="module")
def shared(documents):
    pick = random.Random(3)
    passage, line = words(pick, 80), words(pick, 12)
    rows = [(i, " ".join([words(pick, 70), passage if i % 3 == 0 else line, words(pick, 70)])) for i in range(60)]
    return passage, rows


def test_shared_passages_are_found_in_all_but_the_first_document(shared, documents):
    passage, rows = shared
    found = repeated_passages(documents(rows).repartition(4), "doc_id", "text").collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == {i for i in range(3, 60, 3)}
    assert sum(r.first_doc_id == 0 for r in found) >= 17  # a chance word before the passage may match another
    for r in found:
        span = texts[r.doc_id][r.start:r.end]
        assert len(span) > 0.6 * len(passage)
        assert texts[r.first_doc_id][r.first_start:].startswith(span[:60])


def test_every_passage_of_over_fifty_words_is_found_whole(documents):
    pick = random.Random(4)
    held = [words(pick, 51) for _ in range(400)]
    rows = [(i, f"{words(pick, pick.randint(0, 60))} {i} {held[i % 400]} {i} {words(pick, pick.randint(0, 60))}") for i in range(800)]
    found = repeated_passages(documents(rows).repartition(4), "doc_id", "text").collect()
    texts = dict(rows)
    assert {r.doc_id: texts[r.doc_id][r.start:r.end].strip() for r in found} == {400 + i: p for i, p in enumerate(held)}


def covered(texts, length):
    """For each document, the words in runs of ``length`` words that an earlier document holds, by plain comparison."""
    seen, found = set(), {}
    for key, text in sorted(texts.items()):
        own = text.split()
        runs = [" ".join(own[i:i + length]) for i in range(len(own) - length + 1)]
        found[key] = {w for i, run in enumerate(runs) if run in seen for w in range(i, i + length)}
        seen.update(runs)
    return found


def test_words_found_are_those_of_a_plain_comparison(documents):
    pick = random.Random(9)
    pool = [words(pick, n) for n in (5, 15, 30, 51, 60, 90) for _ in range(3)]
    texts = {i: " ".join(pick.choice(pool) if pick.random() < 0.6 else words(pick, pick.randint(1, 40)) for _ in range(8)) for i in range(150)}
    found = {key: set() for key in texts}
    for r in repeated_passages(documents([*texts.items()]).repartition(3), "doc_id", "text").collect():
        first = len(texts[r.doc_id][:r.start].split())
        found[r.doc_id] |= set(range(first, first + len(texts[r.doc_id][r.start:r.end].split())))
    must, may = covered(texts, 51), covered(texts, 20)
    assert sum(map(len, must.values())) > 5000
    assert all(found[key] <= may[key] for key in texts)
    # Where passages are put together from parts that different documents hold, words at an end may be missed.
    missed = [len(must[key] - found[key]) for key in texts]
    assert sum(missed) < 0.002 * sum(map(len, must.values())) and max(missed) < passages.MOST_WORDS


def test_a_passage_is_found_whole_if_part_of_it_is_held_elsewhere_first(documents):
    pick = random.Random(6)
    line = words(pick, 40)
    passage = f"{words(pick, 12)} {line} {words(pick, 12)}"
    rows = [(i, f"{words(pick, 50)} {p} {words(pick, 50)}") for i, p in enumerate((line, passage, passage))]
    found = {r.doc_id: rows[r.doc_id][1][r.start:r.end].strip() for r in repeated_passages(documents(rows), "doc_id", "text").collect()}
    assert found == {1: line, 2: passage}


def test_removal_leaves_clean_text(spark):
    rows = [("one twö three", [(4, 8)]), ("one two", []), ("one", None), (None, [(0, 1)]), ("abcdef", [(4, 6), (0, 1)])]
    df = spark.createDataFrame(rows, "text string, spans array<struct<start: int, end: int>>")
    assert [r[0] for r in df.select(without_spans("text", "spans")).collect()] == ["one three", "one two", "one", None, "bcd"]


def test_odd_rows(documents):
    long = words(random.Random(5), 50)
    rows = [(1, long), (1, long), (1, "before " + long), (None, long), (None, None), (4, ""), (5, long + long)]
    clash = documents(rows).withColumn("start", F.lit("x")).withColumn("digest", F.lit(1)).withColumn("Key", F.lit(1))
    found = repeated_passages(clash, "doc_id", "text").collect()
    assert {r.doc_id for r in found} == {1, 5} and all(r.first_doc_id is None for r in found)
    assert repeated_passages(documents([]), "doc_id", "text").collect() == []
