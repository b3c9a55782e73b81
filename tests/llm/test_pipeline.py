"""The pipeline keeps what it should and survives odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.tables import stored


def prose(pick: random.Random, lang: str, n: int) -> str:
    letters = {"en": "theandofing", "de": "derschungü"}[lang]
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def raw(documents):
    pick = random.Random(1)
    rows = [(i, prose(pick, lang, 120), lang, f"s{i % 3}") for i in range(200) for lang in [pick.choice(("en", "de"))]]
    passage = prose(pick, "en", 90)
    rows += [(300 + i, f"{prose(pick, 'en', 60)} {passage} {prose(pick, 'en', 60)}", "en", "s1") for i in range(5)]
    rows += [(400 + i, *rows[i][1:]) for i in range(20)]  # exact copies
    rows += [(500, None, "en", "s1"), (501, "12 34", None, None), (502, "", "en", None), (None, prose(pick, "en", 30), None, None)]
    return rows, passage


def kept(docs):
    """Store documents whose column names may differ only in case."""
    return stored(docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), "stage_test").toDF(*docs.columns)


def test_stages(spark, documents, raw):
    rows, passage = raw
    more = ["extra", "version", "TEXT", "Doc_ID", "key", "spans", "found", "row", "Lang"]
    docs = documents(rows).select("*", *(F.lit(name).alias(name) for name in more)).repartition(4)
    columns = docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = kept(stage(spark, docs, ""))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.toDF(*map(str, range(len(columns)))).select(*map(str, range(5, len(columns)))).distinct().collect() == [tuple(more)]
        seen[name] = docs.collect()
    ids = {name: {r.doc_id for r in found} for name, found in seen.items()}
    first, second, third, mixed, packed = ids.values()
    assert {r[0] for r in rows} - first <= {500, 501, 502} | set(range(200)) and len(first) > 220
    assert second == first - set(range(400, 420))
    assert third == second
    texts = [r.text for r in seen["shared passage removal"]]
    assert sum(passage in t for t in texts) == 1 and len(texts) == len(third)
    assert all(r.n_chars == len(r.text) for r in seen["shared passage removal"])
    assert 0.7 * len(third) < len(mixed) <= len(third) and packed == mixed


def test_repeated_rows_and_empty_tables(spark, documents):
    pick = random.Random(2)
    text, other = prose(pick, "en", 80), prose(pick, "de", 80)
    for rows in ([], [(1, text), (1, text), (1, other), (None, other), (None, other)]):
        docs = documents(rows)
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            docs = stored(stage(spark, docs, ""), "stage_test")
        assert docs.count() <= 2
        assert corpus_pipeline.pack_sequences(spark, docs, "").count() <= 2
        assert corpus_pipeline.identify_languages(spark, documents(rows), "").count() == len(rows)
