"""Similar texts against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from millrace.operators.similarity import grams, possible_pairs, similar_texts
from millrace.plans.customers import duplicate_pairs


def sets(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(max(1, len(text) - 2))}


def alike(a: str, b: str) -> float:
    return len(sets(a) & sets(b)) / len(sets(a) | sets(b))


@pytest.mark.parametrize("threshold", [0.35, 0.6, 1.0])
def test_similar_texts_equal_all_pairs(spark, threshold):
    pick = random.Random(3)
    parts = ["anna", "hanna", "müller", "miller", "smith", "de", "van", "ü", "o", "aaaa"]
    texts = sorted({" ".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(300)} | {"x", "xy", "🙂🙂🙂🙂"})
    got = similar_texts(spark.createDataFrame([(t,) for t in [*texts, *texts, None, ""]], "t string"), threshold).collect()
    wanted = {(a, b) for i, a in enumerate(texts) for b in texts[i + 1:] if alike(a, b) >= threshold}
    assert len(got) == len(wanted) and {tuple(sorted(r)) for r in got} == wanted


def test_short_and_long_texts_meet_usual_ones(spark):
    pick = random.Random(5)
    whole = "".join(pick.choice("abcdefgh") for _ in range(70))
    texts = sorted({whole[i:j] for i in range(0, 12, 3) for j in range(i + 1, 71)})
    got = similar_texts(spark.createDataFrame([(t,) for t in texts], "t string"), 0.6).collect()
    wanted = {(a, b) for i, a in enumerate(texts) for b in texts[i + 1:] if alike(a, b) >= 0.6}
    assert len(got) == len(wanted) and {tuple(sorted(r)) for r in got} == wanted


def test_names_of_common_syllables_rarely_meet(spark):
    pick = random.Random(7)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    names = sorted({" ".join("".join(pick.choices(syllables, k=3)) for _ in range(2)) for _ in range(2000)})
    known = spark.createDataFrame([*enumerate(names)], "id long, text string").select("id", grams("text").alias("grams"))
    assert possible_pairs(known, 0.6).count() < len(names)


def test_accounts_pair_by_name_or_address(spark):
    rows = [(1, "Anna Müller", "anna@a.test"), (2, " anna müller ", None), (3, "Bob", "ANNA@b.test"), (4, None, "zz@x@a.test"),
            (5, "", "zz@x@b.test"), (6, "Hanna Müller", "other"), (7, "Unlike", "")]
    got = duplicate_pairs(spark.createDataFrame(rows, "account_id long, full_name string, email string")).collect()
    assert {(r.account_a, r.account_b): (r.name_similarity, r.email_similarity) for r in got} == {
        (1, 2): (1.0, None), (1, 3): (0.0, 1.0), (1, 6): (0.9, 0.0), (2, 6): (0.9, None), (4, 5): (None, 1.0)}
