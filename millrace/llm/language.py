"""Language identification with error-correcting output codes.

Every language has a codeword.  One linear classifier over hashed character
n-grams predicts each bit, and a text gets the language whose codeword its
predictions contradict least, each bit's loss weighted by how well its
classifier does.  Codewords differ in several bits, so single wrong classifiers
are outvoted; texts whose two best codewords are nearly as good are flagged.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import batch_function, pick, read_table

UNKNOWN = "und"
FEATURES = 2048
# Labelled texts that the classifiers are fitted on, all languages together.
SAMPLE_ROWS = 3000
RIDGE = 1e-3
# With fewer languages than this, every split of them into two sides is a bit.
FEW_LANGUAGES = 6
# A text is ambiguous if the second-best codeword loses by less than this share of all bit weights.
AMBIGUOUS_GAP = 0.02
SLICE_CHARS = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(text: str) -> np.ndarray | None:
    """Shares of hashed one- to three-letter sequences in the whole text, as square roots.

    Runs of other characters only separate words.  None without a letter.
    """
    counts, letters = np.zeros(FEATURES), _letters()
    for at in range(0, len(text), SLICE_CHARS):
        part = text[max(0, at - 2):at + SLICE_CHARS].lower()
        points = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = letters[points]
        code = np.where(is_letter, points, 0) * np.uint32(0x9E3779B1)
        pairs = (code[:-1] ^ (code[1:] >> np.uint32(7))) * np.uint32(0x85EBCA77)
        triples = (pairs[:-1] ^ (code[2:] >> np.uint32(13))) * np.uint32(0xC2B2AE3D)
        for hashed, known in ((code, is_letter), (pairs, is_letter[:-1] | is_letter[1:]), (triples, is_letter[1:-1])):
            counts += np.bincount(hashed[known] >> np.uint32(21), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 per language; every column has both."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages < FEW_LANGUAGES:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)]
        return np.array([s for s in splits if -1 in s], float).T
    draw, best, apart = np.random.default_rng(seed), None, -1
    bits = int(np.ceil(10 * np.log2(languages)))
    for _ in range(50):
        code = draw.choice((-1.0, 1.0), (languages, bits))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        closest = ((code.shape[1] - code @ code.T) / 2 + np.diag([np.inf] * languages)).min()
        if closest > apart:
            best, apart = code, closest
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and a weight vector and reliability per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, labels: list[str], rows: np.ndarray) -> LanguageModel:
        """Ridge regression of every bit on the features, languages weighing the same.

        Rows are taken in blocks, so that the driver holds no second copy of them.
        """
        languages = tuple(sorted(set(labels)))
        code = codewords(len(languages))
        which = np.array([languages.index(label) for label in labels], int)
        if not code.size:
            return cls(languages, code, np.zeros((FEATURES + 1, 0)), np.zeros(0))
        share = 1 / np.bincount(which)[which] / len(languages)
        blocks = [slice(at, at + 256) for at in range(0, len(rows), 256)]
        squares, products = RIDGE / FEATURES * np.eye(FEATURES + 1), np.zeros((FEATURES + 1, code.shape[1]))
        for block in blocks:
            x = np.column_stack((rows[block], np.ones(len(rows[block]))))
            weighted = x * share[block, None]
            squares += x.T @ weighted
            products += weighted.T @ code[which[block]]
        weights = np.linalg.solve(squares, products)
        wrong = sum(share[b] @ ((rows[b] @ weights[:-1] + weights[-1]) * code[which[b]] <= 0) for b in blocks)
        reliability = np.maximum(1 - 2 * wrong, 0.01)
        return cls(languages, code, weights, reliability / reliability.sum())

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether another one is nearly as good)."""
        row = features(text) if text and self.languages else None
        if row is None:
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = self.code * (np.append(row, 1.0) @ self.weights)
        losses = np.clip(1 - margins, 0, 2) @ self.reliability  # hinge loss, at most 2 a bit
        order = np.argsort(losses, kind="stable")
        best, second = losses[order[:2]]
        return self.languages[order[0]], float(1 - best / 2), bool(second - best < AMBIGUOUS_GAP)


def fit_languages(labelled: DataFrame, key: str, text: str, lang: str, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on a sample of the labelled rows, about as many of each language.

    At most about ``sample_rows`` texts are used, chosen by a hash of key and
    text, and each counts as a whole.  Rows without a label or a letter teach nothing.
    """
    rows = pick(labelled, key=key, text=text, lang=lang).filter("lang is not null")
    sizes = dict(rows.groupBy("lang").count().collect())
    each = sample_rows / max(1, len(sizes))
    drawn = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) / 1_000_000
    shares = F.create_map(*(F.lit(v) for name, n in sizes.items() for v in (name, min(1.0, each / n)))) if sizes else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, features(t or "")) for name, t in zip(*(c.to_pylist() for c in batch.columns))]
            found = [(name, row.astype("<f4").tobytes()) for name, row in found if row is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind)
                                              for i, kind in enumerate((pa.string(), pa.binary()))], ["lang", "row"])

    sample = rows.filter(drawn < shares[F.col("lang")]) if sizes else rows
    found = sample.select("lang", "text").mapInArrow(run, "lang string, row binary").collect()
    table = np.empty((len(found), FEATURES), np.float32)
    for at, row in enumerate(found):
        table[at] = np.frombuffer(row.row, "<f4")
    return LanguageModel.fit([row.lang for row in found], table)


def language_column(text: str, model: LanguageModel) -> Column:
    """A struct (lang, score, ambiguous) for each whole text."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score", "ambiguous"), model.predict(t.as_py()))) for t in texts], kind)

    return batch_function(run, "lang string, score double, ambiguous boolean", text)


def held_out(key: str) -> Column:
    """Whether a row is kept from training: a fifth of all, by the crc32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_languages(rows: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """Learn from the labelled rows that aren't held out and predict every row.

    Returns the key, ``held_out``, ``lang_pred`` (``und`` for a text without a
    letter, and for all texts if no row is labelled), ``score`` and
    ``ambiguous``.  Rows without a key are never held out; further columns are ignored.
    """
    chosen = pick(rows, key=key, text=text, lang=lang)
    model = fit_languages(chosen.filter(~held_out("key")), "key", "text", "lang")
    return (chosen.select("key", held_out("key").alias("held_out"), language_column("text", model).alias("found"))
            .select(F.col("key").alias(key), "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def predict_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    return predict_languages(read_table(spark, source_dir, "documents"), "doc_id", "text", "lang")
