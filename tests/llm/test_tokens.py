"""Ids of piecewise encoding against the libraries on whole texts."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from millrace.llm import tokens
from millrace.llm.tokens import default_tokenizer, encoder

PARTS = [" ", "  ", "\n", "\t", "\r\n", "a", "the", "zz", "é", "½", "́", "🙂", "1", ".", "!", "_", "'s", "'",
         "\x1c", " ", "\xa0", "<|endoftext|>"]


def test_ids_equal_those_of_whole_texts(monkeypatch):
    encode, pick = encoder(default_tokenizer()), random.Random(7)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    wanted = [e.ids for e in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [encode.encode(t).tolist() for t in texts] == wanted
    for name in ("SLICE_CHARS", "PIECES_AT_ONCE", "REMEMBERED_PIECES"):
        monkeypatch.setattr(tokens, name, 3)
    ids, sizes = encode.encode_all([*texts, None])
    assert ids.tolist() == [i for found in wanted for i in found]
    assert sizes.tolist() == [*map(len, wanted), 0]


def test_few_parts_of_words_are_remembered(monkeypatch):
    encode, words = encoder(default_tokenizer()), [f"{a}{b}{c}" for a in "qxz" for b in "vwy" for c in "jkp"]
    encode._forget()
    monkeypatch.setattr(tokens, "REMEMBERED_PARTS", 5)
    text = " ".join(f"{w}, {w}!" for w in words)
    assert encode.encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encode.parts) <= 5


def test_sentencepiece_ids_equal_those_of_whole_texts(monkeypatch):
    path, pick = default_tokenizer("piece_bpe_32k.model"), random.Random(8)
    whole, encode = SentencePieceProcessor(model_file=path), encoder(path)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    assert encode.by_piece
    assert [encode.encode(t).tolist() for t in texts] == whole.encode(texts)
    monkeypatch.setattr(tokens, "SLICE_CHARS", 3)
    assert encode.encode_all(texts, with_ids=False)[1].tolist() == [*map(len, whole.encode(texts))]
