"""Token ids of whole texts under a public tokenizer file.

A byte-level vocabulary splits text into words before it merges bytes, and
white space after a visible character always starts a new word; most
sentencepiece models join nothing across such a place either.  Texts are
therefore cut there, the library encodes each distinct piece once, and repeated
pieces reuse the ids.  The ids equal those of encoding the whole text at once.
Vocabularies of other kinds get whole texts.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np

# Distinct pieces a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED_PIECES = 500_000
# The same for words without their punctuation, which only help while new pieces are learnt.
REMEMBERED_PARTS = 50_000
# Pieces looked up at once, and characters after which a longer text is cut at a word start.
PIECES_AT_ONCE = 100_000
SLICE_CHARS = 1_000_000

_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
_SPACE_RUN = re.compile(r"\s\s")
# Where a byte-level vocabulary cuts printable ASCII before it merges bytes.
_ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+| ")
# How sentencepiece models write a space.
SPACE_MARK = "\u2581"

Piece = str | tuple[str]


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Visible Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in plain else next(others)) for byte in range(256)}


class _Numbered(dict):
    """Gives every new key the next number and remembers it as pending."""

    def __init__(self) -> None:
        self.pending: list[Piece] = []

    def __missing__(self, key: Piece) -> int:
        self[key] = number = len(self)
        self.pending.append(key)
        return number


class TextEncoder:
    """Encodes texts to arrays of ids; strings that look like special tokens are ordinary text."""

    def __init__(self, dtype: type, by_piece: bool, prefix: str = "") -> None:
        self.dtype, self.by_piece, self.prefix = dtype, by_piece, prefix
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.ids = np.empty(1 << 16, self.dtype)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[i]: where the ids of piece i - 1 end

    def _whole(self, text: str) -> list[int]:
        """Ids of a text as the library gives them."""
        raise NotImplementedError

    def _pieces(self, pieces: list[Piece]) -> list[list[int]]:
        """Ids of pieces that ``cut`` made."""
        raise NotImplementedError

    def _learn(self) -> None:
        pending, self.numbers.pending = self.numbers.pending, []
        first = len(self.numbers) - len(pending)
        new = self._pieces(pending)
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        used = int(self.ends[first])
        total = used + int(sizes.sum())
        if len(self.numbers) >= len(self.ends):
            self.ends = np.resize(self.ends, 2 * len(self.numbers))
        if total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * total)
        self.ends[first + 1:first + 1 + len(new)] = used + np.cumsum(sizes)
        self.ids[used:total] = np.fromiter((i for ids in new for i in ids), self.dtype, total - used)

    def _gather(self, pieces: list[Piece], counts: list[int], with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many ids each run of ``counts`` pieces has."""
        which = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        if self.numbers.pending:
            self._learn()
        starts = self.ends[which]
        sizes = self.ends[which + 1] - starts
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])] if with_ids else self.ids[:0]
        if len(self.numbers) > REMEMBERED_PIECES:
            self._forget()
        return ids, np.diff(upto[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))])

    def encode_all(self, texts: Iterable[str | None], with_ids: bool = True,
                   prefix: str | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, if asked for, and the number of ids of each; null has none.

        ``prefix`` goes before each text that isn't empty, in place of the vocabulary's own.
        """
        prefix = self.prefix if prefix is None else prefix
        out: list[tuple[np.ndarray, np.ndarray]] = []
        owners: list[int] = []
        pieces: list[Piece] = []
        counts: list[int] = []
        n = 0
        for n, text in enumerate(texts, 1):
            if text and not self.by_piece:
                ids = np.array(self._whole(text), self.dtype)
                out.append((ids, np.array([len(ids)])))
                owners.append(n - 1)
                continue
            for part in word_slices(prefix + text if text else "", SLICE_CHARS):
                found = cut(part)
                pieces += found
                counts.append(len(found))
                owners.append(n - 1)
                if len(pieces) > PIECES_AT_ONCE:
                    out.append(self._gather(pieces, counts, with_ids))
                    pieces, counts = [], []
        if pieces:
            out.append(self._gather(pieces, counts, with_ids))
        sizes = np.zeros(n, np.int64)
        if not out:
            return np.empty(0, self.dtype), sizes
        np.add.at(sizes, owners, np.concatenate([s for _, s in out]))
        return np.concatenate([ids for ids, _ in out]), sizes

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text."""
        return self.encode_all([text])[0]


class JsonEncoder(TextEncoder):
    """A vocabulary file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        splitter = self.tokenizer.pre_tokenizer
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        super().__init__(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32,
                         isinstance(splitter, pre_tokenizers.ByteLevel) and not splitter.add_prefix_space
                         and self.tokenizer.normalizer is None)

    def _forget(self) -> None:
        super()._forget()
        self.parts: dict[str, list[int]] = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        """Ids of a part within which the vocabulary makes no further cut before it merges bytes."""
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= REMEMBERED_PARTS:
                self.parts.clear()
            spelled = part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = [token.id for token in self.model.tokenize(spelled)]
        return ids

    def _word(self, before: str, word: str) -> list[int]:
        """Ids of ``before`` (a space or nothing) and a word without white space."""
        letters = word.rstrip(string.punctuation)
        if letters.isalpha():
            ids = self._part(before + letters)
            return ids + self._part(word[len(letters):]) if len(letters) < len(word) else ids
        if word.isascii() and word.isprintable():
            return [i for part in _ASCII_PARTS.findall(before + word) for i in self._part(part)]
        return self._whole(before + word)

    def _pieces(self, pieces: list[Piece]) -> list[list[int]]:
        return [self._whole(p[0]) if isinstance(p, tuple) else
                self._word(" ", p) if p[:1] != "\n" else
                self._part("\n") + self._word("", p[1:]) if p[1:] else self._part("\n") for p in pieces]


class PieceModelEncoder(TextEncoder):
    """A model file of the sentencepiece library."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        # Pieces can be encoded one by one if the text stays as it is and no entry goes on past a word's end.
        by_piece = (rules.name == "identity" and not rules.remove_extra_whitespaces and
                    not any(_WORD_START.search(p.piece.replace(SPACE_MARK, " ")) for p in model.pieces))
        prefix = " " if by_piece and rules.add_dummy_prefix else ""
        if by_piece:
            rules.add_dummy_prefix = False  # only the text's start gets it, not every piece
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        super().__init__(np.uint16 if len(model.pieces) <= 1 << 16 else np.uint32, by_piece, prefix)

    def _whole(self, text: str) -> list[int]:
        return self.processor.encode(text)

    def _pieces(self, pieces: list[Piece]) -> list[list[int]]:
        return self.processor.encode([p[0] if isinstance(p, tuple) else p if p[:1] == "\n" else " " + p for p in pieces],
                                     num_threads=1)


def cut(text: str) -> list[Piece]:
    """Pieces of a text that encode independently.

    A string stands for itself after a space, or after nothing if it starts
    with a line feed; a tuple holds any other piece as it is.
    """
    if _SPACE_RUN.search(text):
        first, *rest = _WORD_START.split(text)
        return [(first,), *((p[1:] if p[0] == " " else p) if p[0] in " \n" and not p[1:2].isspace() and
                            not _SPACE_RUN.search(p) else (p,) for p in rest)]
    first, *rest = text.replace("\n", " \n").split(" ")
    return [(first,), *rest]


def word_slices(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` into slices of about ``size``, each new one at white space after a visible character."""
    start = 0
    while start < len(text):
        found = _WORD_START.search(text, start + size) if len(text) - start > size else None
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return PieceModelEncoder(path) if path.endswith(".model") else JsonEncoder(path)
