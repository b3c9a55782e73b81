"""Packing: cuts against exhaustive search, whole and gapless sequences, little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from millrace.llm import packing
from millrace.llm.packing import best_cuts, pack, possible_cuts
from millrace.llm.tokens import default_tokenizer, encoder


def least_cost(positions, penalties, length):
    cost = [0] + [None] * (len(positions) - 1)
    for j in range(1, len(positions)):
        cost[j] = min(cost[i] + length - positions[j] + positions[i] + penalties[j]
                      for i in range(j) if positions[j] - positions[i] <= length)
    return cost[-1]


def test_cuts_cost_no_more_than_any_others():
    pick = random.Random(3)
    for _ in range(200):
        total = pick.randint(1, 60)
        ends = np.array(sorted({*(pick.randint(1, total) for _ in range(4)), total}))
        inner = np.array(sorted({pick.randint(1, total) for _ in range(6)}))
        positions, penalties = possible_cuts(inner, ends, 9)
        cuts = best_cuts(positions.tolist(), penalties.tolist(), 9)
        price = dict(zip(positions.tolist(), penalties.tolist()))
        assert cuts[0] == 0 and cuts[-1] == total
        assert all(0 < b - a <= 9 for a, b in zip(cuts, cuts[1:]))
        assert sum(9 - b + a + price[b] for a, b in zip(cuts, cuts[1:])) == least_cost(
            positions.tolist(), penalties.tolist(), 9)


def test_every_id_lies_in_exactly_one_piece(spark, documents, monkeypatch):
    pick = random.Random(5)
    words = ["anly", "the", "éa", "x.", "of\n", "🙂"]
    rows = [(i, " ".join(pick.choice(words) for _ in range(pick.randint(0, 400)))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "no key"), (7, "a key again"), (502, "nobreak" * 3000)]
    pieces = pack(documents(rows).repartition(3), "doc_id", "text", default_tokenizer(), 256, with_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4")) and len(p.ids) == p.length
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    encode = encoder(default_tokenizer())
    wanted = sorted((str(k), [*encode.encode(t).tolist(), 1]) for k, t in rows)
    got = sorted((str(k), [i for p in sorted(parts, key=lambda p: p.start) for i in p.ids])
                 for (k, _), parts in texts.items())
    assert got == wanted
    total = sum(p.length for p in pieces)
    assert len(sequences) * 256 <= 1.05 * total + 3 * 256


def test_documents_without_sentences_leave_little_padding():
    no_breaks = np.zeros(100, bool)
    for size in (1100, 1400, 2040):
        documents = [packing._Document(i, np.full(size, 7)) for i in range(200)]
        windows = list(packing._windows(documents, no_breaks, 2048))
        assert sum(n for w in windows for *_, n in w) == 200 * size
        assert len(windows) * 2048 <= 1.03 * 200 * size


def test_blocks_change_only_where_planning_restarts(spark, documents, monkeypatch):
    assert pack(documents([]), "doc_id", "text", default_tokenizer()).collect() == []
    ids = [packing._Document(i, np.arange(1, 300 + i)) for i in range(40)]
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 1000)
    windows = list(packing._windows(ids, np.zeros(400, bool), 128))
    assert [part for w in windows for d, s, n in w for part in d.ids[s:s + n]] == [x for d in ids for x in d.ids]
    assert all(sum(n for *_, n in w) <= 128 for w in windows)
