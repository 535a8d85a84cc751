import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from urbanflow.llm import packing


def one_by_one(lengths, capacity):
    """Number of sequences when each piece goes to the fullest sequence with room."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return Counter(rooms)


def test_plan_equals_packing_one_by_one(rng):
    for capacity in (1, 7, 64, 100):
        for _ in range(60):
            lengths = [min(capacity, int(rng.expovariate(4 / capacity)) + 1) for _ in range(rng.randint(0, 150))]
            used, taken = Counter(), set()
            for length, first, until, each, sequence, offset in packing.plan_packing(Counter(lengths), capacity):
                for i in range(until - first):
                    s, at = sequence + i // each, offset + i % each * length
                    assert not taken & {(s, p) for p in range(at, at + length)}
                    taken |= {(s, p) for p in range(at, at + length)}
                    used[s] += length
            assert all((s, p) in taken for s, n in used.items() for p in range(n))
            assert sum(used.values()) == sum(lengths)
            assert Counter(capacity - n for n in used.values()) == one_by_one(lengths, capacity)


def test_pieces_hold_the_exact_tokens(spark, odd_documents):
    capacity = 512
    extra = spark.createDataFrame([(9001, "A<|endoftext|>B Café It's 42!"), (9002, ""), (9003, "<|ENDOFTEXT|> I'LL"), (None, "x y")],
                                  "doc_id bigint, text string")
    docs = odd_documents.select("doc_id", "text").union(extra)
    pieces = packing.pack(docs, capacity=capacity).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        expected.update((r.doc_id, k, at, tuple(ids[at:at + capacity])) for k, at in enumerate(range(0, len(ids), capacity)))
    assert Counter((p.doc_id, p.piece, p.start, tuple(p.ids)) for p in pieces) == expected
    sequences = {}
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) == sum(one_by_one([p.length for p in pieces], capacity).values())


def test_empty_table(small_documents):
    assert packing.pack(small_documents.limit(0)).count() == 0
