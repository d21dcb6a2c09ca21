"""Packing: planned sequences against item-by-item best fit, and the whole path on small documents."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starhold.llm import packing, tokens


def best_fit(lengths: list[int], capacity: int) -> int:
    """Number of sequences that best-fit decreasing opens, one item at a time."""
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - n)
        else:
            rooms.append(capacity - n)
    return len(rooms)


def slots(plan) -> dict[int, list[tuple[int, int]]]:
    """Sequence -> (offset, length) of its planned pieces."""
    out = defaultdict(list)
    for length, _, n, each, first, base in plan:
        for i in range(n):
            out[first + i // each].append((base + i % each * length, length))
    return out


def test_plan_equals_best_fit_and_leaves_no_gap():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([7, 20, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 5, 60]))] + [rng.randint(1, capacity)] * rng.choice([0, 40])
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.plan_sequences(counts, capacity)
        packed = slots(plan)
        assert len(packed) == best_fit(lengths, capacity)
        for places in packed.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        for n, c in counts.items():
            ranks = sorted(r for length, first, many, *_ in plan if length == n for r in range(first, first + many))
            assert ranks == list(range(c))


def test_pieces_of_long_documents():
    assert packing.cut(1, 8) == [(0, 1)]
    assert packing.cut(8, 8) == [(0, 8)]
    assert packing.cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def test_documents_are_packed_whole(spark):
    texts = [None, "", "the same"] + ["the same"] * 300 + ["word and more " * 3000, "漢字 <|endoftext|> end"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, tokens.load_definition(), keep_ids=True).collect()
    library = Tokenizer.from_file(tokens.vocabulary_path())
    pieces = defaultdict(list)
    places = defaultdict(list)
    for r in got:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, _, ids in sorted(pieces[i]) for x in ids] == want
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.CAPACITY
    assert len(places) == best_fit([r["length"] for r in got], packing.CAPACITY)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokens.load_definition()).count() == 0
