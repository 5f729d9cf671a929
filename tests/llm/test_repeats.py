import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cognilake.llm import repeats
from cognilake.llm.suffixes import common_prefixes, induced_order

DOCS = "doc_id long, text string, key int, KEPT string"


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_suffix_array_and_common_prefixes(letters):
    draw = np.random.default_rng(letters)
    for n in (1, 2, 9, 80, 400):
        data = draw.integers(256 - letters, 256, n).astype(np.uint8)
        text = data.tobytes()
        order = induced_order(data, n)
        expected = sorted(range(n), key=lambda i: text[i:])
        assert order.tolist() == expected
        shared = common_prefixes(data, order, 30)
        for a, b in zip(expected, expected[1:]):
            assert shared[b] == next((k for k in range(30) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or a + k >= n or b + k >= n), 30)


def test_suffix_sort_needs_little_memory():
    data = np.random.default_rng(5).integers(97, 123, 400_000).astype(np.uint8)
    tracemalloc.start()
    order = induced_order(data, 200)
    sorting = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    common_prefixes(data, order, 200)
    comparing = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(sorting, comparing) < 60 * len(data)


def plain_removal(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        yield len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("size, shard_bytes", [(40, 1 << 20), (12, 1 << 20), (40, 600)])
def test_removal_equals_brute_force(spark, size, shard_bytes):
    draw = random.Random(size)
    # Made-up texts: shared passages in new surroundings, copies, near copies, runs of one letter, repeats within a text.
    text = lambda n: "".join(draw.choice("abcdé ñ") for _ in range(n))
    shared = [text(120), text(45), text(39)]
    texts = [text(draw.randrange(200)) + draw.choice(shared) + text(draw.randrange(90)) for _ in range(50)]
    texts += [texts[0], texts[0], texts[1][:70] + "X" + texts[1][71:], "a" * 300, "a" * 41, "xyzuvw" * 40, text(900), None, "", "short"]
    texts.append(texts[-4][200:260] + text(50))
    rows = [(i, t, 1, "own") for i, t in enumerate(texts)] + [(0, texts[0], 1, "own"), (None, texts[3], None, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), size=size, shard_bytes=shard_bytes).collect()
    expected = [(-1 if r[0] is None else r[0], *e) for r, e in zip(rows, plain_removal([r[1] for r in rows], size))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == sorted(expected)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found if r.kept is not None)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
