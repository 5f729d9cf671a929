import random
import re

import numpy as np
import pytest
import xxhash

from cognilake.llm import simhash
from cognilake.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(200, 260)] + [(7, i) for i in range(10, 90)] + [(5, 5), (None, 3), (3, None)]
    links += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(120)] + [(7, 10)] * 3
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if None not in (a, b) and a != b]
    assert found == plain_groups({x for link in real for x in link}, real)


@pytest.mark.parametrize("max_bits", [2, 4, 5])
def test_every_close_pair_is_linked(spark, max_bits):
    draw = np.random.default_rng(max_bits)
    base = draw.integers(0, 2**63, 60, dtype=np.uint64)
    prints = {int(b) for b in base} | {0, 2**64 - 1}
    for b in base:  # neighbours at the threshold and one bit beyond it
        for n in (1, max_bits, max_bits + 1):
            bits = draw.choice(64, n, replace=False)
            prints.add(int(b) ^ sum(1 << int(x) for x in bits))
    prints = sorted(prints)
    rows = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "fingerprint long, id long"), max_bits)
    found = {r.node: r.component for r in connected_components(links).collect()}
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= max_bits]
    assert found == plain_groups({x for pair in close for x in pair}, close)


def test_fingerprints_and_components_of_odd_texts(spark):
    # Made-up texts: copies in other case and spacing, wordless, null, short and very long ones.
    long = " ".join(f"word{i % 977}" for i in range(30000))
    texts = ["a b c d e", "A  b\tC d\ne ", None, "", " \n", "a b", "b a", long, long + " end", "é Ü x ü y", "a b c d e"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(0, texts[0], ""), (None, "a b", "")], DOCS)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    prints = {r.doc_id: r.fingerprint % 2**64 for r in found if r.doc_id is not None}
    assert prints == {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    close = [(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = plain_groups(prints, close)
    assert all(r.component_id == expected[5 if r.doc_id is None else r.doc_id] for r in found)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "x"), (1, "A b c d e", None), (2, "other words stand here now", "y"), (1, "a b c d e", "z"),
            (None, "a b c d e", "n"), (9, None, None), (8, "", None)]
    kept = simhash.keep_first(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 8]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
