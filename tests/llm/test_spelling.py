import re
from collections import Counter

import numpy as np
import pytest

from cognilake.llm import spelling


def plain_groups(texts, letters=6, least=5, ratio=5):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = Counter(r.translate(small) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in runs.items() if len(w) >= letters and n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, rows = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        top = others[0] if others and -others[0][0] >= ratio * n else None
        forms[w] = top and top[1]
        rows[w] = [top and top[1], n, len(others), top and -top[0]]
    for w, row in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        row.insert(1, root)
    return {w: tuple(r) for w, r in rows.items()}


def made_texts(seed):
    draw = np.random.default_rng(seed)
    words = ["aabbcc", "colour", "éclairs", "straße", "×÷×÷×÷", "aaaaaaa"]
    for _ in range(120):
        word = list(words[draw.integers(len(words))])
        at, letter = draw.integers(len(word)), "abcoé÷"[draw.integers(6)]
        word[at:at + draw.integers(2)] = [letter] * draw.integers(2)
        words.append("".join(word))
    weight = 1.0 / (1 + np.arange(len(words)))**1.5
    drawn = draw.choice(words, 6000, p=weight / weight.sum())
    texts = [" ".join(drawn[i:i + 30]) for i in range(0, 6000, 30)]
    return [*texts, None, "", "COLOUR,Colour\tÉCLAIRSĀcolourā €colour", texts[0], texts[0], "colour" * 50_000, *["q" * 3000] * 6,
            "planets " * 200, "plamets " * 40, "plameds " * 8]


@pytest.mark.parametrize("shard, at_once", [(1 << 20, 24), (5, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, shard, at_once):
    monkeypatch.setattr(spelling.near_pairs, "__defaults__", (shard, at_once))
    texts = made_texts(shard)
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, N int")
    found = spelling.group_variants(docs).collect()
    expected = plain_groups(texts)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert expected["plameds"] == ("plamets", "planets", 8, 1, 40)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(None,), ("short words only",)], "text string")).count() == 0
