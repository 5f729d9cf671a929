import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cognilake.llm import hmm, likelihood
from cognilake.llm.hmm import Chain

DOCS = "doc_id long, text string, key int, SCORE string"


def small_chain(seed=0, states=3):
    draw = np.random.default_rng(seed)
    return Chain.estimate(draw.uniform(0.1, 1, states), draw.uniform(0.1, 5, (states, states)))


def test_counts_and_likelihood_equal_the_sum_over_all_paths():
    chain, emitted = small_chain(), np.random.default_rng(1).uniform(0.1, 1, (5, 3))
    starts, moves, likely, total = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)), 0
    for path in itertools.product(range(3), repeat=5):
        p = math.prod((chain.start[s] if t in (0, 3) else chain.move[path[t - 1], s]) * emitted[t, s] for t, s in enumerate(path))
        total += p
        for t, s in enumerate(path):
            likely[t, s] += p
            if t in (0, 3):
                starts[s] += p
            else:
                moves[path[t - 1], s] += p
    opens = np.array([True, False, False, True, False])
    found = chain.expected(emitted, opens)
    assert all(np.allclose(a, b / total) for a, b in zip(found, (starts, moves, likely)))
    assert np.isclose(chain.log_scales(emitted, opens).sum(), math.log(total))


def test_long_texts_are_not_cut():
    """A text over many stretches, and one that ends inside a stretch, against a walk from token to token."""
    chain, draw, size = small_chain(2), np.random.default_rng(3), 3 * hmm.STRETCH + 57
    emitted, opens = draw.uniform(0, 1, (size, 3)), np.zeros(size, bool)
    opens[[0, size - 100]] = True
    ahead, scale, moves, behind = np.empty((size, 3)), np.empty(size), np.zeros((3, 3)), np.ones(3)
    for t in range(size):
        came = (chain.start if opens[t] else ahead[t - 1] @ chain.move) * emitted[t]
        scale[t], ahead[t] = came.sum(), came / came.sum()
    likely = np.empty((size, 3))
    for t in range(size - 1, -1, -1):
        likely[t], later = ahead[t] * behind, emitted[t] * behind / scale[t]
        moves += 0 if opens[t] else np.outer(ahead[t - 1], later) * chain.move
        behind = np.ones(3) if opens[t] else chain.move @ later
    found = chain.expected(emitted, opens)
    assert np.allclose(found[1], moves) and np.allclose(found[2], likely)
    assert np.allclose(chain.log_scales(emitted, opens), np.log(scale))


def first_model(words, opens, states, steps):
    known, n = np.unique(words, return_counts=True)
    kinds = likelihood.classes(n)
    follows = likelihood.follow_ups(kinds[likelihood.places(known, words)], opens, kinds[-1] + 1)
    return likelihood.first_model(known, n, follows, states, steps)


def test_each_pass_raises_the_likelihood():
    texts = pa.array(["a a b b c"] * 30 + ["c b c b a a"] * 20)
    words, offsets = likelihood.tokens(texts)
    model, scores = first_model(words, likelihood.opening(offsets), 3, steps=0), []
    for _ in range(6):
        scores.append(model.chain.log_scales(model.emit[model.symbols(words)], likelihood.opening(offsets)).sum())
        model = model.estimate(model.counts(model.symbols(words), likelihood.opening(offsets)))
    assert scores == sorted(scores) and scores[-1] > scores[0]


def test_neighbours_tell_the_states_apart():
    words, offsets = likelihood.tokens(pa.array(["a b a b b a a b " * 5 + "c d d c c d " * 5] * 20))
    fitted = first_model(words, likelihood.opening(offsets), 2, steps=100)
    a, b, c, d = fitted.emit[fitted.symbols(likelihood.tokens(pa.array(["a b c d"]))[0][:4])].argmax(1)
    assert a == b != c == d and np.allclose(fitted.emit.sum(0), 1)


def test_first_model_counts_the_words_of_all_texts(spark):
    """Each text has a word of its own that no other text holds, so leaving out any text would show."""
    docs = spark.createDataFrame([(i, f"a own{i} b", 1, "") for i in range(3000)], DOCS)
    found = likelihood._started(docs, 2)
    assert len(found.words) == 3003


def test_probabilities_of_all_texts_of_one_length_stay_below_one(spark):
    """The known words, the unknown one and the end share a probability of one at each place."""
    learned = [(i, t, 1, "") for i, t in enumerate(["a b", "b a a", "a", "b b a b"] * 5)]
    asked = [(100 + i, " ".join(t), 1, "") for i, t in enumerate(itertools.product(["a", "b", "new"], repeat=2))] + [(120, "", 1, "")]
    asked += [(130 + i, t, 1, "") for i, t in enumerate(["a", "b", "new"])]
    found = likelihood.score_texts(spark.createDataFrame(learned + asked, DOCS), F.col("doc_id") >= 100, states=2).where("held_out")
    share = {r.doc_id: 10**r.score for r in found.collect()}
    ended = share[120] + sum(share[130 + i] for i in range(3)) + sum(share[100 + i] for i in range(9))
    assert 0.5 < ended < 1


def test_one_state_equals_the_base_score(spark):
    rows = [(i, t, 1, "") for i, t in enumerate(["a b c", "b", "unseen b", None, "a a a c"])]
    for r in likelihood.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") == 2, states=1).collect():
        assert abs(r.score - r.base_score) < 1e-5


def test_counts_and_base_score_equal_plain_ones(spark):
    texts = ["A b  b\tc", "b d é É", None, "", "unseen b words", "a " * 9000, "a b b c"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(1, texts[1], 1, "x"), (1, "other text b", 1, "x"), (None, "b", 1, "")]
    held = {4, 6}
    found = likelihood.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id").isin(held), states=2, passes=1).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t, *_ in rows if i not in held for w in words(t))
    total = sum(counts.values())
    expected = sorted((-1 if i is None else i, len(words(t)), sum(w in counts for w in words(t)),
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(t)), 6)) for i, t, *_ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total} and all(r.score < 0 and r.held_out == (r.doc_id in held) for r in found)


def test_held_out_texts_score_above_the_single_word_model(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = likelihood.score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out")
    base, score = found.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base * 0.97


def test_empty_table(spark):
    assert likelihood.score_texts(spark.createDataFrame([], DOCS), F.lit(False)).count() == 0
