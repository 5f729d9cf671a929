import os

import numpy as np
import pytest

from cognilake.llm import packing


def plain_best_fit(sizes, tokens):
    """Number of sequences when each piece, longest first, goes to the fullest sequence with room."""
    room = []
    for size in sorted(sizes, reverse=True):
        fitting = [(r, i) for i, r in enumerate(room) if r >= size]
        if fitting:
            room[min(fitting)[1]] -= size
        else:
            room.append(tokens - size)
    return len(room)


def check(sizes, at, offset, tokens, documents=None, cost=None):
    for sequence in np.unique(at):
        own = np.flatnonzero(at == sequence)
        own = own[np.lexsort((sizes[own], offset[own]))]
        assert offset[own].tolist() == (np.cumsum(sizes[own]) - sizes[own]).tolist()
        if len(own) > 1:
            assert sizes[own].sum() <= tokens
            assert documents is None or len(own) <= documents
            assert cost is None or (sizes[own]**2).sum() <= cost


@pytest.mark.parametrize("seed", range(5))
def test_best_fit(seed):
    draw = np.random.default_rng(seed)
    sizes = np.minimum(draw.geometric(0.02, 400), 100)
    at, offset = packing.best_fit(sizes, 100)
    check(sizes, at, offset, 100)
    assert len(set(at)) == plain_best_fit(sizes.tolist(), 100)


def test_every_capacity_holds():
    draw = np.random.default_rng(9)
    sizes = np.concatenate([draw.integers(0, 101, 500), [150, 100, 0]])
    for documents, cost in [(3, None), (None, 5000), (4, 3000), (1, 1)]:
        at, offset = packing.best_fit(sizes, 100, documents, cost)
        check(sizes, at, offset, 100, documents, cost)
    assert len(packing.best_fit(np.zeros(0, int), 100)[0]) == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_are_forgotten_when_there_are_too_many(tokenizer, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "KNOWN", 3)
    with open(tokenizer, encoding="utf-8") as file:
        words, model = packing.WordTokenizer(file.read()), Tokenizer.from_file(tokenizer)
    for texts in (["one two", "", "two three four"], ["five"], ["one five two"], [None]):
        expected = [[*model.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
        assert words.encode(packing.pa.array(texts, "string"), 7)[0].to_pylist() == expected
        assert len(words.words) <= 5


def test_pieces_and_sequences(spark, tokenizer):
    from tokenizers import Tokenizer
    texts = ["", None, " \t\n", "It's 12 o'clock, naïve CAFÉ Σίσυφος é ́x", "<|endoftext|> a<|endoftext|>b", "word " * 70, "Ends. here, (not) here;; été! don't; a, b ß? ×× É́.", "x" * 300, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, packed string, ROW int")
    pieces = packing.token_pieces(docs, tokenizer, length=32).selectExpr("*", "size(token_piece.ids) AS length")
    result = packing.pack(pieces, "length", tokens=32, group=4)
    assert result.columns == ["doc_id", "text", "packed", "ROW", "token_piece", "length", "packed_"]
    model, whole = Tokenizer.from_file(tokenizer), {}
    rows = sorted(result.collect(), key=lambda r: (r.doc_id, r.token_piece.piece))
    for r in rows:
        ids = whole.setdefault(r.doc_id, [])
        assert r.token_piece.start == len(ids) == 32 * r.token_piece.piece and 0 < r.length <= 32
        ids += r.token_piece.ids
    assert whole == {i: [*model.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    made = {r.sequence_id: r for r in packing.sequences(result, "token_piece.ids", "packed_").collect()}
    for r in rows:
        own = made[r.packed_.sequence_id]
        assert r.packed_.offset in own.starts and len(own.ids) <= 32
        assert own.ids[r.packed_.offset:r.packed_.offset + r.length] == r.token_piece.ids
    assert sum(len(r.ids) for r in made.values()) == sum(map(len, whole.values()))


def test_no_rows(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert packing.pack(packing.token_pieces(docs, tokenizer, 32).selectExpr("doc_id", "1 AS length"), "length", 32).count() == 0
