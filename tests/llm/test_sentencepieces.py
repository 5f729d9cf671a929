import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from cognilake.llm import sentencepieces

DOCS = "doc_id long, text string, pieces int, IDS string"
TEXTS = ["Hello  wörld, hello World", "", " ", "   a ", "\n\n x\t", "日本語テスト ▁ b", "a" * 700, "𝒳😀 é\x00 z", "x" * 3000 + "é" * 500,
         "ban" * 40 + " an an nab", "The quick brown fox https://x.example/a_b?c=1&d=22222"]


def unigram_model(path, byte_fallback):
    """A small unigram model with made-up pieces and scores."""
    draw, model = random.Random(4), proto.ModelProto()
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] if byte_fallback else []
    words = {"▁"} | {c for c in "abnhelox "} - {" "} | {"".join(draw.choice("▁abn") for _ in range(draw.randrange(2, 6))) for _ in range(90)}
    pieces += [(w, -draw.uniform(1, 12), 1) for w in sorted(words)]
    for text, score, kind in pieces:
        model.pieces.add(piece=text, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, byte_fallback
    model.trainer_spec.unk_surface = " ⁇ "
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(params=["bpe", "unigram", "unigram with bytes"])
def model(request, tmp_path):
    if request.param == "bpe":
        return sentencepieces.default_model()
    return unigram_model(tmp_path / "own.model", request.param.endswith("bytes"))


def test_ids_and_text_equal_the_library(model):
    own, library = sentencepieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(8)
    texts = TEXTS + ["".join(draw.choice("abn ehlo") for _ in range(draw.randrange(200))) for _ in range(200)]
    for some in (texts, texts[::-1]):
        ids = own.encode(pa.array(some))
        assert ids.to_pylist() == library.encode(some)
        assert own.decode(ids).to_pylist() == [library.decode(x) for x in library.encode(some)]


def test_real_documents_return_whole(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    ids = sentencepieces.encode(docs, keep=["text"]).selectExpr("text", "pieces.ids")
    assert sentencepieces.decode(ids, "ids").where("NOT decoded.text <=> text").count() == 0


def test_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, None, 1, "a"), (1, None, 1, "a"), (None, "", None, None), (2, "a b", 2, "b")], DOCS)
    found = sentencepieces.encode(docs, name="made")
    assert found.columns == [*docs.columns, "made"]
    assert [r.made.ids for r in found.collect()][:3] == [None, None, []]
    back = sentencepieces.decode(found.selectExpr("made.ids AS list"), "list").collect()
    assert [r.decoded.text for r in back] == [None, None, "", "a b"]
    assert sentencepieces.encode(docs.limit(0), name="made").count() == 0


def test_broken_ids():
    own = sentencepieces.Pieces(sentencepieces.default_model())
    assert own.decode(pa.array([[3 + 0xC3], None], pa.list_(pa.int32()))).to_pylist() == ["�", None]
    with pytest.raises(ValueError):
        own.decode(pa.array([[-1]], pa.list_(pa.int32())))


def test_new_words_take_few_steps(model, monkeypatch):
    """Words of many lengths are searched together, and words seen before not at all."""
    own, draw, searched = sentencepieces.Pieces(model), random.Random(2), []
    search = own._search
    monkeypatch.setattr(own, "_search", lambda data, starts, sizes: searched.append(len(sizes)) or search(data, starts, sizes))
    texts = pa.array([" ".join("".join(draw.choice("abnhelo") for _ in range(draw.randrange(1, 40))) for _ in range(50)) for _ in range(20)])
    first = own.encode(texts)
    assert len(searched) == 1
    assert own.encode(texts) == first and sum(searched[1:]) < searched[0] / 50  # few words share a slot


def test_words_are_found_after_memory_starts_afresh(model, monkeypatch):
    monkeypatch.setattr(sentencepieces, "WORDS", 4)
    own, library = sentencepieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_file=model)
    for _ in range(2):
        assert [own.encode(pa.array([t])).to_pylist()[0] for t in TEXTS] == library.encode(TEXTS)
