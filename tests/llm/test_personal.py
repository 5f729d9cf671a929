import re

import numpy as np
import pyarrow as pa

from cognilake.llm import personal
from cognilake.llm.tagger import Tagger

DOCS = "doc_id long, text string, personal int, masked string"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made-up personal data and look-alikes.
TEXTS = ["write to an.na_1@mail.example.com, or b@c.d_e@f.g now", "@x.y a@b a@b@c.de a@@b.c", "1.2.3.4 1.2.3.4.5.6.7.8 300.1.1.1 12.34",
         "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5 4111111111111111", "+1 (386) 555-3733 +1 +12345678901234567890 +49 30 1234567890.",
         "über ü+4917012345678é 𝒳 a@b.co", "0" * 40000, "a" * 50000 + "@", None, "", "AKIA 77"]


def test_patterns_equal_plain_expressions():
    for text in TEXTS[:6] + ["1." * 50 + " +" * 20 + "@a.b" * 30]:
        expected = [(m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if personal.holds(k, m[0])]
        assert personal.pattern_spans(text) == personal.in_order(expected)


def test_gradients_follow_the_likelihood():
    tagger, draw = Tagger(9, 3, hidden=4), np.random.default_rng(0)
    tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    symbols, tags = draw.integers(0, 9, (6, 5)), draw.integers(0, 3, (6, 5))
    slope = tagger.gradients(symbols, tags)[1]
    for name, weight in tagger.weights.items():
        at = tuple(draw.integers(0, n) for n in weight.shape)
        sides = []
        for move in (1e-3, -2e-3):
            weight[at] += move
            sides.append(tagger.gradients(symbols, tags)[0])
        weight[at] += 1e-3
        assert abs((sides[0] - sides[1]) / 2e-3 - slope[name][at]) < 1e-3, name


def test_tagger_reads_unseen_lines():
    symbols, tags = personal.labelled_windows(30, seed=99)
    found = personal.trained_tagger().decode(symbols)
    assert (found == tags).mean() > 0.97 and (found == tags)[tags > 0].mean() > 0.9


def test_spans_of_odd_texts_and_masking(spark):
    docs = spark.createDataFrame([(i, t, i, "own") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None)], DOCS)
    found = personal.find_personal_data(docs, name="found").collect()
    assert [[tuple(s) for s in r.found.patterns] for r in found] == [personal.pattern_spans(t or "") for t in TEXTS + TEXTS[:1]]
    masked = personal.mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = [r.text for r in masked.collect()]
    assert texts[0].startswith("write to <EMAIL>, or <EMAIL>")
    assert texts[6:11] == TEXTS[6:11]


def test_added_span_is_found_once_across_windows():
    tagger = personal.trained_tagger()
    for shift in range(0, 80, 9):  # a national number, made up, at every place of a window
        text = "nan eto " * 10 + "x" * shift + " call (386) 555-3733, then " + "tion ano " * 12
        added = personal.find_spans(pa.array([text]), tagger)[1][0]
        assert [text[a:b] for a, b, _ in added] == ["(386) 555-3733"], shift


def test_long_addresses_are_found_at_every_place():
    tagger = personal.trained_tagger()
    # Made-up addresses of 40 and 71 characters, with spaces that the patterns do not know.
    for address in ("maria.lopez @ garden-flowers.example.net", "benedict.oscar.hartmann.silva @ letters.department.university-north.org"):
        texts = ["nan eto " * 40 + "x" * shift + f" write to {address}, then " + "tion ano " * 40 for shift in range(personal.STRIDE)]
        added = personal.find_spans(pa.array(texts), tagger)[1]
        assert [[t[a:b] for a, b, _ in spans] for t, spans in zip(texts, added)] == [[address]] * len(texts)


def test_empty_table(spark):
    assert personal.find_personal_data(spark.createDataFrame([], DOCS), name="found").count() == 0
