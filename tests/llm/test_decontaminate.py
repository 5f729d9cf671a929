import random
import re

import pytest

from cognilake.llm import decontaminate

DOCS = "doc_id long, text string, leak string, N_WORDS int"
ITEMS = "item_id long, text string"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for p in range(len(words) - size + 1):
                if words[p:p + size] == item[i:i + size]:
                    hit |= set(range(p, p + size))
                    names.add(str(item_id))
    return len(words), sorted(hit), sorted(names)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["ab", "Ab", "über", "c3", "dd", "x", "Ý", "e"]
    # Made-up texts over few words, so that windows repeat, overlap and share items.
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(1, text(9)), (2, text(6)), (10, text(3)), (3, ""), (4, None), (5, "zz"), (5, "zz")]
    items.append((11, items[0][1]))
    docs = [text(draw.randrange(60)) for _ in range(60)]
    docs += [docs[0] + items[0][1] + docs[1], items[1][1], None, "", "...", "zz", text(5000) + "zz", docs[0]]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_hits_equal_a_word_by_word_search(spark, rows, block_bytes):
    docs, items = rows
    frame = spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(docs)], DOCS)
    found = decontaminate.find_leaks(frame, spark.createDataFrame(items, ITEMS), window=4, name="found",
                                     block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "leak", "N_WORDS", "found"]
    for row in found.collect():
        n, hits, names = expected(row.text, items, 4)
        assert (row.found.n_words, sorted(row.found.hits), sorted(row.found.items)) == (n, hits, names), row.doc_id


def test_longest_match_is_whole(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a b {item[3:]} c", "", 0)], DOCS)
    match = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], ITEMS),
                                     name="found").first().found.matches
    assert [tuple(m) for m in match] == [("7", 1, 2, 29)]


def test_item_words_in_another_order_are_clean(spark):
    docs = spark.createDataFrame([(1, "c b a " * 9, "", 0)], DOCS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(7, "a b c " * 9)], ITEMS), name="found").first().found
    assert (found.n_words, found.hits, found.matches) == (27, [], [])


def test_removal_keeps_clean_documents_and_columns(spark):
    item = " ".join(f"w{i}" for i in range(13))
    clean = " ".join(f"v{i}" for i in range(400))
    docs = spark.createDataFrame([(1, item, "a", 1), (2, clean, None, None), (3, f"{clean} {item}", "a", 2),
                                  (4, None, None, None), (4, None, None, None), (None, item, "b", 3)], DOCS)
    kept = decontaminate.remove_contaminated(docs, spark.createDataFrame([(7, item), (None, clean[:9])], ITEMS))
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert decontaminate.find_leaks(docs, items).count() == 0
    some = spark.createDataFrame([(1, "a b", "", 0)], DOCS)
    assert decontaminate.find_leaks(some, items, name="found").first().found.hits == []
