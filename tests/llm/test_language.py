import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cognilake.llm import language

PAGES = "page_id long, url string, html string, language_id int, HOST string"


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return language.train(documents.where("doc_id % 5 <> 0"))


def test_held_out_documents(documents, model):
    held = documents.where("doc_id % 5 = 0 AND n_chars > 40")
    found = language.identify(held, model, "text", F.lit(None).cast("string"), F.lit("h"), F.lit("s"), ["lang"])
    right = found.agg(F.avg((F.col("lang") == F.col("language_id.language")).cast("double"))).first()[0]
    assert right > 0.97


def test_counts_equal_plain_counts(spark):
    rows = [("Ab éa!", "en-US"), ("ab", "EN"), ("abab", "en"), (None, "en"), ("xyz", None), ("", "en")]
    own = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert own.languages == ["en", "und"]
    counts = np.full(language.BUCKETS, 0.1)
    for text in ("ab éa!", "ab", "abab"):
        data = np.frombuffer(f"{text}".encode(), np.uint8)
        for k in range(1, len(data) - 1):
            if chr(data[k]).isalpha() or data[k] > 127:
                counts[language.triples(data[k - 1:k + 2])[0][1]] += 1
    assert np.allclose(own.logs[0], np.log(counts / counts.sum()) * language.TRIPLE_WEIGHT, atol=0.2)


def test_declaration_and_host_decide_short_texts(spark, model):
    # Made-up pages: one host writes French; a short word alone says little.
    french = "la chanson est dans une maison avec les enfants et elle "
    page = lambda i, host, lang, text: (i, f"https://{host}/a", f'<html lang="{lang}"><script>der die</script><p>{text}</p>', i, "x")
    rows = [page(i, "fr.example", "fr", french * 3) for i in range(60)] + [page(i, f"h{i}.example", "de", "der die und ist nicht mit einer schule " * 3) for i in range(60, 90)]
    rows += [page(100, "fr.example", "fr", "on"), page(101, "h60.example", "de", "on"), (102, None, None, None, None),
             (103, "no address", "12 34 !", 3, "y"), (103, "no address", "12 34 !", 3, "y"), page(104, "fr.example", "zz-QQ", french)]
    found = language.identify_pages(spark.createDataFrame(rows, PAGES), model, ["page_id", "HOST"]).collect()
    assert len(found) == len(rows)
    names = {r.page_id: r.language_id.language for r in found}
    assert (names[100], names[101], names[102], names[103], names[104]) == ("fr", "de", "und", "und", "fr")


def test_filter_keeps_clean_documents(spark, documents):
    kept = language.keep_identified(documents)
    assert kept.schema == documents.schema
    assert kept.count() == documents.where("length(regexp_replace(text, '[^A-Za-z]', '')) > 0").count()


def test_rare_languages_are_learned(spark):
    # Made-up documents: two of 3,000 are Georgian, and 150 languages have one document each, in letters of their own.
    georgian = "სიმღერა ისმის სახლში და ბავშვები ბაღში თამაშობენ"
    rows = [(i, "the song is in a house with the children and it was there", "en", "web") for i in range(3000)]
    rows += [(3000 + i, georgian, "ka", "web") for i in range(2)] + [(3002, georgian, "und", "web")]
    own = {f"q{chr(97 + k // 26)}{chr(97 + k % 26)}": "".join(chr(0x4E00 + 40 * k + j % 37) for j in range(60)) for k in range(150)}
    rows += [(4000 + k, text, name, "web") for k, (name, text) in enumerate(own.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language.train(docs)
    assert set(model.languages) == {"en", "ka", "und", *own} and model.languages.count("und") == 1
    found = language.identify(docs.where("doc_id >= 2999"), model, "text", F.col("lang"), F.col("source"), F.lit(""), ["doc_id", "lang"])
    assert all(r.language_id.language == ("ka" if r.doc_id == 3002 else r.lang) for r in found.collect())
    assert language.keep_identified(docs).count() == len(rows)


def test_empty_and_unlabelled_tables(spark, model, documents):
    empty = documents.limit(0)
    assert language.keep_identified(empty).count() == 0
    plain = documents.limit(5).withColumn("lang", F.lit(None).cast("string"))
    found = language.identify(plain, language.train(plain), "text", F.col("lang"), F.col("source"), F.lit(""), ["doc_id"])
    assert {r.language_id.language for r in found.collect()} == {"und"}
