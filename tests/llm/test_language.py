import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from martlet.llm import language


def test_slices_count_like_one_piece(monkeypatch):
    text = "Das ist ein längerer Satz, 42 Zeichen und mehr. " * 9
    whole = language.count_ngrams(text)
    for size in (7, 50, 64):
        monkeypatch.setattr(language, "SLICE", size)
        assert np.array_equal(language.count_ngrams(text), whole), size
    assert not language.count_ngrams(" 123 ...").any() and not language.count_ngrams(None).any()


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    out = language.document_languages(spark, medium_dir)
    judged = out.join(docs, "doc_id").where("held_out and n_chars >= 100")
    right = judged.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.95 and right[1] > 0.99
    assert out.count() == docs.count()


def test_odd_rows(spark):
    # made-up rows: nulls, no letters, one very long text, a clashing column name
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "123 !!", None), (5, "", "de"),
            (5, "", "de"), (6, "und die der das " * 90_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = language.fit_languages(docs.withColumnRenamed("score", "lang"))
    got = {r.doc_id: (r.lang_pred, r.accepted) for r in language.with_language(docs, model).collect()}
    assert got == {1: ("en", True), 2: ("de", True), 3: ("und", False), 4: ("und", False), 5: ("und", False), 6: ("de", True)}
    nothing = language.fit_languages(docs.limit(0).withColumnRenamed("score", "lang"))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}
    assert language.with_language(docs.limit(0), model).count() == 0


def test_a_language_of_one_repeated_text_is_learned(spark, monkeypatch):
    # made-up corpus: thousands of copies of one English text beside many German ones
    german = "der Hund und die Katze gehen in den Wald und sehen einen Vogel"
    rows = [("the dog and the cat walk into the wood", "en")] * 4000 + [(f"{german} {chr(97 + i % 26)}{chr(97 + i // 26)}", "de") for i in range(500)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    sent = []
    real = type(docs).toPandas
    monkeypatch.setattr(type(docs), "toPandas", lambda df: sent.append(real(df)) or sent[-1])
    for seed in (0, 23):
        model = language.fit_languages(docs, sample_rows=100, seed=seed)
        assert set(model.languages) == {"de", "en"} and model.predict(["the cat and the dog"])[0] == ["en"]
    assert [len(s) for s in sent] == [51, 51]


def test_fitting_takes_little_memory_of_the_driver(spark):
    # made-up texts of random letters: a full sample of four languages
    letters = "abcdefghijklmnopqrstuvwxyz "
    rng = np.random.default_rng(0)
    rows = [("".join(letters[i] for i in rng.integers(0, 27, 200)), "abcd"[n % 4]) for n in range(2000)]
    docs = spark.createDataFrame(rows, "text string, lang string").localCheckpoint()
    tracemalloc.start()
    try:
        assert len(language.fit_languages(docs).centroids) == 16
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
