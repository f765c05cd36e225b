import random

import numpy as np

from martlet.llm import hashing, ngram_join


def grams(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, similarity=0.8):
    sets = [grams(t) for _, t in rows]
    near = [[i != j and bool(a and b) and len(a & b) >= similarity * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in range(len(rows)) if near[i][j])]) for i in range(len(rows))]
    group = [min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]) for i in range(len(rows))]
    return {(r[0], group[i], sum(near[i])) for i, r in enumerate(rows)}


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \n", "", rows[0].upper(), rows[0].replace(" ", "  \n"), "one", "one"]
    return [(100 + i, t) for i, t in enumerate(rows)]


def test_matches_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as kept")
    for block in (256, 7):  # small blocks cut groups into many tiles
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        out = ngram_join.similar_documents(docs, recall=0.99999).collect()
        assert {(r.doc_id, r.group_id, r.n_links) for r in out} == brute(rows)
        assert sorted(r.doc_id for r in out if r.kept) == sorted({r.group_id for r in out})


def test_bands_reach_the_recall():
    for recall in (0.9, 0.99, 0.999):
        bands, rows = ngram_join.choose_bands(0.8, recall)
        assert 1 - (1 - 0.8**rows) ** bands >= recall and bands * rows <= 128


def test_chunks_do_not_change_the_set(monkeypatch):
    words = [f"w{i % 97}" for i in range(1000)]
    whole = ngram_join.ngram_set(words, 5)
    monkeypatch.setattr(hashing, "CHUNK_WORDS", 13)
    assert np.array_equal(ngram_join.ngram_set(words, 5), whole) and len(whole) == 97


def test_repeated_and_null_ids(spark):
    text = "a b c d e f g h i j"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None), (3, "x y z " * 30_000), (1, "quite another text than that")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.n_links, r.kept) for r in ngram_join.similar_documents(docs).collect())
    assert out == [(0, 0, True), (0, 3, False), (1, 0, True), (1, 3, True), (1, 3, True), (2, 3, False), (3, 0, True)]
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0
    kept = ngram_join.drop_similar_documents(spark.createDataFrame(rows[:3], "doc_id long, text string"))
    assert [tuple(r) for r in kept.collect()] == [(1, text)]


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    # made-up rows: id 2 stands for a near copy of document 1 and for a text of its own
    words = [f"w{i}" for i in range(80)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (2, "quite another text with words of its own"), (3, "a b c"), (3, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "5 as digest")
    left = ngram_join.drop_similar_documents(docs)
    assert left.columns == docs.columns and sorted((r[0], r[1]) for r in left.collect()) == [rows[0], rows[2], rows[3]]
