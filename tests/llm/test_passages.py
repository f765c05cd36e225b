"""Repeated passages go exactly as a search through all windows says; the texts are made up."""

from __future__ import annotations

import os
import random
import re

import pytest

from martlet.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, window):
    """Words left of each document, by looking up every window among all earlier ones."""
    distinct = sorted({(i is None, i or 0, t or "") for i, t in docs})
    seen, out = {}, {}
    for n, (none, i, text) in enumerate(distinct):
        words = WORD.findall(text)
        gone = set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k : k + window]), (n, k)) != (n, k):
                gone.update(range(k, k + window))
        out[(None if none else i, text)] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    return out


def made_up():
    rng = random.Random(2)
    new = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]
    notice, long = new(24), new(300)
    docs = []
    for i in range(300):
        words = new(rng.choice([0, 5, 19, 20, 21, 60, 200]))
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = notice
        if i % 7 == 0:
            start = rng.randrange(200)
            words += long[start : start + rng.randrange(100)]
        docs.append((rng.randrange(10**6), rng.choice([" ", "\n", " \t\r"]).join(words)))
    docs += [(10**7 + i, docs[7][1] + " x") for i in range(40)]
    odd = [(1, None), (2, ""), (3, " \n "), (4, "the " * 9000), (None, "the " * 50), (5, "\x85   é " * 40), docs[3], docs[3], docs[21], (6, " ".join(notice))]
    return docs + odd


@pytest.fixture(params=[10_000, 20])
def batch_rows(spark, request):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_equals_a_search_through_all_windows(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(passages, "BUCKET", 30 * batch_rows)
    docs = made_up()
    unique = {(i, t or ""): None for i, t in docs}
    by_id = {}
    for i, t in unique:
        by_id.setdefault(i, []).append(t)
    docs = [(i, t) for i, t in docs if len(by_id[i]) == 1]  # texts of one id rank by hash, which the plain search does not know
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id as id", "7 as n_words", "array(1) as spans").repartition(3)
    got = passages.remove_repeated_passages(df).collect()
    expected = plain(docs, 20)
    texts = {i: t or "" for i, t in docs}
    assert len(got) == len(docs) and any(r["n_removed"] for r in got)
    for r in got:
        assert (r["text"] or "", r["n_words"], r["n_removed"]) == expected[(r["doc_id"], texts[r["doc_id"]])]
        assert r["id"] == r["doc_id"] and r["spans"] == [1]


def test_two_texts_of_one_id_lose_a_shared_passage_once(spark):
    shared = " ".join(f"w{i}" for i in range(25))
    df = spark.createDataFrame([(1, f"a {shared}"), (1, f"{shared} b c"), (1, f"a {shared}")], "doc_id long, text string")
    removed = {(r["n_words"], r["n_removed"]) for r in passages.remove_repeated_passages(df).collect()}
    assert removed in ({(26, 0), (27, 25)}, {(26, 25), (27, 0)})


def test_empty_table_and_short_texts(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert passages.remove_repeated_passages(df.limit(0)).count() == 0
    assert {tuple(r) for r in passages.remove_repeated_passages(df).collect()} == {(1, "a b", 2, 0), (2, None, 0, 0)}


def test_rare_word_groups_take_no_room_on_disk(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUCKET", 400)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def written():
        return sum(os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(folder) for f in files)

    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(400)] + [" ".join(f"n{i}" for i in range(24))] * 300
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    before = written()
    total, common = passages.common_groups(docs, 20)
    assert total == 400 * 181 + 300 * 5 and 1 <= len(common) <= 5
    assert written() - before < 20_000
