import random

from martlet.llm import line_dedup


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute(docs, min_words=5):
    """Numbers of the removed lines by document; ids are distinct here."""
    seen, out = [], {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        out[doc_id] = []
        for i, line in enumerate((text or "").split("\n")):
            words = line_dedup.split_words(line)
            if not words:
                continue
            if any(words == o or (min(len(words), len(o)) >= min_words and levenshtein(words, o) <= 1) for o in seen):
                out[doc_id].append(i)
            seen.append(words)
    return out


def test_edit_check_matches_levenshtein():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (rng.choices("abc", k=rng.randint(0, 6)) for _ in range(2))
        assert line_dedup.within_one_word(a, b) == (levenshtein(a, b) <= 1), (a, b)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    bases = [rng.choices(vocabulary, k=k) for k in (1, 2, 4, 5, 6, 7, 8, 13, 30)]
    docs = []
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice([0, 1, 1, 2])):
                i = rng.randrange(len(words) + 1)
                words[i : i + rng.choice([0, 1])] = rng.choices(vocabulary, k=rng.choice([0, 1]))
            lines.append(rng.choice([" ", "  "]).join(words).capitalize())
        docs.append((doc_id, "\n".join(lines)))
    docs += [(None, docs[5][1]), (70, ""), (71, None), (72, "\n\n \n"), (73, "long " * 20_000), (74, " ".join("\xa0" * 6))]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as line", "2 as removed")
    got = line_dedup.remove_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line", "removed"]
    rows, expected, texts = got.collect(), brute(docs), dict(docs)
    assert {r.doc_id: r.removed for r in rows} == expected
    for r in rows:
        whole = texts[r.doc_id]
        assert r.text == (whole and "\n".join(x for i, x in enumerate(whole.split("\n")) if i not in r.removed))
    assert line_dedup.remove_repeated_lines(df.limit(0)).count() == 0


def test_equal_rows_stay_alike(spark):
    rows = [(1, "a line of five words\nmore"), (1, "a line of five words\nmore"), (2, "more")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, rows[0][1], []), (1, rows[0][1], []), (2, "", [0])]
