import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def judged(spark, texts, **rules):
    rows = [(i, t, "h", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")
    return {r.doc_id: r for r in quality.judge_documents(docs, ["doc_id"], **rules).collect()}


def test_counts_match_plain_python(spark):
    # made-up texts: empty, blank, odd spaces, repeats that overlap, a very long one
    texts = [None, "", " \t\n\x0b\x0c\r ", "a", "a b c", "a b c a b c", "a a a a a", "x y\n\nx y\nX y\n", "é ß 𝒳 #*$ %&|<>",
             "a b c d a b c e b c d", "one two three " * 7000 + "end", " a  b"]
    out = judged(spark, texts)
    assert len(out) == len(texts)
    for i, t in enumerate(texts):
        assert tuple(out[i][c] for c in quality.COUNTS) == plain_counts(t), t and t[:40]
        assert out[i].base_failed == (out[i].n_words < 50 or 100 * out[i].n_repeat_words > 50 * out[i].n_words)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n#é", max_size=60), min_size=20, max_size=40))
def test_counts_on_random_texts(spark, texts):
    out = judged(spark, texts)
    assert all(tuple(out[i][c] for c in quality.COUNTS) == plain_counts(t) for i, t in enumerate(texts))


def letters(x):  # digits do not tell lines apart
    return "".join(chr(97 + int(c)) if c.isdigit() else c for c in str(x))


def prose(i, n):
    return " ".join(f"w{letters(i)}x{letters(k)}" for k in range(n))


def test_boilerplate_documents_go_and_copies_stay(spark):
    banner = prose("banner", 60)
    texts = [f"{prose(i, 80)}\n{banner}" for i in range(90)]  # real text with a banner: kept
    texts += [f"{banner}\nw{i}" for i in range(100, 105)]  # a banner and little else: rejected
    texts += [prose("copied", 90)] * 40  # copies of one text are no boilerplate: kept
    out = judged(spark, texts)
    assert [out[i].kept for i in range(len(texts))] == [True] * 90 + [False] * 5 + [True] * 40
    rows = [(i, t, "h", "de") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(90), *range(95, 135)]
    assert quality.judge_documents(docs.limit(0), ["doc_id"]).count() == 0


def test_banner_in_a_few_percent_of_documents(spark):
    # made-up host: 1000 plain texts, 40 with a banner, 3 that are little but the banner, 60 near copies of a popular text
    banner = prose("banner", 60)
    popular = [prose(f"popular{k}", 20) for k in range(10)]
    texts = [prose(i, 80) for i in range(1000)]
    texts += [f"{prose(i, 80)}\n{banner}" for i in range(1000, 1040)]
    texts += [f"{banner}\nw{letters(i)}" for i in range(3)]
    texts += ["\n".join([*popular[: i % 10], f"{popular[i % 10]} changed{letters(i)}", *popular[i % 10 + 1 :]]) for i in range(60)]
    out = judged(spark, texts)
    assert [out[i].boilerplate_chars for i in range(len(texts))] == [0] * 1000 + [len(banner)] * 43 + [0] * 60
    assert [i for i in range(len(texts)) if not out[i].kept] == [1040, 1041, 1042]


def test_boilerplate_is_taken_out_of_the_text(spark):
    # made-up host with one banner between two paragraphs; the null text and blank lines stay as they are
    banner = prose("banner", 60)
    texts = [f"{prose(i, 80)}\n\n{banner}\n{prose(i + 100, 9)}" for i in range(30)] + [None]
    clean = [x and x.replace(f"{banner}\n", "") for x in texts]
    rows = [(i, t, "h") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for limit in (0, 1000):  # joined by shuffle and by broadcast
        out = quality.judge_documents(docs, ["doc_id"], max_broadcast=limit)
        assert [r.text for r in out.orderBy("doc_id").collect()] == clean
    assert [r.text for r in quality.keep_good_documents(docs).orderBy("doc_id").collect()] == clean[:30]


def test_source_code_stays_whole_and_the_limit_grows_with_the_host(spark):
    # made-up host of source files that share short lines, and one whose common line stands in half a percent of its texts
    code = [f"import os\n\ndef f{letters(i)}(x):\n    {prose(i, 60)}\n    if x is None:\n        return None\n    return x" for i in range(40)]
    out = judged(spark, code)
    assert [out[i].text for i in range(40)] == code and all(out[i].kept for i in range(40))
    line = prose("line", 8)
    rows = [(i, f"{prose(i, 55)}\n{line}" if i < 25 else prose(i, 2), "h") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share, cut in ((0.01, 0), (0.001, 25)):
        assert quality.judge_documents(docs, ["doc_id"], min_line_share=share).where("boilerplate_chars > 0").count() == cut
