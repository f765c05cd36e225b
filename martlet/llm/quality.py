"""Quality rules for documents: simple counts, and lines that many documents of a host share.

Base rules count words, symbols, repeated lines and repeated three-word
windows of each text. The line rule then looks across documents: each
normalised line is hashed, and the distinct documents of a host that hold it
are counted. Lines in too many of them are boilerplate (menus, banners,
footers) and are taken out of the text. How many are too many grows with the
host, and lines of a few words, such as headings or the closing line of a
function, always stay. A document that has hardly any text left is rejected.

Copies must not look like boilerplate, or a popular text would vanish with all
its copies. Equal texts therefore count as one document, and so does a group
of near copies. To find these, each text is sampled by its three-word windows
with the lowest hashes. If most of the sample also occurs in g texts of the
host, the text is one of about g near copies and counts as 1/g. A host whose
pages are nothing but one banner thus counts as one document; texts that have
words of their own beside the banner count in full.

Everything runs as Spark SQL expressions. Texts are read twice, once for the
line hashes and once for the result. They are shuffled only if the list of texts
with boilerplate is too long to be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner != "", F.split(inner, SPACE)).otherwise(F.array().cast("array<string>"))


def _windows(words: Column) -> Column:
    """A hash for each window of three words, and for the two shorter ones at the end, which repeat nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _words_in_repeats(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    Hash and position share one number, so that a plain sort brings equal
    windows together; the full hashes are compared afterwards.
    """

    def starts(ordered: Column, low: Column) -> Column:
        def window(i: Column) -> Column:
            return F.get(windows, F.get(ordered, i).bitwiseAND(low).cast("int"))

        def twin(i: Column, j: Column) -> Column:
            return (j >= 0) & (j < F.size(ordered)) & (window(i) == window(j))

        return F.filter(ordered, lambda x, i: twin(i, i - 1) | twin(i, i + 1))

    def covered(at: Column) -> Column:
        # each start adds the words that the window before it did not cover
        def step(seen: Column, p: Column) -> Column:
            return F.struct((seen["n"] + F.least(F.lit(3).cast("long"), p - seen["last"])).alias("n"), p.alias("last"))

        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(at, zero, step, lambda seen: seen["n"])

    def count(low: Column) -> Column:
        packed = F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(packed), lambda o: covered(F.sort_array(F.transform(starts(o, low), lambda x: x.bitwiseAND(low)))))

    # the lowest bits, as many as positions need
    low = (F.pow(F.lit(2.0), F.length(F.bin(F.size(windows).cast("long")))) - 1).cast("long")
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(low, count)).otherwise(F.lit(0).cast("long"))


def _normal_line(line: Column) -> Column:
    """Lines that differ only in case, digits or outer spaces are the same line."""
    return F.regexp_replace(F.lower(F.trim(line)), r"\d+", "0")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_normal_line(line))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _long_lines(text: Column, words: int) -> Column:
    """Lines of at least ``words`` words."""
    word, blank = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(f"(?:{word}{blank}){{{words - 1}}}{word}"))


def document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the base counts of each text."""
    value = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _let(_windows(words), _words_in_repeats).alias("n_repeat_words"),
        )

    def repeated(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    return (
        docs.withColumn("_c", _let(split_words(value), counts))
        .withColumns({"n_words": F.col("_c.n_words"), "word_chars": F.col("_c.word_chars"), "n_repeat_words": F.col("_c.n_repeat_words"),
                      "n_symbols": F.length(F.regexp_replace(value, SYMBOLS, "")).cast("long"), "n_dup_lines": _let(_lines(value), repeated)})
        .drop("_c")
    )


def _boilerplate(texts: DataFrame, min_line_docs: int, min_line_share: float, min_line_words: int, copy_share: float, sample: int) -> DataFrame:
    """The boilerplate lines of each text: ``_host``, ``_fp`` and the array ``_gone`` of line hashes."""
    windows = F.sort_array(F.array_distinct(_let(split_words(F.col("text")), _windows)))
    slim = (
        texts.where(F.col("text").isNotNull())
        .select("_host", "_fp", F.array_distinct(F.transform(_long_lines(F.col("text"), min_line_words), _line_hash)).alias("_lines"), F.slice(windows, 1, sample).alias("_sample"))
        .dropDuplicates(["_host", "_fp"]).checkpoint()
    )
    limits = F.broadcast(
        slim.groupBy("_host").agg(F.count(F.lit(1)).alias("_n")).where(min_line_share * F.col("_n") > min_line_docs)
        .select("_host", (min_line_share * F.col("_n")).alias("_limit")).checkpoint()
    )
    limit = F.coalesce("_limit", F.lit(float(min_line_docs)))
    held = slim.select("_host", "_fp", F.explode("_lines").alias("_hash"))
    often = held.groupBy("_host", "_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_line_docs)
    often = often.join(limits, "_host", "left").where(F.col("_n") >= limit).select("_host", "_hash")
    # only texts with a line that may be boilerplate are looked through for near copies
    held = held.join(often, ["_host", "_hash"]).checkpoint()
    holders = held.select("_host", "_fp").distinct()
    sampled = slim.select("_host", "_fp", "_sample").join(holders, ["_host", "_fp"], "left_semi").select("_host", "_fp", F.size("_sample").alias("_size"), F.explode("_sample").alias("_window"))
    shared = sampled.groupBy("_host", "_window").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # the number of texts that hold each window of the sample, largest first
    spread = sampled.join(shared, ["_host", "_window"]).groupBy("_host", "_fp", "_size").agg(F.sort_array(F.collect_list("_n"), asc=False).alias("_n"))
    copies = spread.select("_host", "_fp", F.get("_n", F.ceil(copy_share * F.col("_size")).cast("int") - 1).alias("_copies"))

    weight = F.lit(1.0) / F.coalesce("_copies", F.lit(1))
    common = (
        held.join(copies, ["_host", "_fp"], "left").groupBy("_host", "_hash").agg(F.sum(weight).alias("_docs"))
        .join(limits, "_host", "left").where(F.round("_docs", 6) >= limit).select("_host", "_hash").checkpoint()
    )
    return held.join(common, ["_host", "_hash"]).groupBy("_host", "_fp").agg(F.collect_list("_hash").alias("_gone")).checkpoint()


def _judged(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_pct: int = 50,
    min_line_docs: int = 20,
    min_line_share: float = 0.01,
    min_line_words: int = 5,
    min_left: float = 0.2,
    copy_share: float = 0.75,
    sample: int = 64,
    max_broadcast: int = 4_000_000,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and the counts and the verdict in the struct ``_verdict``."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.withColumns({"_host": F.xxhash64(host), "_fp": F.xxhash64("text")})
    gone = _boilerplate(marked.select("_host", "_fp", "text"), min_line_docs, min_line_share, min_line_words, copy_share, sample)
    size = gone.agg(F.sum(F.size("_gone") + 2)).first()[0] or 0  # numbers of 8 bytes
    gone = F.broadcast(gone) if size <= max_broadcast else gone

    def split_off(lines: Column) -> Column:
        taken = F.filter(lines, lambda x: x["gone"])
        return F.struct(
            F.array_join(F.transform(F.filter(lines, lambda x: ~x["gone"]), lambda x: x["line"]), "\n").alias("text"),
            F.aggregate(taken, F.lit(0).cast("long"), lambda n, x: n + F.length(x["line"])).alias("chars"),
        )

    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("line"), F.array_contains("_gone", _line_hash(x)).alias("gone")))
    whole = F.struct(F.col("text"), F.lit(0).cast("long").alias("chars"))
    chars = F.coalesce(F.length("text"), F.lit(0))
    failed = (F.col("_counts.n_words") < min_words) | (100 * F.col("_counts.n_repeat_words") > max_repeat_pct * F.col("_counts.n_words"))
    counted = document_counts(marked.select(F.struct(*docs.columns).alias("_doc"), "_host", "_fp", "text"))
    return (
        counted.select("_doc", "_host", "_fp", "text", F.struct(*COUNTS).alias("_counts")).join(gone, ["_host", "_fp"], "left")
        .withColumn("_left", F.when(F.col("_gone").isNull(), whole).otherwise(_let(lines, split_off)))
        .withColumn("_failed", failed)
        .withColumn("_kept", ~F.col("_failed") & (chars - F.col("_left.chars") >= min_left * chars))
        .select(
            *[F.col("_left.text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns],
            F.struct("_counts.*", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"), F.col("_left.chars").alias("boilerplate_chars")).alias("_verdict"),
        )
    )


def judge_documents(docs: DataFrame, keys: list[str], host: str = "source", **rules) -> DataFrame:
    """Judge every document; one row per input row with ``keys``, the counts, the verdict and the cleaned ``text``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of them in repeated three-word windows. A line is
    boilerplate of its host if it has ``min_line_words`` words or more and at least
    ``min_line_docs`` distinct documents of the host hold it, and ``min_line_share``
    of all its distinct documents; texts that share ``copy_share`` of their windows are near
    copies and count once. ``text`` comes without such lines, and
    ``boilerplate_chars`` counts their characters. ``kept`` is false if the base
    rules fail or less than ``min_left`` of the characters remain. The counts are
    those of the text as it came.

    A null text counts as empty, documents without a host form one host of
    their own, and repeated rows are each judged alike.
    """
    slim = docs.select(*keys, F.col(host).alias("_source"), "text")
    return _judged(slim, "_source", **rules).select(*keys, "_verdict.*", "text")


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass the rules, without boilerplate lines; ``docs`` needs ``source`` and ``text``."""
    return _judged(docs, **rules).where("_verdict.kept").drop("_verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the verdict and the text without boilerplate for every document."""
    return judge_documents(read_table(spark, data_dir, "documents"), ["doc_id"])
