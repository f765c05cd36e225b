"""Remove lines that repeat an earlier line of the corpus, exactly or with one word changed.

Exact repeats are found by hash. For near repeats, every line is spelled out
as its deletion neighbourhood: the hashes of the line with each word left out.
Two lines of equal length that differ in one word agree once that word is
left out of both; a line with one word more agrees with the shorter line itself.
Equal hashes are joined, the edit distance is verified on the words, and the
earliest line stays.

Few lines have a near repeat, so the neighbourhood is spelled out only where one
is possible: with at most one edit, the first or the second half of the line
must stand unchanged in another line.

A line goes if any earlier line is within the bound, whether or not that one
stays. No pairs inside a group are formed: each line meets the earliest line of
its hash only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.hashing import BASE, mix, ngram_hashes, power_tables
from martlet.llm.sharding import number_rows
from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir, release_shuffles

# What a hash stands for: a line without its i-th word, compared place by place;
# a line without any one word; a whole line.
SAME_PLACE, SHORTENED, WHOLE = 0, 1, 2
SPACE = " \t\x0b\x0c\r"


def split_words(line: str) -> list[str]:
    return re.findall(f"[^{SPACE}]+", line.lower())


def neighbourhood(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line's deletion neighbourhood, and what each of them stands for."""
    n = len(words)
    power, inverse = power_tables(n + 1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(ngram_hashes(words, 1) * power[:n], dtype=np.uint64)])
    without = mix(sums[:-1] + (sums[-1] - sums[1:]) * inverse[1])
    place = mix(without + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE))
    keys = np.concatenate([place, without, mix(sums[-1:])]).view(np.int64)
    return keys, np.repeat([SAME_PLACE, SHORTENED, WHOLE], [n, n, 1])


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether one word changed, added or left out turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i:] == long[i + 1 :] or (len(a) == len(b) and short[i + 1 :] == long[i + 1 :])


def _half_keys(words: Column) -> Column:
    """Hashes of the first and last half of the words, for partners of the same length and one word shorter."""
    n = F.size(words)
    keys = []
    for half in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")):
        keys += [F.xxhash64(F.lit(0), half, F.slice(words, F.lit(1), half)), F.xxhash64(F.lit(1), half, F.slice(words, n - half + 1, half))]
    return F.array_distinct(F.array(*keys))


def _near_repeats(texts: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of the distinct lines that have an earlier line within one word."""
    halves = lines.select("line", F.explode("halves").alias("half"))
    ends = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high"))
    shared = ends.where("low < high").select("half").checkpoint()
    maybe = halves.join(shared, "half").select("line").distinct().checkpoint()
    numbered, _ = number_rows(maybe.join(firsts, "line").select("line", "first"), ["first"], "rank")
    wanted = numbered.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list(F.struct("first.line_no", "rank", "line")).alias("at"))
    found = texts.withColumn("text_hash", F.xxhash64("text")).withColumn("doc_key", F.coalesce("doc_id", F.lit(-1)))
    found = found.join(wanted.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_key"), "text_hash", "at"), ["doc_key", "text_hash"])
    found = found.select(F.split("text", "\n").alias("all"), F.explode("at").alias("at"))
    known = found.select("at.rank", "at.line", F.get("all", F.col("at.line_no")).alias("words")).dropDuplicates(["rank"]).checkpoint()
    release_shuffles(texts.sparkSession)

    def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                spelled = [neighbourhood(split_words(w)) for w in part["words"]]
                sizes = [len(k) for k, _ in spelled]
                yield pd.DataFrame({"key": np.concatenate([k for k, _ in spelled]), "kind": np.concatenate([k for _, k in spelled]),
                                    "rank": np.repeat(part["rank"].to_numpy(), sizes)})

    keys = known.select("rank", "words").mapInPandas(spell_out, "key long, kind int, rank long")
    least = [F.min(F.when(F.col("kind") == k, F.col("rank"))).alias(f"k{k}") for k in (SAME_PLACE, SHORTENED, WHOLE)]
    earliest = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *least).where("n > 1").drop("n").checkpoint()
    partner = F.when(F.col("kind") == SAME_PLACE, F.col(f"k{SAME_PLACE}")).when(F.col("kind") == WHOLE, F.col(f"k{SHORTENED}")).otherwise(F.col(f"k{WHOLE}"))
    met = keys.join(earliest, "key").select("rank", partner.alias("earlier")).where("earlier < rank").distinct().checkpoint()

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_word(split_words(x), split_words(y)) for x, y in zip(a, b)], dtype=bool)

    other = known.select(F.col("rank").alias("earlier"), F.col("words").alias("before"))
    return met.join(known, "rank").join(other, "earlier").where(verified("words", "before")).select("line").distinct().checkpoint()


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Find the lines to remove: ``doc_id``, ``text_hash`` and ``removed``, the sorted numbers of a document's lines.

    Lines are compared as words, in lower case. Documents are in the order of
    their ids (null last), then of their text's hash. Lines of fewer than
    ``min_words`` words must be equal to go; blank lines never go. Documents
    that lose nothing are not returned. Rows equal in id and text count as one
    document and lose the same lines.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.length("text") > 0)
    # splitting at blanks is much faster than at a pattern, so rarer white space is turned into blanks first
    rare = F.contains("value", F.lit("\t")) | F.contains("value", F.lit("\r")) | F.contains("value", F.lit("\x0b")) | F.contains("value", F.lit("\x0c"))
    blanks = F.when(rare, F.translate("value", SPACE, " " * len(SPACE))).otherwise(F.col("value"))
    words = F.array_remove(F.split(F.lower(blanks), " "), "")
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line_no")
    lines = (
        texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "value"))
        .where(F.btrim("value", F.lit(SPACE)) != "").withColumn("words", words)
        .select(at.alias("at"), F.xxhash64("words").alias("line"),
                F.when(F.size("words") >= min_words, _half_keys(F.col("words"))).otherwise(F.array().cast("array<bigint>")).alias("halves"))
        .checkpoint()
    )
    firsts = lines.groupBy("line").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    near = _near_repeats(texts, lines, firsts).select("line", F.lit(None).alias("first"), F.lit(True).alias("near"))
    release_shuffles(docs.sparkSession)
    equal = firsts.where("n > 1").select("line", "first", F.lit(False).alias("near"))
    marked = equal.unionByName(near).groupBy("line").agg(F.max("first").alias("first"), F.max("near").alias("near")).checkpoint()
    gone = lines.select("line", "at").join(marked, "line").where(F.col("near") | (F.col("at") != F.col("first")))
    return gone.groupBy("at.doc_id", "at.text_hash").agg(F.array_sort(F.collect_set("at.line_no")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines taken out of ``text``; ``removed`` tells which (from 0)."""
    gone = repeated_lines(docs, min_words).select(
        F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("doc_id").isNull().alias("_no_id"), F.col("text_hash").alias("_hash"), "removed"
    )
    keyed = docs.drop("removed").withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_no_id": F.col("doc_id").isNull(), "_hash": F.xxhash64("text")}
    )
    found = keyed.join(gone, ["_id", "_no_id", "_hash"], "left").drop("_id", "_no_id", "_hash")
    found = found.withColumns({"_lines": F.when(F.col("removed").isNotNull(), F.split("text", "\n")), "removed": F.coalesce("removed", F.array().cast("array<int>"))})
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed"))
    left = F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")
    return found.withColumn("text", F.when(F.col("_lines").isNotNull(), left).otherwise(F.col("text"))).drop("_lines").select(*docs.drop("removed").columns, "removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and the numbers of the lines removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
