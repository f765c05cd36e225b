"""Find known licence texts by the digest of their canonical form.

A text and the known licences are brought into the same canonical form: lower
case, copyright statements removed, punctuation and line breaks dropped,
equivalent spellings unified. Equal canonical forms have equal SHA-256 digests,
so one hash join against the table of known digests finds every match, however
large the corpus. What is looked up is a licence as a whole: as a document, or
as a run of words inside one. Such runs are found by the hashes of their first
and last words. A licence of few words counts only if it fills its lines, since
prose may mention it.
"""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.hashing import ngram_hashes
from martlet.plans.tables import read_table

# Every licence holds one of these, none of which a space or line break can split; texts without any are not brought into canonical form.
MARKERS = ["licen", "permi", "domain"]

# Spellings that mean the same in a licence text, as (pattern, unified form). They meet words without
# punctuation; a form keeps the white space it replaces, which tells the lines.
EQUIVALENT_SPELLINGS = [
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\bsub(\s*)licen[cs]e\b", "sublicense$1"),
    (r"\bcopyright(\s+)holder(s)?\b", "copyright$1owner$2"),
    (r"\bhttps\b", "http"),
    (r"\bnon(\s*)commercial\b", "noncommercial$1"),
    (r"\bwhilst\b", "while"),
    (r"\bfavour\b", "favor"),
    (r"\bauthorisation\b", "authorization"),
    (r"\bversion(\s+)(\d)", "$1v$2"),
    (r"\bv(\d+) 0\b", "v$1"),
    (r"\bgnu(\s+)general(\s+)public(\s+)license\b", "gnu gpl$1$2$3"),
    (r"\bcreative(\s+)commons(\s+)attribution\b", "cc by$1$2"),
]

# What may follow a copyright statement on its line.
TERMS = r"(?:(?:licen[cs]ed|released|distributed|published|available) under|permission is|redistribution and|this (?:program|software|library|file|code|work))\b"

# A statement of who holds the copyright differs from copy to copy. It ends with its line or where the terms begin.
COPYRIGHT_STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?=[^\n]*(?:\(c\)|©|\d{4}))|\(c\)|©)[^\n]*?(?=$|\b" + TERMS + r")|^[^\p{L}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
)

SHORT = 20  # words; a shorter licence must fill its lines
MOST_END_WORDS = 8


def canonical_lines(text: Column) -> Column:
    """A text's words in canonical form (lower-case letters and digits), each still on its line."""
    out = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, " "), "&", " and ")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, unified in EQUIVALENT_SPELLINGS:
        out = F.regexp_replace(out, pattern, unified)
    return out


def canonical(text: Column) -> Column:
    """The canonical form of a text: its words one space apart."""
    return F.trim(F.regexp_replace(canonical_lines(text), r"\s+", " "))


def _may_match(text: Column) -> Column:
    low = F.lower(text)
    found = [low.contains(marker) for marker in MARKERS]
    return found[0] | found[1] | found[2]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences shipped with the library: ``license_id`` and ``text``.

    ``license_texts.txt`` holds them one after another, each under a line
    ``=== <id>``. The same licence may appear in several wordings.
    """
    parts = (Path(__file__).parent / "license_texts.txt").read_text(encoding="utf-8").split("\n=== ")[1:]
    rows = [tuple(p.strip() for p in part.split("\n", 1)) for part in parts]
    return spark.createDataFrame(rows, "license_id string, text string")


def license_digests(licenses: DataFrame) -> DataFrame:
    """``license_id`` and ``digest`` of each known licence; equal digests keep the first id."""
    digests = licenses.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license_id")
    return digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def known_runs(licenses: DataFrame) -> tuple[int, dict[int, list[tuple[int, int, str]]]]:
    """How many words are compared first, and for each hash of a licence's first words: its last words' hash, its length and its digest."""
    words = licenses.select(F.split(canonical(F.col("text")), " ").alias("w"))
    ends = min(words.agg(F.min(F.size("w"))).first()[0] or 1, MOST_END_WORDS)
    rows = words.select(
        F.slice("w", 1, ends).alias("first"), F.slice("w", -ends, ends).alias("last"), F.size("w").alias("n"), F.sha2(F.array_join("w", " "), 256).alias("digest")
    ).distinct()
    runs: dict[int, list[tuple[int, int, str]]] = {}
    for r in rows.collect():  # a few words of each known licence
        runs.setdefault(int(ngram_hashes(r["first"], ends)[0]), []).append((int(ngram_hashes(r["last"], ends)[0]), r["n"], r["digest"]))
    return ends, runs


def find_runs(text: str, ends: int, runs: dict[int, list[tuple[int, int, str]]], heads: np.ndarray) -> list[dict]:
    """The known licences in a text of canonical lines, but for those inside a longer one."""
    lines = [line.split() for line in text.split("\n")]
    words = [w for line in lines for w in line]
    if len(words) < ends:
        return []
    line_ends = np.cumsum([len(line) for line in lines])
    edges = {0, *line_ends.tolist()}
    hashes, found, upto = ngram_hashes(words, ends), [], 0
    for at in np.flatnonzero(np.isin(hashes, heads)).tolist():
        for last, n, digest in sorted(runs[int(hashes[at])], key=lambda run: -run[1]):
            end = at + n
            if end <= max(upto, at) or end > len(words) or int(hashes[end - ends]) != last or (n < SHORT and not {at, end} <= edges):
                continue
            if sha256(" ".join(words[at:end]).encode()).hexdigest() == digest:
                whole = n == len(words)
                found.append({"digest": digest, "line_no": None if whole else int(np.searchsorted(line_ends, at, side="right")), "whole_document": whole})
                upto = end
    return found


def scan_licenses(docs: DataFrame, licenses: DataFrame, max_known: int = 100_000) -> DataFrame:
    """Licences found in each document (columns ``doc_id`` and ``text``).

    Returns ``doc_id``, ``license_id``, ``whole_document`` (but for copyright
    statements, the document is the licence and nothing else), ``line_no`` (from 0,
    where the licence begins; null for a whole document). A licence of fewer than 20
    words must begin and end with a line. One that lies inside a longer one is part of
    it and not reported. Null and empty texts match nothing; repeated rows are each
    reported. Each known licence must hold one of MARKERS, which texts are first
    searched for. The table of known digests is broadcast and must not exceed
    ``max_known`` rows.
    """
    if licenses.where(~_may_match(F.col("text"))).count():
        raise ValueError(f"every known licence must hold one of {MARKERS}")
    known = license_digests(licenses)
    if known.count() > max_known:
        raise ValueError(f"more than {max_known} known licences; raise max_known if they still fit in memory")
    ends, runs = known_runs(licenses)
    heads = np.array(list(runs), dtype=np.uint64)

    @F.pandas_udf("array<struct<digest string, line_no int, whole_document boolean>>")
    def licences_in(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: find_runs(text, ends, runs, heads))

    found = docs.where(_may_match(F.col("text"))).select("doc_id", F.explode(licences_in(canonical_lines(F.col("text")))).alias("run"))
    return found.select("doc_id", "run.*").join(F.broadcast(known), "digest").select("doc_id", "license_id", "whole_document", "line_no")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known licence text or notice in the documents table, with the line where it begins."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
