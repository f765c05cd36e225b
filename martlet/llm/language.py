"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter 2-grams and 3-grams (lower case, other
characters count as spaces), hashed into a fixed number of buckets, weighted
by TF-IDF and scaled to length 1. Each language is described by a few centroids,
found by spherical k-means on a bounded sample of labelled texts. A text gets
the language of the centroid with the largest cosine. It is rejected if it has
no letters or lies farther from every centroid than the labelled texts do.

The model is a few hundred kilobytes; texts are scored where they lie, whole,
in slices of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

BITS = 12
UNKNOWN = "und"
SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """The code of each code point: itself if a letter, else that of a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint32)


def count_ngrams(text: str | None) -> np.ndarray:
    """How often each hashed 2-gram and 3-gram occurs in the text; all zero without letters."""
    counts = np.zeros(1 << BITS, dtype=np.float32)
    text = (text or "").lower()
    shift = np.uint32(32 - BITS)
    for at in range(0, len(text), SLICE):
        # slices overlap by two characters; the text starts and ends with a space
        part = (" " if at == 0 else "") + text[max(0, at - 2 * (at > 0)) : at + SLICE] + (" " if at + SLICE >= len(text) else "")
        x = _letters()[np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)]
        letter = x != 32
        pair = x[:-1] * np.uint32(2654435761) + x[1:] * np.uint32(40503) * np.uint32(65599)
        first = 1 if at else 0  # the overlap's first pair was counted before
        twos = pair[first:][(letter[:-1] | letter[1:])[first:]]
        triple = pair[:-1] * np.uint32(2246822519) + x[2:] * np.uint32(3266489917)
        threes = triple[letter[:-2] | letter[1:-1] | letter[2:]]
        for grams in (twos, threes):
            counts += np.bincount(grams >> shift, minlength=1 << BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm == 0, 1, norm)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), the language of each, IDF weights, and the least cosine that is accepted."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least_cosine: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is accepted, for each text."""
        counts = np.stack([count_ngrams(t) for t in texts])
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        cosines = self.vectors(counts) @ self.centroids.T
        best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)
        has_letters = counts.any(axis=1)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best, has_letters)]
        return names, np.where(has_letters, score, 0.0), has_letters & (score >= self.least_cosine)


def _centroids(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: up to ``k`` unit vectors."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[near == c].sum(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compress count vectors, which are mostly zeros."""
    for b in batches:
        yield b.assign(counts=[zlib.compress(c, 1) for c in b["counts"]])


def _unpack(packed: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(zlib.decompress(c), dtype=np.float32) for c in packed])


def fit_languages(labelled: DataFrame, sample_rows: int = 2000, centroids: int = 4, slack: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``.

    At most ``sample_rows`` distinct texts are used (one for each language if there are
    more languages), in equal parts for each language, or all of a language that has
    fewer: those with the lowest hashes. Texts are counted on the executors; only packed
    count vectors reach the driver, which unpacks those of one language at a time. The least accepted cosine is ``slack`` times the 1 %
    quantile of the sample's own.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ensure_checkpoint_dir(labelled.sparkSession)
    draws = rows.select("lang", F.xxhash64("text", F.lit(seed)).alias("draw")).distinct().checkpoint()
    sizes = draws.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    languages = sizes.count()
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.ones(1 << BITS), 0.0)
    share = max(1, sample_rows // languages)
    # hashes are spread evenly, so about 2 * share + 50 of a language lie below this bound, however many texts it has;
    # the sizes have a row for each language, no more than the sample itself
    low = draws.join(F.broadcast(sizes), "lang").where((F.col("draw") / 2.0**64 + 0.5) * F.col("texts") <= 2 * share + 50)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = low.withColumn("place", place).where(F.col("place") <= share).select("lang", "draw")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"lang": b["lang"], "counts": [count_ngrams(t).tobytes() for t in b["text"]]})

    drawn = rows.withColumn("draw", F.xxhash64("text", F.lit(seed))).join(F.broadcast(chosen), ["lang", "draw"]).dropDuplicates(["lang", "draw"])
    ordered = drawn.select("text", "lang").mapInPandas(counted, "lang string, counts binary").orderBy("lang", "counts")
    sample = ordered.mapInPandas(_pack, ordered.schema).toPandas()
    by_language = dict(list(sample.groupby("lang")["counts"]))
    used = sum((_unpack(packed) > 0).sum(axis=0) for packed in by_language.values())
    idf = np.log((1 + len(sample)) / (1 + used)) + 1

    def vectors(packed: pd.Series) -> np.ndarray:
        return _unit(np.log1p(_unpack(packed)) * idf)

    names, centres, rng = [], [], np.random.default_rng(seed)
    for lang, packed in by_language.items():
        found = _centroids(vectors(packed), centroids, rng)
        names += [lang] * len(found)
        centres.append(found)
    centres = np.concatenate(centres).astype(np.float32)
    own = np.concatenate([(vectors(packed) @ centres.T).max(axis=1) for packed in by_language.values()])
    return LanguageModel(names, centres, idf.astype(np.float32), float(slack * np.quantile(own, 0.01)))


def with_language(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to every row.

    A null text, or one without any letter, is ``und`` with score 0 and not
    accepted. Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.predict(texts.iloc[i : i + 256].tolist()) for i in range(0, len(texts), 256)]
            yield pd.DataFrame(
                {
                    "lang_pred": [x for names, _, _ in found for x in names],
                    "score": np.concatenate([s for _, s, _ in found] or [np.zeros(0)]),
                    "accepted": np.concatenate([a for _, _, a in found] or [np.zeros(0, dtype=bool)]),
                }
            )

    marked = docs.withColumn("_lang", identify(text))
    return marked.withColumns({c: F.col("_lang")[c] for c in ("lang_pred", "score", "accepted")}).drop("_lang")


def held_out() -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted to the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
