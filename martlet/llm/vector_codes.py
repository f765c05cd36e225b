"""Compress vectors to one byte a part with learned codebooks (product quantisation).

Components become integers, vectors are cut into equal parts, and each part
position has a codebook of integer entries that a few rounds of k-means improve.
A part is coded as the index of its nearest entry.

Nearest entries are found through a coarse grid. A part falls into a cell, and
the first part in a cell works out which entries can be nearest anywhere in it:
an entry is left out when its least distance to the cell exceeds the greatest
distance of some other entry. The list is remembered for the cell, and later
parts are compared with its entries only. Results are those of a full comparison.

Defined results for odd input: rows whose vector is null, or holds null or
non-finite components, are dropped. The most frequent length counts (the longer
of two); vectors of another length stay, with null code and error. A length that
the parts do not divide is filled up with zeros. Components beyond +-65,536 count
as that. Repeated rows each count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

CELL = 16  # side of a grid cell, in units of a component
CELLS_KEPT = 1 << 16  # cells remembered for a part position before its memory starts anew
SMALL_ROWS = 100_000
LIMIT = 1 << 24


def to_parts(values: pa.ListArray, length: int, parts: int, scale: int) -> np.ndarray:
    """Vectors of one length as integers, by vector, part and position."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    whole = np.floor(np.clip(flat * scale, -LIMIT, LIMIT)).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -length % parts))).reshape(len(whole), parts, -1)


class NearestEntry:
    """Finds the nearest entry of one codebook, remembering for each grid cell which entries can be it."""

    def __init__(self, book: np.ndarray, cell: int = CELL):
        self.book, self.cell = book, cell
        self.known: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: np.ndarray, keys: list[bytes]) -> None:
        low = cells[:, None, :] * self.cell
        below, above = low - self.book, self.book - (low + self.cell - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        for key, possible in zip(keys, least <= most.min(1, keepdims=True)):
            self.known[key] = np.flatnonzero(possible)

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each row; of equally near ones the first."""
        cells = np.ascontiguousarray(x // self.cell)
        names, first, which = np.unique(cells.view(f"S{cells.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        keys = names.tolist()
        if len(self.known) > CELLS_KEPT:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        for at in range(0, len(new), 1024):
            some = new[at : at + 1024]
            self._learn(cells[first[some]], [keys[i] for i in some])
        lists = [self.known[key] for key in keys]
        sizes = np.array([len(c) for c in lists])
        counts = sizes[which]
        starts = np.cumsum(counts) - counts
        shift = (np.cumsum(sizes) - sizes)[which] - starts
        entry = np.concatenate(lists)[np.arange(counts.sum()) + np.repeat(shift, counts)]
        far = ((np.repeat(x, counts, axis=0) - self.book[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(far, starts)
        hits = np.flatnonzero(far == np.repeat(best, counts))
        return entry[hits[np.searchsorted(hits, starts)]], best


@dataclass(frozen=True)
class Codebooks:
    """The entries by part, entry and position within the part, and how vectors become integers."""

    entries: np.ndarray
    length: int
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null and has neither null nor non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _assigned(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    parts, nearest = len(books.entries), [NearestEntry(book) for book in books.entries]
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            x = to_parts(batch.column("embedding"), books.length, parts, books.scale)
            found = [nearest[p](np.ascontiguousarray(x[:, p])) for p in range(parts)]
            yield batch, x, np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks | None:
    """Learn a codebook of ``entries`` (256 at most) for each part from all vectors (``vec_id``, ``embedding``).

    A codebook starts as the parts of the vectors with the smallest ids. Each round
    assigns every part, then moves each entry to the floor of its parts' mean.
    Tasks send sums by part and entry only. None if there is no vector to learn from.
    """
    rows = usable_vectors(vectors).select("vec_id", "embedding")
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return None
    length = usual["length"]
    same = rows.where(F.size("embedding") == length)
    first = same.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    seeds = to_parts(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), length, parts, scale)
    books = Codebooks(np.ascontiguousarray(seeds.transpose(1, 0, 2)), length, scale)
    width, size = seeds.shape[2], len(seeds)
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            total, used = np.zeros((parts * size, width), dtype=np.int64), np.zeros(parts * size, dtype=np.int64)
            for _, x, nearest, _ in _assigned(batches, books):
                slot = (nearest + np.arange(parts) * size).ravel()
                order = np.argsort(slot, kind="stable")
                slots, starts, counts = np.unique(slot[order], return_index=True, return_counts=True)
                total[slots] += np.add.reduceat(x.reshape(-1, width)[order], starts)
                used[slots] += counts
            held = np.flatnonzero(used)
            columns = [held, used[held], *total[held].T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slot", "used", *[f"s{i}" for i in range(width)]])

        schema = ", ".join(f"{c} long" for c in ["slot", "used", *[f"s{i}" for i in range(width)]])
        found = same.select("embedding").mapInArrow(sums, schema).groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["used", *[f"s{i}" for i in range(width)]]])
        moved = books.entries.copy().reshape(parts * size, width)
        for r in found.collect():  # at most one row an entry
            moved[r["slot"]] = [r[f"s{i}"] // r["used"] for i in range(width)]
        books = Codebooks(moved.reshape(parts, size, width), length, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id`` and ``label`` of each usable vector, its ``code`` (two hex digits a part) and squared ``error``."""
    rows = usable_vectors(vectors).select("vec_id", "label", "embedding")
    fits = F.size("embedding") == books.length
    kept = [f for f in rows.schema if f.name != "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, far in _assigned(batches, books):
            digits = nearest.astype(np.uint8).tobytes().hex()
            step = 2 * nearest.shape[1]
            code = pa.array([digits[i : i + step] for i in range(0, len(digits), step)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), code, pa.array(far.sum(1))], names=["vec_id", "label", "code", "error"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", code string, error long"
    coded = rows.where(fits).mapInArrow(encode, schema)
    return coded.unionByName(rows.where(~fits).select("vec_id", "label"), allowMissingColumns=True)


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``decoded``: the vector that each ``code`` stands for (null for a null code)."""
    width = books.entries.shape[2]
    parts = []
    for p, book in enumerate(books.entries):
        entries = F.array(*[F.array(*[F.lit((v + 0.5) / books.scale) for v in entry.tolist()]) for entry in book])
        parts.append(F.element_at(entries, F.conv(F.substring("code", 2 * p + 1, 2), 16, 10).cast("int") + 1))
    return codes.withColumn("decoded", F.slice(F.concat(*parts), 1, min(books.length, width * len(parts))))


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over rows of equal label; null labels belong together."""
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    small = F.broadcast(totals) if totals.count() <= SMALL_ROWS else totals
    return codes.join(small, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, with their errors and the digest of the codebooks."""
    ensure_checkpoint_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings")
    books = fit_codebooks(vectors)
    if books is None:
        return vectors.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                          (("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))]).where("false")
    coded = with_label_error(encode_vectors(vectors, books))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
