"""Find the best documents for each item by weighted term overlap, exactly.

A document's score for an item sums, over the item's terms, the term's weight (rare
terms weigh more) times its saturated frequency in the document (long documents count
less). Documents and items both form hierarchies of like rows. A node knows the
greatest value that any of its rows has in each term, so a pair of nodes has a bound on
the scores of all pairs below it. Pairs whose bound is under the weakest score that any
of the items still needs for its list are left out whole; the rest is followed down to
single documents, whose bound is the score itself.

Items are searched in blocks of bounded size, each against all documents; tasks
return their best documents by item only.

Defined results for odd input: null texts have no terms, and items without terms get
no rows. If an id stands for several items, or documents, the best score of each pair
counts. A document without an id stands last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martlet.llm.words import SPACE, chunks, split_words
from martlet.plans.tables import read_table

FAN = 8
CELLS = 1 << 22  # of a block's tables, by items or documents and terms
EXACT_TERMS = 300_000  # doubles add up the scores of shorter items exactly
NO_ID = 2**63 - 1

# Letters, digits and all characters beyond ASCII make terms; only A-Z are lower-cased.
TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)], dtype=np.uint8)
TERM_BYTES[65:91] += 32


def like_order(rows: np.ndarray, size: int = FAN) -> np.ndarray:
    """An order of the rows that halves them again and again at the coordinate in which they differ most."""

    def halves(at: np.ndarray) -> list[np.ndarray]:
        if len(at) <= size:
            return [at]
        among = rows[at]
        by = at[np.argsort(among[:, among.var(0).argmax()], kind="stable")]
        middle = -(-len(at) // (2 * size)) * size
        return halves(by[:middle]) + halves(by[middle:])

    return np.concatenate(halves(np.arange(len(rows)))) if len(rows) else np.zeros(0, dtype=np.int64)


class Hierarchy:
    """Rows in an order that keeps like ones together, and above them the greatest values of ever larger groups."""

    def __init__(self, rows: np.ndarray):
        self.order = like_order(rows)
        self.levels = [rows[self.order]]
        while len(self.levels[-1]) > FAN:
            self.levels.append(over_groups(np.maximum, self.levels[-1]))


def over_groups(reduce: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reduce.reduceat(values, np.arange(0, len(values), FAN))


def below(nodes: np.ndarray, count: int) -> np.ndarray:
    """The children of nodes on a level of ``count`` nodes."""
    found = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
    return found[found < count]


@dataclass
class ItemBlock:
    """Some items: their ids, the terms of all of them, and which item holds which terms."""

    ids: list = field(default_factory=list)
    terms: dict[bytes, int] = field(default_factory=dict)
    held: list[np.ndarray] = field(default_factory=list)

    def add(self, item_id: object, words: list[bytes]) -> None:
        self.ids.append(item_id)
        self.held.append(np.array([self.terms.setdefault(w, len(self.terms)) for w in dict.fromkeys(words)]))

    def tree(self) -> Hierarchy:
        rows = np.zeros((len(self.ids), len(self.terms)), dtype=bool)
        for row, terms in zip(rows, self.held):
            row[terms] = True
        return Hierarchy(rows)


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Items with terms, in blocks whose table of items and terms is bounded; the driver holds one block at a time."""
    block = ItemBlock()
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        words = split_words(pa.array([row["text"]]), TERM_BYTES)[0].to_pylist()
        if not words:
            continue
        if block.ids and (len(block.ids) + 1) * (len(block.terms) + len(words)) > CELLS:
            yield block
            block = ItemBlock()
        block.add(row["item_id"], words)
    if block.ids:
        yield block


def _counted(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches, with each document's number of terms, and of each known term."""
    known = pa.array(list(terms), pa.binary())
    for batch in batches:
        for piece in chunks(batch, rows=max(1, min(1024, CELLS // len(terms)))):
            words, rows = split_words(piece.column("text"), TERM_BYTES)
            at = pc.index_in(words, value_set=known)
            hits = at.is_valid().to_numpy(zero_copy_only=False)
            cells = rows[hits] * len(terms) + at.drop_null().to_numpy()
            found = np.bincount(cells, minlength=piece.num_rows * len(terms)).reshape(piece.num_rows, -1)
            yield piece, np.bincount(rows, minlength=piece.num_rows), found


def term_statistics(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for _, lengths, found in _counted(batches, terms):
            totals[:-2] += (found > 0).sum(0)
            totals[-2:] += (lengths > 0).sum(), lengths.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "n"])

    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[r["term"]] = r["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class BestDocuments:
    """The best documents found so far for each item of a block."""

    def __init__(self, items: Hierarchy, most: int):
        self.items, self.most = items, most
        self.terms = [[np.flatnonzero(row) for row in level] for level in items.levels]
        self.ids = [np.zeros(0, dtype=np.int64) for _ in items.order]
        self.scores = [np.zeros(0, dtype=np.int64) for _ in items.order]
        self.weakest = np.ones(len(items.order), dtype=np.int64)  # a score must be above 0

    def search(self, docs: Hierarchy, ids: np.ndarray) -> None:
        """Take in the documents of one hierarchy."""
        needed = [self.weakest]
        while len(needed) < len(self.items.levels):
            needed.append(over_groups(np.minimum, needed[-1]))
        ids, top = ids[docs.order], len(self.items.levels) - 1
        waiting = [(top, node, len(docs.levels) - 1, np.arange(len(docs.levels[-1]))) for node in range(len(self.items.levels[-1]))]
        while waiting:
            level, node, depth, nodes = waiting.pop()
            bound = docs.levels[depth][np.ix_(nodes, self.terms[level][node])].sum(1)
            near = bound >= needed[level][node]
            nodes = nodes[near]
            if not len(nodes):
                continue
            if not level and not depth:
                self._keep(node, ids[nodes], bound[near])
                continue
            if depth:
                depth -= 1
                nodes = below(nodes, len(docs.levels[depth]))
            items = below(np.array([node]), len(self.items.levels[level - 1])) if level else [node]
            waiting += [(max(level - 1, 0), item, depth, nodes) for item in items]

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[item], ids), np.append(self.scores[item], scores.astype(np.int64))
        best = np.lexsort((ids, -scores))
        first = np.unique(ids[best], return_index=True)[1]
        best = best[np.sort(first)][: self.most]
        self.ids[item], self.scores[item] = ids[best], scores[best]
        if len(best) == self.most:
            self.weakest[item] = self.scores[item][-1]


def search_block(docs: DataFrame, block: ItemBlock, most: int) -> DataFrame:
    """The best documents of each task for each item of a block: ``item`` (place in the block), ``doc_id``, ``score``."""
    holders, total, held_by = term_statistics(docs, block.terms)
    weight = np.array([math.floor(1000 * math.log((2 * holders + 2) / (2 * int(n) + 1))) for n in held_by], dtype=np.int64)
    kind = np.float64 if len(block.terms) < EXACT_TERMS else np.int64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(block.tree(), most)
        for piece, lengths, found in _counted(batches, block.terms):
            norm = np.array([10 + 90 * int(n) * holders // max(total, 1) for n in lengths])
            row, term = np.nonzero(found)
            times, values = found[row, term], np.zeros(found.shape, dtype=kind)
            values[row, term] = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[row]))
            ids = pc.fill_null(piece.column("doc_id").cast(pa.int64()), NO_ID).to_numpy()
            best.search(Hierarchy(values), ids)
        place = np.repeat(best.items.order, [len(i) for i in best.ids])
        columns = [place, np.concatenate(best.ids), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``), by score, then id.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents that share no weighty term are left out.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    named = StructType([StructField("item", LongType()), StructField("item_id", kind)])
    found = spark.createDataFrame([], StructType([named["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())]))
    for block in item_blocks(items):
        names = spark.createDataFrame(list(enumerate(block.ids)), named)
        found = found.unionByName(search_block(docs, block, most).join(F.broadcast(names), "item").drop("item"))
    pairs = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
