"""Join documents whose sets of word n-grams are similar, by MinHash banding.

Each text becomes the set of its word 5-grams and a MinHash signature, cut into
bands. Two texts meet if a whole band is equal; the number of bands and of rows
in each follow from the similarity and the recall asked for. Whatever meets is
verified on the full n-gram sets, so the result holds no false link.

Equal texts are joined first and enter the search once. Texts that share a band
form a bucket. Large buckets are cut into blocks, and every pair of blocks is a
task of bounded size: pairs are compared inside it and only link counts and a
spanning set of edges come out, never the pairs. Each pair is counted in the
first band that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.hashing import BASE, mix, ngram_hashes
from martlet.operators.components import connected_components
from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

BLOCK = 256
SENT_BYTES = 8 << 20  # of n-grams that a task holds before it passes them on


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with this probability.

    Takes as many rows as the number of hashes allows, since longer bands meet fewer unlike texts.
    """
    for rows in range(12, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"recall {recall} at similarity {similarity} needs more than {most_hashes} hashes")


def ngram_set(words: list[str], n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text has one n-gram of all its words."""
    return np.unique(ngram_hashes(words, min(n, len(words)))) if words else np.zeros(0, dtype=np.uint64)


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the set's MinHash signature."""
    factors = np.random.default_rng(2).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 4096):
        least = np.minimum(least, (grams[at : at + 4096, None] * factors).min(axis=0))
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = mix(keys * np.uint64(BASE) + column)
    return keys.astype(np.int64)


def _node(words: list[str]) -> int:
    return int.from_bytes(blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets))), 8192
    edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width))
    for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[lo:hi], column[lo:hi] - k * width] = 1
        total += held @ held.T
    return total


def _links(tile: pd.DataFrame, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one pair of blocks: nodes, how many documents each links to, and the node it is connected with."""
    tile = tile.drop_duplicates("node", ignore_index=True)
    node, band = tile["node"].to_numpy(), int(tile["band"].iloc[0])
    sets = [np.frombuffer(s, dtype=np.uint64) for s in tile["grams"]]
    size = np.array([len(s) for s in sets])
    both = _shared(sets)
    near = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-9
    keys = np.stack([np.frombuffer(b, dtype=np.int64) for b in tile["bands"]])
    for column in keys[:, :band].T:
        near &= column[:, None] != column[None, :]
    side = tile["side"].to_numpy()
    if side.min() != side.max() or tile["apart"].iloc[0]:
        near &= side[:, None] != side[None, :]
    np.fill_diagonal(near, False)
    label = np.arange(len(node))
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], len(node)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return node, near @ tile["copies"].to_numpy(), node[label]
        label = lower


def _by_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole tiles from batches that are sorted by tile."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        cuts = [0, *(np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1), len(batch)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            part = batch.iloc[lo:hi]
            if rest and len(part) and rest[-1]["tile"].iloc[0] != part["tile"].iloc[0]:
                yield pd.concat(rest, ignore_index=True)
                rest = []
            if len(part):
                rest.append(part)
    if rest:
        yield pd.concat(rest, ignore_index=True)


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Find the documents whose word n-gram sets have a Jaccard similarity of at least ``similarity``.

    Words are split at white space and compared in lower case. Returns one row
    for each row of ``docs`` (``doc_id`` and ``text``): ``doc_id``,
    ``class_id`` (smallest id with the same words), ``group_id`` (smallest id
    that links lead to), ``n_links`` (other rows it links to, copies included)
    and ``kept`` (true for one id of each group, the smallest). Texts without a
    word, null ones included, link with nothing and are all kept. Rows that
    repeat an id are copies of each other like any others. In a group whose ids
    are all null, all rows are kept.
    """
    return _grouped(docs, n, similarity, recall).drop("digest")


def _grouped(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The result of ``similar_documents`` with ``digest``, a hash of each row's text."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bands, rows = choose_bands(similarity, recall)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, keys = [], []
            for text in batch["text"]:  # the words of one text at a time: those of a batch take ten times its memory
                words = (text or "").lower().split()
                nodes.append(_node(words))
                keys.append(band_keys(ngram_set(words, n), bands, rows).tobytes() if words else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "digest": batch["digest"], "node": nodes, "bands": keys})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.withColumn("digest", F.xxhash64("text")).mapInPandas(sketch, "doc_id long, digest long, node long, bands binary").checkpoint()
    worded = sketches.where(F.col("bands").isNotNull())
    classes = worded.groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    @F.pandas_udf("array<long>")
    def split_keys(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: np.frombuffer(k, dtype=np.int64))

    members = worded.select("node", "bands").distinct().select("node", F.posexplode(split_keys("bands")).alias("band", "bucket"))
    # bands that bring together the same texts again add nothing: the first of them is kept
    buckets = (
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor("node").alias("x"), F.min("node").alias("m"), F.min("band").alias("band"))
        .where(F.col("size") > 1).groupBy("size", "x", "m").agg(F.min_by("bucket", "band").alias("bucket"), F.min("band").alias("band"))
        .select("bucket", "size").checkpoint()
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (
        members.join(buckets, "bucket").withColumn("blocks", blocks)
        .withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", other)
        .select("node", F.struct(F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("tile"), "band", "side",
                                 (F.col("side") != F.col("other")).alias("apart")).alias("at"))
        .groupBy("node").agg(F.collect_list("at").alias("tiles"))
    )
    wanted = tiles.join(classes, "node").withColumn("key", F.coalesce("class_id", F.lit(-1)))

    def attach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["tile", "band", "side", "apart", "node", "copies", "bands", "grams"]
        for batch in batches:
            out, size = [], 0
            for text, node, copies, at in zip(batch["text"], batch["node"], batch["copies"], batch["tiles"]):
                words = (text or "").lower().split()
                if _node(words) == node:  # an id may stand for several texts
                    grams = ngram_set(words, n)
                    keys, packed = band_keys(grams, bands, rows).tobytes(), grams.tobytes()
                    out += [(t["tile"], t["band"], t["side"], t["apart"], node, copies, keys, packed) for t in at]
                    size += len(packed) * len(at)
                if size > SENT_BYTES:  # a text with many like ones goes to many tiles
                    yield pd.DataFrame(out, columns=columns)
                    out, size = [], 0
            yield pd.DataFrame(out, columns=columns)

    fields = "tile long, band int, side int, apart boolean, node long, copies long, bands binary, grams binary"
    held = texts.withColumn("key", F.coalesce("doc_id", F.lit(-1))).join(wanted, "key").select("text", "node", "copies", "tiles")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _by_tile(batches):
            node, linked, to = _links(tile, similarity)
            found = linked > 0
            if found.any():
                yield pd.DataFrame({"node": node[found], "links": linked[found], "to": to[found]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (
        held.mapInPandas(attach, fields).repartition(parts, "tile").sortWithinPartitions("tile")
        .mapInPandas(compare, "node long, links long, to long").checkpoint()
    )
    groups = connected_components(found.select(F.col("node").alias("u"), F.col("to").alias("v")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = classes.join(groups, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("class_id").alias("group_id")).checkpoint()
    verdicts = placed.checkpoint().join(first, "component").select(
        "node", "class_id", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).checkpoint()
    out = sketches.withColumn("node", F.when(F.col("bands").isNotNull(), F.col("node"))).join(verdicts, "node", "left")
    return out.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce(F.col("doc_id") == F.col("group_id"), F.col("group_id").isNull()).alias("kept"), "digest",
    )


def drop_similar_documents(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each group of similar ones, with all its columns.

    Rows that repeat an id and its text are reduced to one. An id that stands for
    different texts loses only those that are like another document's.
    """
    gone = _grouped(docs, **options).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_gone")).distinct().checkpoint()
    rows = docs.where(F.col("doc_id").isNotNull()).withColumn("_digest", F.xxhash64("text"))
    left = rows.join(gone, (F.col("doc_id") == F.col("_id")) & (F.col("_digest") == F.col("_gone")), "left_anti")
    return left.dropDuplicates(["doc_id", "_digest"]).drop("_digest").unionByName(docs.where(F.col("doc_id").isNull()))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    return similar_documents(read_table(spark, data_dir, "documents"))
