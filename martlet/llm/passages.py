"""Remove word passages that repeat earlier ones anywhere in the corpus.

A window is a fixed number of consecutive words. A window whose words also start at an
earlier place goes, with all words that it covers. Every window has a minimiser: the
word group in it with the smallest hash. Neighbouring windows mostly share it, so they
travel as one packed string to the bucket of that minimiser, where equal windows meet.
There all windows are sorted and compared word by word, so no repeat is missed and none
is made up.

Word groups that very many windows would choose (those of a widespread line or notice)
are counted first and rank last, so the windows around such a line go to the buckets of
their other words. Strings that repeat within a piece of the input are sent once.

The place of a document is its ``doc_id``, then its text's hash; one without an id
stands last. Repeated rows (equal id and text) are one document, and each gets the
result. A null text stays null and has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martlet.llm.hashing import mix
from martlet.llm.words import SPACE, chunks, split_words
from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir, release_shuffles

WINDOW, GROUP = 20, 5  # words
BUCKET = 500_000  # windows that a bucket holds on average
MOST_COMMON = 1 << 20  # word groups that may rank last; each has at least that part of all windows
LONGEST_RUN = 4096  # windows in a packed string
NO_ID = 2**63 - 1
BASE = 0x9E3779B97F4A7C15

# Words are parted by the ASCII blanks and by nothing else.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[9:14] = SPACE

PACKED = "bucket long, texts binary, places binary"


def packed_places(places: np.ndarray) -> bytes:
    """Rows of whole numbers, compressed byte by byte, since most of their upper bytes are alike."""
    planes = np.ascontiguousarray(places, dtype=np.int64).view(np.uint8).reshape(len(places), -1, 8)
    return zstandard.compress(planes.transpose(0, 2, 1).tobytes(), 1)


def unpacked_places(packed: bytes, rows: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(rows, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _joined(values: np.ndarray, n: int) -> np.ndarray:
    """A number for each ``n`` neighbouring values, in order, by doubling the stretch."""
    parts, size, at = [], 1, values
    while size <= n:
        parts.append((size, at))
        with np.errstate(over="ignore"):
            at = at[: max(len(at) - size, 0)] * np.uint64(pow(BASE, size, 2**64)) + at[size:]
        size *= 2
    out, done = np.zeros(max(len(values) - n + 1, 0), dtype=np.uint64), 0
    for size, part in reversed(parts):
        if n & size:
            out = out * np.uint64(pow(BASE, size, 2**64)) + part[done : done + len(out)]
            done += size
    return out


def _is_common(values: np.ndarray, common: np.ndarray) -> np.ndarray:
    at = np.searchsorted(common, values)
    return common[np.minimum(at, len(common) - 1)] == values


def window_runs(words: pa.Array, rows: np.ndarray, window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: first word, number of windows, minimiser."""
    coded, size = words.dictionary_encode(), min(GROUP, window)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    least = mix(_joined(hashes[coded.indices.to_numpy()], size)) >> np.uint64(1)
    if len(common):
        least |= _is_common(least, common).astype(np.uint64) << np.uint64(63)
    groups, width = window - size + 1, 1
    while width < groups:
        step = min(width, groups - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(rows[: len(least)] == rows[window - 1 :])
    chosen = least[first]
    new = np.ones(len(first), dtype=bool)
    new[1:] = (np.diff(first) != 1) | (chosen[1:] != chosen[:-1])
    starts = np.flatnonzero(new)
    new[(np.arange(len(first)) - np.repeat(starts, np.diff(starts, append=len(first)))) % LONGEST_RUN == 0] = True
    starts = np.flatnonzero(new)
    return first[starts], np.diff(starts, append=len(first)), chosen[starts] & np.uint64(2**63 - 1)


def common_groups(docs: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """The number of all windows, and the word groups that more than a quarter of a bucket's windows would choose."""
    none = np.zeros(0, dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch):
                words, rows = split_words(piece.column("text"), WORD_BYTES)
                if len(words) >= window:
                    _, counts, chosen = window_runs(words, rows, window, none)
                    groups, which = np.unique(chosen, return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int64)), pa.array(np.bincount(which, counts).astype(np.int64))], names=["word_group", "windows"])

    chosen = docs.select("text").mapInArrow(count, "word_group long, windows long").groupBy("word_group").agg(F.sum("windows").alias("windows"))
    # nearly all groups are rare: they are only summed up on the way, so that they take no room in the checkpoint folder
    sums = Observation()
    often = chosen.observe(sums, F.sum("windows").alias("total")).where(F.col("windows") > BUCKET // 4).checkpoint()
    total = sums.get["total"] or 0
    found = often.where(F.col("windows") > total // MOST_COMMON).select("word_group").collect()  # MOST_COMMON at most
    return total, np.sort(np.array([r[0] for r in found], dtype=np.uint64))


def _one_document_each(piece: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts in the order of their places, without repeated rows, with ids and text hashes."""
    ids, digests = piece.column("id").to_numpy(), piece.column("digest").to_numpy()
    order = np.lexsort((digests, ids))
    ids, digests = ids[order], digests[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])
    return piece.column("text").take(pa.array(order[new])), ids[new], digests[new]


def packed_windows(docs: DataFrame, window: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Packed strings of windows by bucket, with the places (document, text hash, first word, windows) of each.

    ``texts`` is null for repeats that are known already.
    """
    schema = pa.schema([("bucket", pa.int64()), ("texts", pa.binary()), ("places", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch):
                texts, ids, digests = _one_document_each(piece)
                words, rows = split_words(texts, WORD_BYTES)
                if len(words) < window:
                    continue
                first, counts, chosen = window_runs(words, rows, window, common)
                if not len(first):
                    continue
                offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)
                data, seen = words.buffers()[2].to_pybytes(), set()
                strings = [data[a:b] for a, b in zip(offsets[first].tolist(), offsets[first + counts + window - 1].tolist())]
                new = np.array([not (s in seen or seen.add(s)) for s in strings])
                doc = rows[first]
                places = np.stack([ids[doc], digests[doc], first - np.searchsorted(rows, doc), counts])
                bucket = (mix(chosen) % np.uint64(buckets)).astype(np.int64)
                order = np.flatnonzero(new)[np.argsort(bucket[new], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
                out = [(int(bucket[at[0]]), zstandard.compress(b"".join([strings[i] for i in at]), 1), packed_places(places[:, at])) for at in np.split(order, cuts[1:])]
                if not new.all():
                    out.append((int(digests[0] % buckets), None, packed_places(places[:, ~new])))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return docs.select("id", "digest", "text").mapInArrow(pack, PACKED)


def _repeated(texts: list[bytes], docs: np.ndarray, digests: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """For each window of the packed strings, in order, whether its words also start at an earlier place."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    numbers = words.dictionary_encode().indices.to_numpy()
    run, step = np.repeat(np.arange(len(counts)), counts), _steps(counts)
    at = (np.cumsum(counts + window - 1) - counts - window + 1)[run] + step
    hashes = _joined(mix(numbers.astype(np.uint64) + np.uint64(1)), window)[at]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    alike = np.zeros(len(at), dtype=bool)
    alike[order[1:][same]] = alike[order[:-1][same]] = True
    alike, found = np.flatnonzero(alike), np.zeros(len(at), dtype=bool)
    if len(alike):
        exact = numbers[at[alike][:, None] + np.arange(window)].astype(np.int32)
        which = np.unique(exact.view(f"S{4 * window}").ravel(), return_inverse=True)[1]
        place = [docs[run[alike]], digests[run[alike]], starts[run[alike]] + step[alike]]
        order = np.lexsort((*reversed(place), which))
        new = np.diff(which[order], prepend=-1) != 0
        earliest = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        found[alike[order]] = np.any([p[order] != p[earliest] for p in place], axis=0)
    return found


def _steps(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of words that repeat earlier ones: ``id``, ``digest``, ``first`` word and ``end`` (exclusive); they may overlap.

    ``docs`` has ``id``, ``digest`` and ``text``.
    """
    total, common = common_groups(docs, window)
    buckets = total // BUCKET + 1

    def compare(group: pa.Table) -> pa.Table:
        known = pc.is_null(group.column("texts"))
        out = []
        for part, repeats in ((group.filter(known), True), (group.filter(pc.invert(known)), False)):
            if not part.num_rows:
                continue
            ids, digests, starts, counts = np.concatenate([unpacked_places(p) for p in part.column("places").to_pylist()], axis=1)
            if repeats:
                out.append((ids, digests, starts, starts + counts + window - 1))
                continue
            gone = np.flatnonzero(_repeated([zstandard.decompress(t) for t in part.column("texts").to_pylist()], ids, digests, starts, counts, window))
            run, place = np.repeat(np.arange(len(counts)), counts)[gone], (np.repeat(starts, counts) + _steps(counts))[gone]
            new = np.ones(len(gone), dtype=bool)
            new[1:] = (np.diff(run) != 0) | (np.diff(place) != 1)
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(gone))[: len(heads)] - 1
            out.append((ids[run[heads]], digests[run[heads]], place[heads], place[tails] + window))
        return pa.table({name: np.concatenate([o[k] for o in out]) for k, name in enumerate(("id", "digest", "first", "end"))})

    packed = packed_windows(docs, window, buckets, common)
    return packed.groupBy("bucket").applyInArrow(compare, "id long, digest long, first long, end long")


def _without_spans(piece: pa.RecordBatch) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Texts without their spans, the words that each had, and how many of them went."""
    words, rows = split_words(piece.column("text"), WORD_BYTES)
    had = np.bincount(rows, minlength=piece.num_rows)
    base, spans = np.cumsum(had) - had, piece.column("spans")
    lengths = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    flat, owner = spans.flatten(), np.repeat(base, lengths)
    change = np.bincount(owner + flat.field("first").to_numpy(), minlength=len(words) + 1) - np.bincount(owner + flat.field("end").to_numpy(), minlength=len(words) + 1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.bincount(rows[kept], minlength=piece.num_rows)
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)
    sizes = np.bincount(rows[kept], np.diff(offsets)[kept], minlength=piece.num_rows).astype(np.int64)
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[np.repeat(kept, np.diff(offsets))].tobytes()
    ends, missing = np.cumsum(sizes), pc.is_null(piece.column("text")).to_pylist()
    texts = [None if gone else data[end - size : end - 1 if size else end].decode() for gone, end, size in zip(missing, ends.tolist(), sizes.tolist())]
    return texts, had, had - left


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take out every word that a repeated window of ``window`` words covers.

    Returns the columns of ``docs`` (``doc_id``, ``text`` and any others) with the words
    left in ``text``, joined by one space, and with ``n_words`` and ``n_removed``; columns
    of these names are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    place = {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "digest": F.xxhash64("text")}
    spans = repeated_spans(docs.select("text", *[c.alias(n) for n, c in place.items()]), window).checkpoint()
    release_shuffles(spark)
    by_doc = spans.groupBy("id", "digest").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    made = {"text": StringType(), "n_words": LongType(), "n_removed": LongType()}
    others = [f for f in docs.schema if f.name not in made]
    schema = StructType(others + [StructField(name, kind) for name, kind in made.items()])
    whole = F.struct(*[F.col(f.name) for f in others]).alias("others")
    joined = docs.select(whole, "text", *[c.alias(n) for n, c in place.items()]).join(by_doc, ["id", "digest"], "left").select("others", "text", "spans")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch):
                texts, had, gone = _without_spans(piece)
                columns = [*piece.column("others").flatten(), pa.array(texts, pa.string()), pa.array(had.astype(np.int64)), pa.array(gone.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(clean, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all documents before and after repeated passages of 20 words go, and the digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", kept)
