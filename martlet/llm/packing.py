"""Pack documents into training sequences of a fixed token capacity.

Documents are turned into token ids on the executors. Documents longer than a
sequence are cut; full pieces are sequences of their own. The rest is dealt at
random into groups of bounded size, and each group is packed by itself: best
fit first, then a local search over bins that are not full. The search moves a
piece to another bin, exchanges it for a smaller one, or exchanges two for one,
whenever that increases the sum of squared fills; fills drift apart until bins
run empty. It stops early at a lower bound that no packing can beat. Grouping
costs at most one part-filled sequence in thousands.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

GROUP_PIECES = 8192


class _WordIds(dict):
    """Token ids (little-endian uint32 bytes) by blank-separated word, filled as words appear.

    The tokenizer drops white space and never joins tokens across it, so a
    text's ids are those of its words one after another. Once ``LIMIT`` words
    are held, those not used since the last time are forgotten.
    """

    LIMIT = 500_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.LIMIT:
            self._before = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def forget(self) -> None:
        self.clear()
        self._before = {}


@cache
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, with_ids: bool = False, keep_words: bool = True) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and cut each document into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian uint32) and, if asked for, ``ids``.
    Every document ends with ``end_id``; a null text is an empty document of that
    id alone. The tokenizer must drop white space; its file must exist on all executors.

    Python workers keep the ids of up to a million words for their next tasks, which saves
    about a quarter of the time. Spark uses the same workers for other steps too: where these
    need the memory, ``keep_words=False`` gives it back at the end of each task.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end, width = _word_ids(tokenizer_path), np.uint32(end_id).astype("<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (words.encode(text) if text else b"") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
            out = pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])
            yield out.astype({"doc_id": "Int64"})
        if not keep_words:
            words.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, fields)


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of bins: large pieces exclude each other, the rest must fit around them."""
    count = np.bincount(sizes, minlength=capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(count)])
    half, best = capacity // 2, -(-int(sizes.sum()) // capacity)
    for k in range(half + 1):
        alone = number[-1] - number[capacity - k + 1]
        large = number[capacity - k + 1] - number[half + 1]
        room = large * capacity - (total[capacity - k + 1] - total[half + 1])
        small = total[half + 1] - total[k]
        best = max(best, int(alone + large + max(0, -(-int(small - room) // capacity))))
    return best


def _best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Largest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at == len(room):
            bins.append([])
            left, b = capacity, len(bins) - 1
        else:
            left, b = room.pop(at)
        bins[b].append(int(i))
        if left > size:
            insort(room, (left - size, b))
    return bins


def _search(sizes: np.ndarray, bins: list[list[int]], capacity: int, least: int, patience: int = 2000) -> list[list[int]]:
    """Exchange pieces between bins that are not full, from the emptiest on, while squared fill grows."""
    fill = np.array([sizes[b].sum() for b in bins])
    home = np.full(len(sizes), -1)
    for b, items in enumerate(bins):
        home[items] = b
    live, stuck = len(bins), set()
    for _ in range(patience):
        if live <= least:
            break
        open_ = [b for b in np.flatnonzero((fill > 0) & (fill < capacity)) if b not in stuck]
        if not open_:
            break
        a = min(open_, key=lambda b: fill[b])
        own = np.flatnonzero(home == a)
        # what may leave: single pieces and pairs; what may come back: nothing (a move) or one piece
        give = [(int(i),) for i in own] + [(int(i), int(j)) for n, i in enumerate(own) for j in own[n + 1 :]][:200]
        weight = np.array([sizes[list(g)].sum() for g in give])
        others = np.flatnonzero((fill > 0) & (fill < capacity) & (np.arange(len(fill)) != a))
        back = np.flatnonzero((home != a) & (fill[home] < capacity))
        to = np.concatenate([others, home[back]])
        size = np.concatenate([np.zeros(len(others), dtype=np.int64), sizes[back]])
        more = weight[:, None] - size[None, :]
        gain = np.where((more > 0) & (more <= (capacity - fill[to])[None, :]), 2 * more * (fill[to][None, :] - fill[a] + more), 0)
        if not gain.size or gain.max() <= 0:
            stuck.add(a)
            continue
        g, t = np.unravel_index(gain.argmax(), gain.shape)
        b, moved = to[t], int(more[g, t])
        home[list(give[g])] = b
        if t >= len(others):
            home[back[t - len(others)]] = a
        fill[a] -= moved
        fill[b] += moved
        stuck.clear()
        live -= int(fill[a] == 0)
    order = np.argsort(home, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(home[order])) + 1)


def pack(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each bin; every piece must be between 1 and ``capacity``."""
    if not len(sizes):
        return []
    sizes = np.asarray(sizes, dtype=np.int64)
    bins, least = _best_fit(sizes, capacity), fewest_bins(sizes, capacity)
    return bins if len(bins) <= least else _search(sizes, bins, capacity, least)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place of the piece's first id, gapless from 0) to every piece.

    ``pieces`` needs ``length`` between 1 and ``capacity``. Repeated rows are
    packed one by one; an empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    numbered = pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.col("length") < capacity
    groups = max(1, -(-numbered.where(part).count() // GROUP_PIECES))
    full = numbered.where(~part).withColumns({"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("long")})

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        sizes = group["length"].to_numpy()
        sequence, offset = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
        for b, items in enumerate(pack(sizes, capacity)):
            sequence[items] = (int(group["_group"].iloc[0]) << 32) + b
            offset[items] = np.cumsum(sizes[items]) - sizes[items]
        return group.assign(sequence_id=sequence, offset=offset).drop(columns="_group")

    dealt = numbered.where(part).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    return full.unionByName(dealt.groupBy("_group").applyInPandas(packed, full.schema)).drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, with_ids: bool = False, keep_words: bool = True) -> DataFrame:
    """Tokenise, cut and pack documents; see ``token_pieces`` and ``pack_pieces``.

    Without a path, the tokenizer is ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, path, capacity, with_ids=with_ids, keep_words=keep_words), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
