"""Encode texts with a SentencePiece model, and decode them, in numpy batches.

Texts are cut into words, each with the blanks before it; no piece of a model
crosses such a cut. Words not seen before are grouped by length, and all words
of one length advance together: substring hashes are looked up among the sorted
hashes of the pieces. A unigram model takes the Viterbi path: the best score to
each position, with backpointers. A BPE model is defined by its merges and not
by a best path, so there the best-scored neighbours of each word are merged,
step by step. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.hashing import BASE, mix, power_tables
from martlet.plans.tables import read_table

WORD = re.compile("▁+[^▁]*|[^▁]+")
LONGEST = 512


class PieceCodec:
    """A model's pieces, and the ids of the words met so far."""

    KEPT_WORDS = 300_000

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        normal = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        names = [m.id_to_piece(i) for i in normal]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError("pieces that go on behind a blank are not supported")
        scores = np.array([m.get_score(i) for i in normal])
        # a BPE model scores its pieces by rank: 0, -1, -2 and so on
        self.merges = bool((scores == np.round(scores)).all())
        keys = np.array([self._sums(np.array([[ord(c) for c in x]]))[0, -1] for x in names], dtype=np.uint64)
        keys = mix(keys)
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], np.array(normal)[order], scores[order]
        self.widest = max(map(len, names))
        self.bytes = {i: bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else b"" if m.is_control(i) else m.id_to_piece(i).encode() for i in ids}
        self.byte_ids = {self.bytes[i]: i for i in ids if m.is_byte(i)}
        self.words: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    @staticmethod
    def _sums(codes: np.ndarray) -> np.ndarray:
        """Polynomial sums up to each position; one row a word."""
        power, _ = power_tables(codes.shape[1] + 1)
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(BASE)) * power[: codes.shape[1]], axis=1, out=out[:, 1:])
        return out

    def _find(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score (-inf if it is no piece) and id (-1) of a substring in each row."""
        _, inverse = power_tables(sums.shape[1])
        row = np.arange(len(sums)).reshape(-1, *[1] * (start.ndim - 1))
        key = mix((sums[row, end] - sums[row, start]) * inverse[start])
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (end > start)
        return np.where(found, self.scores[at], -np.inf), np.where(found, self.ids[at], -1)

    def _best_paths(self, sums: np.ndarray) -> np.ndarray:
        """Viterbi: for each row, true where a piece of the best path starts."""
        n, length = sums.shape[0], sums.shape[1] - 1
        best, back = np.full((n, length + 1), -np.inf), np.zeros((n, length + 1), dtype=np.int64)
        best[:, 0] = 0
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.widest), end)
            grid = np.broadcast_to(starts, (n, len(starts)))
            score, _ = self._find(sums, grid, np.full_like(grid, end))
            score[:, -1] = np.where(np.isinf(score[:, -1]), self.scores.min() - 10, score[:, -1])
            total = best[:, starts] + score
            pick = total.argmax(axis=1)
            best[:, end], back[:, end] = total[np.arange(n), pick], starts[pick]
        cuts, at = np.zeros((n, length + 1), dtype=bool), np.full(n, length)
        while at.any():
            at = back[np.arange(n), at]
            cuts[np.arange(n), at] = True
        return cuts[:, :length]

    def _merged(self, sums: np.ndarray) -> np.ndarray:
        """BPE: merge the best-scored neighbours of each row, leftmost first, until none is a piece.

        A merge changes only the pairs on both sides of it, so only these are looked up again.
        """
        n, length = sums.shape[0], sums.shape[1] - 1
        cuts, place = np.ones((n, length), dtype=bool), np.arange(length + 1)
        after, before = np.tile(place + 1, (n, 1)), np.tile(place - 1, (n, 1))
        score = np.full((n, length), -np.inf)  # of each piece joined with the next one
        if length > 1:
            pairs = np.broadcast_to(place[: length - 1], (n, length - 1))
            score[:, : length - 1] = self._find(sums, pairs, pairs + 2)[0]
        live = np.arange(n)
        while len(live):
            left = score[live].argmax(axis=1)
            more = score[live, left] > -np.inf
            live, left = live[more], left[more]
            middle = after[live, left]
            end = after[live, middle]
            cuts[live, middle], score[live, middle] = False, -np.inf
            after[live, left], before[live, end] = end, left
            for start, stop in ((left, after[live, end]), (before[live, left], end)):
                inside = (start >= 0) & (stop <= length)
                row, start, stop = live[inside], start[inside], stop[inside]
                score[row, start] = self._find(sums[row], start, stop)[0]
            score[live[end == length], left[end == length]] = -np.inf
        return cuts

    def _learn(self, words: set[str]) -> None:
        groups = defaultdict(list)
        for w in words:
            groups[len(w)].append(w)
        for length, group in groups.items():
            if length > LONGEST:  # unbroken runs are rare, and the library is as exact for them
                for w in group:
                    found = self.model.encode("x" + w)[len(self.model.encode("x")) :] if not w.startswith("▁") else self.model.encode(w[1:].replace("▁", " "))
                    self.words[w] = np.array(found, dtype="<i4").tobytes()
                continue
            for lo in range(0, len(group), max(1, 200_000 // length)):
                part = group[lo : lo + max(1, 200_000 // length)]
                sums = self._sums(np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(part), length))
                cuts = self._merged(sums) if self.merges else self._best_paths(sums)
                row, start = np.nonzero(cuts)
                end = np.where(np.append(row[1:], -1) == row, np.append(start[1:], length), length)
                _, inverse = power_tables(length + 1)
                key = mix((sums[row, end] - sums[row, start]) * inverse[start])
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                ids = np.where(self.keys[at] == key, self.ids[at], -1)
                bounds = np.searchsorted(row, np.arange(len(part) + 1)).tolist()
                packed = ids.astype("<i4").tobytes()
                self.words.update((w, packed[4 * a : 4 * b]) for w, a, b in zip(part, bounds, bounds[1:]))
                for i in np.unique(row[ids < 0]).tolist():  # characters outside the vocabulary
                    own, w = range(bounds[i], bounds[i + 1]), part[i]
                    known = [[ids[j]] if ids[j] >= 0 else [self.byte_ids[bytes([x])] for x in w[start[j]].encode("utf-8", "replace")] for j in own]
                    self.words[w] = np.array([y for x in known for y in x], dtype="<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty text."""
        words = [WORD.findall(self.model.normalize(t)) if t else [] for t in texts]
        if len(self.words) > self.KEPT_WORDS:
            self.before, self.words = self.words, {}  # words not used again until the next time are forgotten
        new = {w for own in words for w in own} - self.words.keys()
        self.words.update((w, self.before[w]) for w in new & self.before.keys())
        self._learn(new - self.before.keys())
        return [np.frombuffer(b"".join(map(self.words.__getitem__, own)), dtype="<i4") for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that encoding puts in front."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").replace("▁", " ")
        return text[1:] if text.startswith(" ") else text


@cache
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model_path: str, check: bool = False) -> DataFrame:
    """Add ``piece_ids`` to every row; an empty array for a null or empty ``text``.

    With ``check``, ``same_text`` tells whether decoding the ids gives the text
    back. The model must exist on all executors. Columns of these names are replaced.
    """
    docs = docs.drop("piece_ids", "same_text")
    schema = docs.select("*").schema.add("piece_ids", T.ArrayType(T.IntegerType()))
    if check:
        schema = schema.add("same_text", "boolean")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):  # small frames keep the ids of few texts in memory
                part = batch.iloc[at : at + 200]
                ids = codec(model_path).encode(part["text"].tolist())
                out = part.assign(piece_ids=ids)
                if check:
                    out["same_text"] = [codec(model_path).decode(x) == (t or "") for x, t in zip(ids, part["text"])]
                yield out

    return docs.mapInPandas(encoded, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``piece_ids``; empty for a null or empty array."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(["" if x is None else codec(model_path).decode(np.asarray(x)) for x in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("piece_ids"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, check=True).drop("text")
