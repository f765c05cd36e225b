"""Vector codes equal those of a plain comparison with every codebook entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from martlet.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebook digest, worked out entry by entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v in cut:
                groups.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for n, members in groups.items():
                books[p][n] = [sum(c) // len(members) for c in zip(*members)]
    final = {}
    for i, v in cut:
        found = [nearest(v[p], books[p]) for p in range(parts)]
        final[i] = ("".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found))
    return final, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def made_up(n, seed=3):
    g = np.random.default_rng(seed)
    centres = g.normal(size=(9, 32))
    rows = [(i, (centres[i % 9] * 0.3 + g.normal(size=32) * 0.1).astype("float32").tolist(), i % 3 or None, 7) for i in range(n)]
    odd = [(n, None, 1, 7), (n + 1, [None] + [1.0] * 31, 1, 7), (n + 2, [float("nan")] * 32, 1, 7), (n + 3, [float("inf")] * 32, 1, 7)]
    return rows + odd + [(n + 4 + k, rows[k][1], 2, 7) for k in range(20)]


def coded(spark, tmp_root, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_root}/embeddings.parquet")
    return vector_codes.embedding_codes(spark, tmp_root).collect()


def test_codes_equal_a_full_comparison(spark, tmp_root):
    rows = made_up(400)
    expected, digest = plain_codes(rows)
    got = coded(spark, tmp_root, rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected and len(got) == len(expected)
    assert {r["codebooks_sha256"] for r in got} == {digest}
    label = {i: lab for i, _, lab, _ in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if label[i] == label[r["vec_id"]])


def test_few_rows_other_lengths_and_huge_components(spark, tmp_root):
    rows = [(1, [0.5] * 32, 1, 7), (1, [0.5] * 32, 1, 7), (2, [3e38] * 32, None, 7), (3, [1.0] * 5, 1, 7), (4, [], 1, 7), (None, [0.1] * 32, 1, 7)]
    got = {r["vec_id"]: r for r in coded(spark, tmp_root, rows)}
    assert got[3]["code"] is None and got[4]["code"] is None and got[1]["error"] == 0 and got[2]["error"] == 0 and None in got


def test_no_vectors(spark, tmp_root):
    assert coded(spark, tmp_root, [(1, None, 1, 7)]) == []


def test_decoded_vectors_are_near(spark):
    df = spark.createDataFrame(made_up(400), SCHEMA)
    books = vector_codes.fit_codebooks(df)
    both = vector_codes.decode_vectors(vector_codes.encode_vectors(df, books), books).join(df.select("vec_id", "embedding"), "vec_id")
    for r in both.where(F.col("code").isNotNull()).collect():
        off = np.floor(np.array(r["embedding"]) * 256) - np.floor(np.array(r["decoded"]) * 256)
        assert (off**2).sum() == r["error"]
