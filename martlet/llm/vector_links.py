"""Link near-equal embeddings with small-world graphs, one per shard.

Vectors are compared inside their label only. Equal vectors count once. Each
label is cut into shards of bounded size, and each shard gets a hierarchical
navigable small-world graph: every vector is tied to a few near ones, and ever
fewer vectors form coarser layers above. A query walks down the layers and then
keeps a beam of the best vectors; the beam widens until it reaches below the
threshold. All vectors of a label query all of its graphs, in blocks large
enough that graphs are sent to few of them. Each block audits some of its
queries, and some vectors made to lie just within the threshold of a stored one,
against a full comparison. It widens its beams until recall is high enough; if no
beam reaches that, it is compared in full. Links are verified by cosine in double
precision, and connected components are formed over them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.components import connected_components
from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

SHARD, QUERY_BLOCK = 16_384, 2048
TIES, BUILD_BEAM = 12, 32


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, unit: np.ndarray, seed: int = 0):
        self.unit = unit.astype(np.float32)
        level = np.minimum(np.random.default_rng(seed).geometric(1 - 1 / TIES, len(unit)) - 1, 8)
        self.layers: list[dict[int, np.ndarray]] = []
        self.entry = 0
        for i in range(len(unit)):
            near = [self.entry]
            for k in range(len(self.layers) - 1, -1, -1):
                found = self.search(self.unit[i], near, BUILD_BEAM if k <= level[i] else 1, k)
                near = [j for _, j in found]
                if k <= level[i]:
                    self._tie(i, near, k)
            while len(self.layers) <= level[i]:
                self.layers.append({i: np.zeros(0, dtype=np.int64)})
                self.entry = i

    def _spread(self, i: int, near: np.ndarray, most: int) -> np.ndarray:
        """Of ``near`` (nearest first), those nearer to ``i`` than to any chosen before; then the rest up to ``most``."""
        among, own = self.unit[near] @ self.unit[near].T, self.unit[near] @ self.unit[i]
        chosen: list[int] = []
        for k in range(len(near)):
            if len(chosen) < most and (not chosen or own[k] > among[k, chosen].max()):
                chosen.append(k)
        rest = [k for k in range(len(near)) if k not in set(chosen)]
        return near[chosen + rest[: most // 2 if len(chosen) >= most // 2 else most - len(chosen)]][:most]

    def _tie(self, i: int, near: list[int], k: int) -> None:
        layer, most = self.layers[k], TIES * (2 if k == 0 else 1)
        layer[i] = self._spread(i, np.array(near), TIES)
        for j in layer[i].tolist():
            back = np.append(layer[j], i)
            if len(back) > most:
                back = self._spread(j, back[np.argsort(-(self.unit[back] @ self.unit[j]), kind="stable")], most)
            layer[j] = back

    def search(self, query: np.ndarray, starts: list[int], beam: int, k: int = 0) -> list[tuple[float, int]]:
        """The ``beam`` nearest vectors that a walk in layer ``k`` finds, nearest first."""
        layer, seen = self.layers[k], np.zeros(len(self.unit), dtype=bool)
        seen[starts] = True
        best = [(float(s), j) for s, j in zip(self.unit[starts] @ query, starts)]
        ahead = [(-s, j) for s, j in best]
        heapq.heapify(best)
        heapq.heapify(ahead)
        while ahead:
            score, j = heapq.heappop(ahead)
            if len(best) >= beam and -score < best[0][0]:
                break
            new = layer[j][~seen[layer[j]]]
            seen[new] = True
            for s, n in zip((self.unit[new] @ query).tolist(), new.tolist()):
                if len(best) < beam:
                    heapq.heappush(best, (s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                else:
                    continue
                heapq.heappush(ahead, (-s, n))
        return sorted(best, reverse=True)[:beam]

    def within(self, query: np.ndarray, cosine: float, beam: int) -> np.ndarray:
        """Vectors of at least this cosine; the beam doubles while all that it holds are near enough."""
        start = [self.entry]
        for k in range(len(self.layers) - 1, 0, -1):
            start = [self.search(query, start, 1, k)[0][1]]
        while True:
            found = self.search(query, start, beam)
            if found[-1][0] < cosine or beam >= len(self.unit):
                return np.array([j for s, j in found if s >= cosine], dtype=np.int64)
            start, beam = [j for _, j in found], 2 * beam


def _unit(raw: np.ndarray) -> np.ndarray:
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def near_vectors(stored: np.ndarray, cosine: float, most: int) -> np.ndarray:
    """Unit vectors just within ``cosine`` of up to ``most`` stored ones, in random directions."""
    picked = stored[np.linspace(0, len(stored) - 1, min(most, len(stored))).astype(int)]
    aside = np.random.default_rng(3).normal(size=picked.shape)
    aside -= (aside * picked).sum(axis=1, keepdims=True) * picked
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    near = cosine + 0.05 * (1 - cosine)
    return np.where(length > 1e-9, near * picked + np.sqrt(1 - near**2) * aside / np.maximum(length, 1e-9), picked)


def _links(graph: SmallWorld, stored: np.ndarray, queries: np.ndarray, cosine: float, recall: float, audits: int = 16) -> list[np.ndarray]:
    """Vectors of the graph linked to each query, verified in double precision."""
    low, beam, sample = cosine - 1e-5, 32, np.linspace(0, len(queries) - 1, min(audits, len(queries))).astype(int)
    audited = np.concatenate([queries[sample], near_vectors(stored, cosine, audits)])
    true = audited @ stored.T >= cosine
    while True:
        audit = [graph.within(q.astype(np.float32), low, beam) for q in audited]
        hit = sum(int(t[a].sum()) for t, a in zip(true, audit))
        if hit >= recall * true.sum():
            break
        if beam >= len(stored):  # the graph does not reach all vectors: compare the block with each of them
            return [np.flatnonzero(stored @ q >= cosine) for q in queries]
        beam *= 2
    found = [graph.within(q.astype(np.float32), low, beam) for q in queries]
    return [a[stored[a] @ q >= cosine] for a, q in zip(found, queries)]


def link_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99) -> DataFrame:
    """Link vectors of equal label (``vec_id``, ``embedding``, ``label``) whose cosine is at least ``cosine``.

    Returns for each input row ``vec_id``, ``n_links`` (other rows it links to),
    ``component_id`` (smallest id that links lead to) and ``kept`` (true where
    that is its own). A vector that is null, empty or zero, or holds a null or
    non-finite component, links with nothing, nor does one without a label.
    Vectors of different length do not link.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select("vec_id", values.alias("v"), F.when(finite, F.xxhash64("label", F.size(values))).alias("side"), "label").withColumn(
        "node", F.when(F.col("side").isNotNull() & F.col("label").isNotNull(), F.xxhash64("side", "v"))
    ).drop("label").checkpoint()
    usable = rows.where(F.col("node").isNotNull())
    classes = usable.groupBy("node").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("side").alias("side")).checkpoint()
    sides = classes.groupBy("side").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards")).checkpoint()
    distinct = usable.select("node", "v").dropDuplicates(["node"])
    dealt = distinct.join(classes, "node").join(sides, "side").withColumn("shard", F.pmod(F.xxhash64("node", F.lit(1)), "shards").cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        return pd.DataFrame({"side": group["side"].iloc[:1].to_numpy(), "shard": group["shard"].iloc[:1].to_numpy(), "size": [len(group)],
                             "nodes": [group["node"].to_numpy(np.int64).tobytes()], "copies": [group["copies"].to_numpy(np.int64).tobytes()],
                             "unit": [_unit(np.stack(group["v"].to_numpy())).tobytes()]})

    stored = dealt.select("side", "shard", "node", "copies", "v").groupBy("side", "shard").applyInPandas(
        pack, "side long, shard int, size int, nodes binary, copies binary, unit binary"
    )

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pickle

        for batch in batches:
            graphs = [SmallWorld(np.frombuffer(u).reshape(n, -1)) for u, n in zip(batch["unit"], batch["size"])]
            yield batch.assign(graph=[pickle.dumps((g.layers, g.entry)) for g in graphs])

    graphs = stored.mapInPandas(build, "side long, shard int, size int, nodes binary, copies binary, unit binary, graph binary").checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for side, size, nodes, unit in zip(batch["side"], batch["size"], batch["nodes"], batch["unit"]):
                ids, own = np.frombuffer(nodes, dtype=np.int64), np.frombuffer(unit).reshape(size, -1)
                for at in range(0, size, QUERY_BLOCK):
                    yield pd.DataFrame({"side": [side], "asked": [ids[at : at + QUERY_BLOCK].tobytes()], "queries": [own[at : at + QUERY_BLOCK].tobytes()]})

    blocks = graphs.select("side", "size", "nodes", "unit").mapInPandas(cut, "side long, asked binary, queries binary")

    def query(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pickle

        for batch in batches:
            for r in batch.itertuples():
                unit, nodes = np.frombuffer(r.unit).reshape(r.size, -1), np.frombuffer(r.nodes, dtype=np.int64)
                graph = SmallWorld.__new__(SmallWorld)
                graph.unit, (graph.layers, graph.entry) = unit.astype(np.float32), pickle.loads(r.graph)
                asked, copies = np.frombuffer(r.asked, dtype=np.int64), np.frombuffer(r.copies, dtype=np.int64)
                found = _links(graph, unit, np.frombuffer(r.queries).reshape(len(asked), -1), cosine, recall)
                root: dict[int, int] = {}

                def top(x: int) -> int:
                    while root.setdefault(x, x) != x:
                        root[x] = root[root[x]]
                        x = root[x]
                    return x

                out = []
                for node, near in zip(asked.tolist(), found):
                    near = near[nodes[near] != node]
                    if len(near):
                        out.append((node, int(copies[near].sum()), node))
                    for other in nodes[near].tolist():
                        a, b = top(node), top(other)
                        if a != b:  # only edges that connect something new leave the task
                            root[max(a, b)] = min(a, b)
                            out.append((node, 0, other))
                yield pd.DataFrame(out, columns=["node", "links", "to"]).astype("int64")

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = blocks.join(graphs, "side").repartition(parts, "asked", "shard").mapInPandas(query, "node long, links long, to long").checkpoint()
    groups = connected_components(found.select(F.col("node").alias("u"), F.col("to").alias("v")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = classes.join(groups, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    first = placed.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    verdicts = placed.join(first, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint()
    smallest = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(verdicts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), smallest.alias("component_id"), (F.col("vec_id") == smallest).alias("kept")
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components among all embeddings, at a cosine of 0.98 or more."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
