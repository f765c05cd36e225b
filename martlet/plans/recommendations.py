"""Recommend products to loyalty cards, learned from what all cards bought.

A product's score for a card is the number of cards that bought it, raised or
lowered by how much more often than by chance those cards also bought what this
card holds. Such ties are learned among the most bought products only, so the
table of them stays small whatever the number of cards or products. A card that
already holds nearly all of these goes on with the rest of the catalogue, most
bought products first; no card gets fewer products than there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import clean_items
from martlet.operators.ranking import count_strictly_below
from martlet.plans.tables import PROFILES, RECEIPTS, read_table
from martlet.session import ensure_checkpoint_dir

SHRINK = 50.0  # cards by which two products' ties are drawn towards chance; rare pairs tell little


def card_products(receipts: DataFrame, profiles: DataFrame, before: dt.date) -> DataFrame:
    """The different products (``loyalty_id``, ``product``) of each registered card on receipts loaded before a day."""
    lists = receipts.where((F.col("ins_dt") < F.lit(before)) & F.col("products").isNotNull()).select("loyalty_id", "products").distinct()
    cards = profiles.select(F.col("regis_lty_id").alias("loyalty_id")).distinct()
    known = lists.join(cards, "loyalty_id", "left_semi")
    return known.select("loyalty_id", F.explode(F.array_distinct(clean_items("products"))).alias("product")).distinct()


def _held(baskets: pd.Series, width: int) -> np.ndarray:
    """One row for each card with a 1 for every product that it holds."""
    out = np.zeros((len(baskets), width))
    out[np.repeat(np.arange(len(baskets)), baskets.map(len)), np.concatenate([*baskets, []]).astype(int)] = 1
    return out


def bought_together(baskets: DataFrame, width: int) -> np.ndarray:
    """How many cards hold each two of the ``width`` most bought products; tasks add up their own cards first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((width, width))
        for batch in batches:
            held = _held(batch["own"], width)
            both += held.T @ held
        a, b = np.nonzero(both)
        yield pd.DataFrame({"a": a, "b": b, "n": both[a, b].astype(np.int64)})

    found = baskets.select("own").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros((width, width))
    both[found["a"], found["b"]] = found["n"]
    return both


def recommend(bought: DataFrame, count: int = 10, most_bought: int = 500) -> DataFrame:
    """The ``count`` best products for each card among those it has not bought.

    ``bought`` holds each ``loyalty_id`` and ``product`` once. Returns ``loyalty_id``,
    ``rank`` (from 1) and ``product``; fewer rows for a card only if no other products
    exist. Ties between products are learned among the ``most_bought`` ones, whose
    square is the size of the table that every task gets. Equal scores go by the number
    of cards, then by name.
    """
    ensure_checkpoint_dir(bought.sparkSession)
    bought = bought.checkpoint()
    cards = bought.groupBy("product").agg(F.count(F.lit(1)).alias("cards"))
    cards = cards.withColumn("order", F.struct((-F.col("cards")).alias("fewer"), "product"))
    products = count_strictly_below(cards, "order", "place").select("product", "cards", "place").checkpoint()
    top = products.where(F.col("place") < most_bought)
    names = top.orderBy("place").toPandas()
    width, popular = len(names), names["cards"].to_numpy(dtype=float)
    baskets = bought.join(F.broadcast(top), "product", "left").groupBy("loyalty_id").agg(F.collect_list("place").alias("own")).checkpoint()
    chance = np.outer(popular, popular) / max(baskets.count(), 1)
    lift = (bought_together(baskets, width) + SHRINK) / (chance + SHRINK)
    labels = names["product"].to_numpy()

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = _held(batch["own"], width)
            score = np.where(held > 0, -1, popular * (1 + held @ lift))
            best = np.argsort(-score, axis=1, kind="stable")[:, :count]
            card, rank = np.nonzero(np.take_along_axis(score, best, axis=1) >= 0)
            yield pd.DataFrame({"loyalty_id": batch["loyalty_id"].to_numpy()[card], "rank": rank + 1, "product": labels[best[card, rank]]})

    fields = "loyalty_id string, rank int, product string"
    enough = F.size("own") <= width - count
    if width < most_bought:  # these are all products
        return baskets.mapInPandas(choose, fields)
    rest = _most_bought_others(bought.join(baskets.where(~enough), "loyalty_id", "left_semi"), products, count)
    return baskets.where(enough).mapInPandas(choose, fields).unionByName(rest)


def _most_bought_others(bought: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """The most bought products that each card lacks: they are among as many as it holds and ``count`` more."""
    reach = bought.groupBy("loyalty_id").agg((F.count(F.lit(1)) + count - 1).alias("last"))
    places = reach.select("loyalty_id", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("place"))
    others = places.join(products, "place").join(bought, ["loyalty_id", "product"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("loyalty_id").orderBy("place"))
    return others.withColumn("rank", rank).where(F.col("rank") <= count).select("loyalty_id", "rank", "product")


def product_recommendations(spark: SparkSession, data_dir: str, month: str = "2024-03-01") -> DataFrame:
    """Ten products for each loyalty card that it had not bought before ``month``, learned from earlier receipts alone."""
    receipts, profiles = read_table(spark, data_dir, RECEIPTS), read_table(spark, data_dir, PROFILES)
    return recommend(card_products(receipts, profiles, dt.date.fromisoformat(month)))
