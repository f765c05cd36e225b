"""Product recommendations; small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import recommendations as rec
from martlet.plans.tables import read_table

MARCH = dt.date(2024, 3, 1)


def by_card(found):
    out = {}
    for card, rank, product in sorted(tuple(r) for r in found.collect()):
        out.setdefault(card, []).append(product)
        assert rank == len(out[card])
    return out


def test_products_bought_with_those_of_the_card_come_first(spark):
    # 200 cards buy tea and milk, 210 buy nails and glue; everything else is rare
    rows = [(f"t{k}", p) for k in range(200) for p in ("tea", "milk")] + [(f"n{k}", p) for k in range(210) for p in ("nails", "glue")]
    rows += [("x", "tea"), ("y", "glue"), ("z", "salt")]
    got = by_card(rec.recommend(spark.createDataFrame(rows, "loyalty_id string, product string"), count=2))
    assert got["x"] == ["milk", "glue"] and got["y"] == ["nails", "tea"] and got["z"] == ["glue", "nails"]
    assert got["t7"] == ["glue", "nails"] and len(got) == 413


@pytest.mark.parametrize("most_bought", [4, 6, 500])
def test_a_card_with_nearly_everything_gets_what_is_left(spark, most_bought):
    names = "abcdefgh"
    rows = [(f"c{k}", p) for k in range(8) for p in names[: k + 1]]
    got = by_card(rec.recommend(spark.createDataFrame(rows, "loyalty_id string, product string"), 3, most_bought))
    assert {c: "".join(p) for c, p in got.items() if c > "c3"} == {"c4": "fgh", "c5": "gh", "c6": "h"}
    assert all(len(got[f"c{k}"]) == 3 for k in range(5))


def test_reads_registered_cards_and_earlier_receipts_only(spark):
    day = dt.date(2024, 2, 1)
    receipts = [("A", "p1, p2,,p1 ", day), ("A", "p2", day), ("A", "late", MARCH), ("B", "p3", day), (None, "p4", day), ("C", None, day), ("C", " ,", day), ("a", "p5", day)]
    profiles = spark.createDataFrame([("A",), ("A",), ("C",), (None,)], "regis_lty_id string")
    bought = rec.card_products(spark.createDataFrame(receipts, "loyalty_id string, products string, ins_dt date"), profiles, MARCH)
    assert sorted(tuple(r) for r in bought.collect()) == [("A", "p1"), ("A", "p2")]
    assert rec.recommend(bought.limit(0)).count() == 0


def test_hits_what_cards_buy_next(spark, medium_dir, odd_dir):
    receipts, profiles = read_table(spark, medium_dir, "receipts"), read_table(spark, medium_dir, "profiles")
    before, later = (rec.card_products(receipts, profiles, day).cache() for day in (MARCH, dt.date(2024, 4, 1)))
    new = later.exceptAll(before)
    got = rec.product_recommendations(spark, medium_dir).cache()
    cards = before.select("loyalty_id").distinct().count()
    assert got.count() == 10 * cards == 10 * got.select("loyalty_id").distinct().count() and cards >= 1000
    assert got.select("loyalty_id", "product").distinct().count() == got.count()
    assert got.join(before, ["loyalty_id", "product"]).isEmpty()
    products = before.groupBy("product").agg(F.count(F.lit(1)).alias("cards")).selectExpr("product", "row_number() OVER (ORDER BY cards DESC, product) - 1L AS place")
    usual = rec._most_bought_others(before, products, 10)
    hits, usual_hits = (x.join(new, ["loyalty_id", "product"]).count() for x in (got, usual))
    assert hits >= 0.95 * usual_hits > 0
    assert rec.product_recommendations(spark, odd_dir).where("product IS NULL OR loyalty_id IS NULL").isEmpty()
