"""The star schema: its facts against plain Python, and what happens when a key breaks."""

import datetime as dt

import pytest

from landfall import contracts as C
from landfall.operators.clean import clean_table
from landfall.operators.star import broken_keys, check_star, read_star, write_star
from landfall.sources.tables import read_table

NAMES = ("order_lines", "shop_orders", "buyers", "products", "merchants", "category_names")
NOW = dt.datetime(2024, 5, 1)


def cleaned(spark, folder):
    return {n: clean_table(read_table(spark, folder, n), C.MARKETPLACE.table(n), NOW.date(), NOW) for n in NAMES}


def test_facts_match_plain_python(spark, odd, scratch):
    tables = cleaned(spark, odd)
    found = write_star(tables, f"{scratch}/star").collect()
    rows = {n: [r.asDict() for r in t.collect()] for n, t in tables.items()}
    persons, dates, people = {}, {}, {}
    for r in rows["buyers"]:
        persons.setdefault(r["customer_id"], []).append(r["customer_unique_id"])
    for r in rows["shop_orders"]:
        if r["order_purchase_timestamp"]:
            dates.setdefault(r["order_id"], []).append(r["order_purchase_timestamp"].date())
        if r["customer_id"]:
            people.setdefault(r["order_id"], []).extend(p for p in persons.get(r["customer_id"], []) if p)
    products, sellers = ({r[k] for r in rows[t]} - {None} for t, k in (("products", "product_id"), ("merchants", "seller_id")))
    lines = {tuple(v for k, v in r.items() if k not in C.LINEAGE_COLUMNS) for r in rows["order_lines"]}
    expected = [(order, item, min(dates[order]) if order and order in dates else None, min(people.get(order) or ["unknown"]) if order else "unknown",
                 product if product in products else "unknown", seller if seller in sellers else "unknown", price, freight)
                for order, item, product, seller, _, price, freight in lines]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_every_key_is_once_in_its_dimension(spark, sf0001, scratch):
    path = f"{scratch}/star"
    facts = write_star(cleaned(spark, sf0001), path)
    _, dimensions = read_star(spark, path)
    assert broken_keys(facts, dimensions).count() == 0
    joined = facts.join(dimensions["persons"], "person_id").join(dimensions["products"], "product_id").join(dimensions["sellers"], "seller_id")
    assert joined.count() == facts.count()
    assert dimensions["products"].where("product_category_name_english IS NOT NULL").count() > 0


def test_a_broken_key_is_named(spark, sf0001, scratch):
    path = f"{scratch}/star"
    facts = write_star(cleaned(spark, sf0001), path)
    _, dimensions = read_star(spark, path)
    seller = facts.first()["seller_id"]
    others = dimensions["sellers"].where(f"seller_id <> '{seller}'").toPandas()
    spark.createDataFrame(others, dimensions["sellers"].schema).write.mode("overwrite").parquet(f"{path}/sellers")
    with pytest.raises(ValueError, match=f"sellers {seller} \\(0 times\\)"):
        check_star(spark, path)
    twice = {**dimensions, "persons": dimensions["persons"].union(dimensions["persons"]), "sellers": dimensions["sellers"]}
    assert {r["times"] for r in broken_keys(facts, {**twice, "sellers": spark.createDataFrame(others, "seller_id string, a string, b string, c string")}).collect()} == {0, 2}
