"""Item lookups: which documents are usable, which ids get looked up, backfill rounds."""

import json
import tempfile

from hammerprice import schemas
from hammerprice.operators import catalog

from .builders import auction, auctions_df, catalog_df, catalog_row, ts


def _doc(item_id, **overrides):
    body = {
        "id": item_id,
        "name": f"Item {item_id}",
        "quality": {"type": "COMMON", "name": "Common"},
        "level": 10,
        "required_level": 5,
        "item_class": {"id": 1, "name": "Armor"},
        "item_subclass": {"id": 2, "name": "Cloth"},
        "purchase_price": 12000,
        "sell_price": 2900,
        "max_count": 0,
        "is_equippable": True,
        "is_stackable": False,
    }
    body.update(overrides)
    return json.dumps(body)


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.ITEM_DOCS)


def test_reject_reasons(spark):
    good = _doc(1)
    rows = [
        (1, 1, ts(2), 200, good),
        (2, 2, ts(2), 404, '{"code": 404}'),
        (3, 3, ts(2), 503, None),
        (4, 4, ts(2), 200, None),
        (5, 5, ts(2), 200, good[:-5]),
        (6, 6, ts(2), 200, good + " trailing"),
        (7, 7, ts(2), 200, _doc(7, name=None)),
        (8, 8, ts(2), 200, _doc(8, level=None)),
        (9, 9, ts(2), 200, json.dumps({k: v for k, v in json.loads(_doc(9)).items() if k != "sell_price"})),
        (10, 10, ts(2), 200, "[1, 2]"),
        (11, 11, ts(2), 200, _doc(11, description="Made-up text, with \"quotes\" and 'apostrophes'")),
    ]
    got = {r.doc_id: r.reason for r in catalog.item_doc_rejects(_docs(spark, rows)).collect()}
    assert got == {
        2: "http_status",
        3: "http_status",
        4: "http_status",
        5: "malformed",
        6: "malformed",
        7: "incomplete",
        8: "incomplete",
        9: "incomplete",
        10: "malformed",
    }


def test_earliest_usable_document_wins_and_prices_split(spark):
    rows = [
        (1, 5, ts(2, 1), 503, None),
        (2, 5, ts(2, 3), 200, _doc(5, name="Later")),
        (3, 5, ts(2, 2), 200, _doc(5, name="Earlier")),
        (4, 5, ts(2, 2), 200, _doc(5, name="Same time, larger id")),
    ]
    got = catalog.usable_item_rows(_docs(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.name, r.purchase_price_gold, r.purchase_price_silver, r.sell_price_gold, r.sell_price_silver) == (
        "Earlier", 1, 19, 0, 28
    )


def test_missing_items_cap_and_null_ids(spark):
    listings = [auction(i, item=1000 + i) for i in range(201)] + [auction(999, item=None), auction(998, item=10)]
    got = catalog.missing_items(auctions_df(spark, listings), catalog_df(spark, [catalog_row(10)]), 200).collect()
    assert [r.item_id for r in got] == list(range(1000, 1200))


def test_bodies_that_only_a_lenient_reader_takes_are_malformed(spark):
    # made-up: single quotes, and a raw line break inside the name
    docs = [(1, 5, ts(2), 200, _doc(5).replace('"', "'")), (2, 5, ts(2), 200, _doc(5, name="A@B").replace("@", "\n")), (3, 5, ts(2), 200, _doc(5))]
    got = {r.doc_id: r.reason for r in catalog.item_doc_rejects(_docs(spark, docs)).collect()}
    assert got == {1: "malformed", 2: "malformed"}
