"""Shop rules on hand-made extracted fields: price pairs, stock, keys, colours and spec tables.

Each case gives the raw fields a product page would yield and checks the offer columns the rules
derive from them. The texts are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from vitrina.functions import text as tx
from vitrina.operators import offers as of

DETAIL_DDL = (
    "run_id string, shop string, href string, capture_id bigint, seed_pos int, page_no int, card_pos int, "
    "product_type string, seed_url string, canonical_url string, resolved string, "
    "fields map<string,array<string>>"
)


def evaluate(spark, shop: str, fields: dict, product_type: str = "accesorio"):
    row = ("r", shop, "https://s.example/p/x/y/", 1, 1, 1, 1, product_type, "https://s.example/c/",
           "https://s.example/p/x/y/", "https://s.example/p/x/y/", fields)
    return of.evaluate_offers(spark.createDataFrame([row], DETAIL_DDL)).first()


@pytest.mark.parametrize(
    "title,stops,key",
    [
        ("Boquilla MR Shisha Carbon Mini Gold", ["accesorio", "accesorios"], "BOQUILLAMRCARBONMINIGOLD"),
        ("PUNZÓN WERKBUND LAUCHER TRANSFORMER", ["werkbund"], "PUNZONLAUCHERTRANSFORMER"),
        ("vz-hookah-pandora", [], "VZHOOKAHPANDORA"),
        ("Boquilla Pokémon Jigglypuff- 3D Acción", ["accesorio"], "BOQUILLAPOKEMONJIGGLYPUFF3DACCION"),
        ("cachimba-nube", [], "CACHIMBANUBE"),
        ("Cachimba Año 2.0", [], "ANO20"),
    ],
)
def test_model_keys(spark, title, stops, key):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(tx.normalised_key(F.col("t"), tx.stop_list(*stops))).first()[0] == key


def test_bakkali_price_without_regular_price(spark):
    o = evaluate(spark, "bakkali", {"title": ["Pinza"], "sale_raw": ["19.95"], "brand": ["Acme"]})
    assert (o.list_price_text, o.sale_price_text, o.currency, o.reject_reason) == ("0,00", "19.95", "€", None)


def test_bakkali_brand_falls_back_to_type(spark):
    o = evaluate(spark, "bakkali", {"title": ["Pinza Oro"], "sale_raw": ["9.00"]}, product_type="cazoleta")
    assert o.brand_key == "cazoleta"
    assert o.model_key == "PINZAORO"


def test_bakkali_rejects(spark):
    assert evaluate(spark, "bakkali", {"sale_raw": ["1"]}).reject_reason == "missing_title"
    assert evaluate(spark, "bakkali", {"title": ["t"]}).reject_reason == "missing_price"
    assert evaluate(spark, "bakkali", {"title": ["t"], "sale_raw": ["1"]}, product_type=None).reject_reason == "missing_brand"


def _bengala_json(**over):
    data = {"name": "Cachimba Mr Humo X1", "price": "20,00 €", "price_amount": 20, "price_without_reduction": 25,
            "reduction": 5, "quantity": 4, "description_short": "<p>Corta</p>", "features": [], "images": []}
    data.update(over)
    return json.dumps(data)


def test_bengala_prices_keys_and_colours(spark):
    o = evaluate(spark, "bengala", {
        "json": [_bengala_json()], "brand": ["Mr Humo"],
        "color_styles": ["color: #fA0", "color:#112233;", "color: red"],
    })
    assert (o.list_price_text, o.sale_price_text, o.currency) == ("25", "20", "€")
    assert o.model_key == "MRHUMOX1"
    assert o.brand_key == "MRHUMO"
    assert list(o.colors) == ["#fA0"]
    assert o.description == "Corta"
    assert o.quantity == 4
    plain = evaluate(spark, "bengala", {"json": [_bengala_json(reduction=0)], "brand": ["Mr Humo"]})
    assert (plain.list_price_text, plain.sale_price_text) == ("20", None)


def test_bengala_features_are_as_in_the_json(spark):
    features = '[{"name": "Alto", "value": 12.50}, {"name": "Alto", "value": "3.0"}, {"name": 7.10, "value": 1e3}]'
    page = _bengala_json(features=None).replace('"features": null', f'"features": {features}')
    specs = evaluate(spark, "bengala", {"json": [page], "brand": ["Mr Humo"]}).specs
    assert [tuple(entry) for entry in specs] == [("Alto", "12.50"), ("Alto", "3.0"), ("7.10", "1e3")]


def test_bengala_rejects(spark):
    assert evaluate(spark, "bengala", {"json": ["{not json"]}).reject_reason == "bad_json"
    assert evaluate(spark, "bengala", {"json": [_bengala_json()], "color_styles": ["red"]}).reject_reason == "bad_color"


def test_hispa_old_and_new_prices(spark):
    fields = {"title": ["Cazoleta"], "old": ["30,00€"], "new": ["25,00€"],
              "og_images": ["https://s.example/image/catalog/acme/a-600x315w.jpg"]}
    o = evaluate(spark, "hispa", fields)
    assert (o.list_price_text, o.sale_price_text, o.currency) == ("30,00", "25,00", "€")
    assert o.brand_key == "ACME"
    assert list(o.photos) == ["https://s.example/image/catalog/acme/a-1050x1200.jpg"]
    assert o.sold_out is True


def test_medusa_quantity_and_model_key(spark):
    base = {"title": [" Cachimba Mr Humo X1 "], "price": ["10,00"], "currency": ["€"],
            "breadcrumb": ["Inicio", "Mr Humo"]}
    assert evaluate(spark, "medusa", {**base, "in_stock": ["Quedan 3 de 10"]}).quantity == 3
    assert evaluate(spark, "medusa", {**base, "in_stock": ["Disponible"], "max": ["8"]}).quantity == 8
    o = evaluate(spark, "medusa", base)
    assert (o.quantity, o.title, o.model_key) == (0, "Cachimba Mr Humo X1", "X1")
    assert evaluate(spark, "medusa", {**base, "max": ["muchos"]}).reject_reason == "bad_quantity"


def test_zulo_prices_stock_and_specs(spark):
    base = {"title": ["Cazoleta"], "current": ["6,99 €"], "description": ["<p>Desc</p>"], "brand": ["Acme"],
            "spec_cells": ["Material principal", "Acero", "Incluye base", "Si", "Material", "PVC"]}
    o = evaluate(spark, "zulo", {**base, "oos_style": ["display: none;"]})
    assert (o.list_price_text, o.sale_price_text, o.currency, o.sold_out) == ("6,99", None, "€", False)
    assert {e.key: e.value for e in o.specs} == {"material": "PVC", "incluyeBase": "false"}
    assert evaluate(spark, "zulo", {**base, "oos_style": [""]}).sold_out is True
    assert evaluate(spark, "zulo", base).sold_out is True
    sale = evaluate(spark, "zulo", {**base, "old": ["9,99 €"]})
    assert (sale.list_price_text, sale.sale_price_text) == ("9,99", "6,99")
    big = evaluate(spark, "zulo", {**base, "current": ["1 234,50 €"]})
    assert big.list_price_text == "234,50"
    assert evaluate(spark, "zulo", {**base, "spec_cells": ["Acero", "Tipo"]}).reject_reason == "bad_spec_table"
    assert evaluate(spark, "zulo", {**base, "description": []}).reject_reason == "missing_description"
