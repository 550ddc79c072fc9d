"""Shop profiles: what to extract from each kind of page, and how extracted fields become offers.

A profile has three parts:

* the fields of its seed, listing and product pages (selectors for :mod:`vitrina.operators.html`),
* how its listing pages name products (plain links, or cards with fields of their own),
* a function from the extracted fields of a product page to the offer columns and a reject reason.

Everything after extraction is a Column expression, so the six shops are evaluated together in one
projection, switching on the ``shop`` column.
"""

from __future__ import annotations

from typing import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.jsonfmt import number_text, quoted_numbers
from vitrina.functions import text as tx
from vitrina.operators.html import Field, el

# Header name each shop writes in its feed.
HEADER_NAMES = {
    "bakkali": "Bakkali",
    "bengala": "BengalaSpain",
    "hispa": "Hispacachimbaa",
    "medusa": "Medusa",
    "tgs": "TheGoodShisha",
    "zulo": "ZuloShishas",
}
SHOPS = tuple(HEADER_NAMES)
LINK_SHOPS = ("bakkali", "hispa", "medusa")
CARD_SHOPS = ("bengala", "tgs", "zulo")

# Feed key order of each shop's offer records, after linkProducto.
FEED_KEY_ORDER = {
    "bakkali": "titulo shortDesc precioOriginal precioRebajado divisa imagen tipo fotos marca modelo agotado cantidad categorias etiquetas colores specs",
    "bengala": "tipo categorias imagen titulo precioOriginal precioRebajado divisa colores specs shortDesc fotos marca modelo agotado cantidad etiquetas",
    "hispa": "titulo shortDesc precioOriginal precioRebajado divisa imagen tipo fotos marca modelo agotado cantidad categorias etiquetas specs colores",
    "medusa": "titulo shortDesc precioOriginal precioRebajado divisa imagen tipo specs colores fotos marca modelo agotado cantidad categorias etiquetas",
    "tgs": "marca modelo imagen titulo divisa precioOriginal precioRebajado colores fotos specs cantidad tipo agotado shortDesc categorias etiquetas",
    "zulo": "tipo fotos shortDesc titulo modelo marca imagen divisa precioOriginal precioRebajado agotado cantidad categorias etiquetas specs",
}

# Zulo specification table: cell label -> spec name, and the labels whose value is a yes/no flag.
ZULO_SPEC_LABELS = {
    "Tamaño aprox.": "tamanyo",
    "Material principal": "material",
    "Material": "material",
    "Tipo de cierre": "cierre",
    "Color predominante": "color",
    "Tipo": "tipo",
    "Procedencia": "procedencia",
    "Incluye cazoleta": "cazoleta",
    "Incluye base": "incluyeBase",
    "Incluye manguera": "incluyeManguera",
}
ZULO_FLAG_LABELS = ("Incluye cazoleta", "Incluye base", "Incluye manguera")
ZULO_YES = "Sí"

# Reject reasons, in the order they are tested within each shop.
REJECT_REASONS = (
    "missing_title",
    "missing_price",
    "missing_currency",
    "missing_brand",
    "missing_description",
    "bad_json",
    "bad_color",
    "bad_quantity",
    "bad_spec_table",
)

NBSP = " "


# ---------------------------------------------------------------------------------------------
# Page fields
# ---------------------------------------------------------------------------------------------

def _meta(name: str, value: str, field_name: str, attr: str = "content") -> Field:
    return Field(field_name, (el("meta", attrs={name: value}),), f"attr:{attr}")


HEADER_FIELDS = {
    "bakkali": (Field("logo", (el("div", id="desktop_logo"), el("a"), el("img")), "attr:src"),),
    "bengala": (
        Field("logo_href", (el("div", id="desktop_logo"), el("a")), "attr:href"),
        Field("logo_img", (el("div", id="desktop_logo"), el("img", cls="img-fluid")), "attr:src"),
    ),
    "hispa": (Field("logo", (el("div", id="logo"), el("a"), el("img")), "attr:src"),),
    "medusa": (Field("logo", (el("img", cls="header-logo"),), "attr:data-src"),),
    "tgs": (Field("logo", (el("link", attrs={"rel": "icon", "sizes": "192x192"}),), "attr:href"),),
    "zulo": (Field("logo", (el("a", id="header_logo"), el("img", cls="logo")), "attr:src"),),
}

_LINKS = {
    "bakkali": (el("article", cls="product-miniature"), el("div", cls="thumbnail-container"), el("a")),
    "hispa": (
        el("div", cls="main-products"),
        el("div", cls="product-layout"),
        el("div", cls="product-thumb"),
        el("div", cls="image"),
        el("a"),
    ),
    "medusa": (el("div", cls="products"), el("div", cls="col-inner"), el("a")),
}

_TGS_CARD = (el("li", cls="product"),)
_TGS_LINK = el("a", cls="woocommerce-LoopProduct-link")
_TGS_AMOUNT = (el("span", cls="woocommerce-Price-amount"), el("bdi"))

LISTING_FIELDS = {
    **{shop: (Field("links", path, "attr:href"),) for shop, path in _LINKS.items()},
    "bengala": (
        Field(
            "card_href",
            (el("div", cls="thumbnail-container"), el("a")),
            "attr:href",
            scope=(el("div", cls="js-product-miniature-wrapper"),),
            each=1,
        ),
    ),
    "tgs": (
        Field("card_href", (_TGS_LINK,), "attr:href", scope=_TGS_CARD, each=1),
        Field("card_image", (_TGS_LINK, el("img")), "attr:src", scope=_TGS_CARD, each=1),
        Field("card_title", (el("h2", cls="woocommerce-loop-product__title"),), "text", scope=_TGS_CARD, each=1),
        Field("card_currency", (el("span", cls="woocommerce-Price-currencySymbol"),), "text", scope=_TGS_CARD, each=1),
        Field("card_price1", _TGS_AMOUNT, "text", scope=_TGS_CARD, each=1),
        Field("card_price2", _TGS_AMOUNT, "text", scope=_TGS_CARD, each=2),
    ),
    "zulo": (
        Field(
            "card_href",
            (el("a", cls="product_img_link"),),
            "attr:href",
            scope=(el("div", cls="product-container"),),
            each=1,
        ),
    ),
}

_BK = (el("div", cls="product-info-row"),)
_BG = (el("div", id="content-wrapper"),)
_HC = (el("div", id="content"),)
_MD = (el("div", cls="product-main"),)
_TG = (el("div", cls="inside-article"),)
_ZS = (el("div", cls="main_content_area"),)

PRODUCT_FIELDS = {
    "bakkali": (
        Field("title", (el(cls="page-title"), el("span")), scope=_BK),
        Field("sale_raw", (el("span", cls="current-price"), el("span")), "attr:content", scope=_BK),
        Field("regular", (el("span", cls="regular-price"),), scope=_BK),
        Field("photos", (el("div", cls="product-images"), el("img", cls="js-thumb")), "attr:src", scope=_BK),
        _meta("name", "description", "description"),
        _meta("property", "og:image", "image"),
        _meta("itemprop", "brand", "brand"),
        Field("availability", (el(id="product-availability"),)),
    ),
    "bengala": (
        Field("image", (el("div", cls="easyzoom-product"), el("a")), "attr:href", scope=_BG),
        Field("color_styles", (el("div", cls="product-variants"), el("li"), el("span", cls="color")), "attr:style"),
        Field("json", (el(id="product-details"),), "attr:data-product"),
        Field(
            "brand",
            (el("div", id="product-details-tab"), el("div", id="product-details"), el("meta")),
            "attr:content",
            scope=_BG,
        ),
        Field("disabled", (el("button", cls="add-to-cart"),), "attr:disabled", scope=_BG),
        Field(
            "tags",
            (el("div", id="content-wrapper"), el("div", cls="product-description"), el("div", cls="rte-content"), el("strong")),
            scope=_BG,
        ),
    ),
    "hispa": (
        Field("title", (el(cls="page-title"),), scope=_HC),
        Field("old", (el(id="product"), el("div", cls="product-price-old")), scope=_HC),
        Field("new", (el(id="product"), el("div", cls="product-price-new")), scope=_HC),
        Field("regular", (el(cls="price-group"), el(cls="product-price")), scope=_HC),
        Field("description", (el("div", cls="block-content"), el("p", first_child=True)), "all_text", scope=_HC),
        Field("tags", (el(cls="tags"), el("a")), scope=_HC),
        _meta("property", "og:image", "og_images"),
        _meta("name", "twitter:image", "image"),
    ),
    "medusa": (
        Field("title", (el("h1", cls="product-title"),), scope=_MD),
        Field("on_sale", (el("p", cls="price-on-sale"),), "node", scope=_MD),
        Field("sale_list", (el("p", cls="price-on-sale"), el("del"), el("span"), el("bdi")), scope=_MD),
        Field("sale_sale", (el("p", cls="price-on-sale"), el("ins"), el("span"), el("bdi")), scope=_MD),
        Field("price", (el("span", cls="woocommerce-Price-amount"), el("bdi")), scope=_MD),
        Field("currency", (el("span", cls="woocommerce-Price-amount"), el("bdi"), el("span")), scope=_MD),
        Field("image", (el(cls="woocommerce-product-gallery__image"), el("a")), "attr:href", scope=_MD),
        Field("in_stock", (el("p", cls="in-stock"),), scope=_MD),
        Field("max", (el("div", cls="quantity"), el("input", cls="qty")), "attr:max", scope=_MD),
        Field("photos", (el(cls="product-thumbnails"), el("div", cls="col"), el("a"), el("img")), "attr:data-src", scope=_MD),
        Field("breadcrumb", (el("nav", cls="woocommerce-breadcrumb"), el("a"))),
        Field("description", (el("div", cls="product-short-description"), el("p", first_child=True)), "all_text"),
        Field(
            "tags",
            (el("div", cls="woocommerce-Tabs-panel"), el("ul"), el("li")),
            scope=(el("div", cls="product-footer"),),
        ),
    ),
    "tgs": (
        Field("out_of_stock", (el("p", cls="out-of-stock"),), "node", scope=_TG),
        Field(
            "categories",
            (el("span", cls="posted_in"), el("a", attrs={"rel": "tag"})),
            scope=_TG + (el("div", cls="product_meta"),),
        ),
        Field(
            "tags",
            (el("span", cls="tagged_as"), el("a", attrs={"rel": "tag"})),
            scope=_TG + (el("div", cls="product_meta"),),
        ),
        Field(
            "description",
            (el("div", cls="woocommerce-Tabs-panel--description"), el("p", first_of_type=True)),
            "all_text",
        ),
    ),
    "zulo": (
        Field("oos_style", (el("div", id="oosHook"),), "attr:style", scope=_ZS),
        Field("photos", (el(id="thumbs_list"), el("ul"), el("li"), el("a")), "attr:href"),
        Field(
            "description",
            alternatives=(
                Field("desc_markup", (el(id="short_description_content"), el("p")), "markup"),
                Field("desc_strong", (el("strong"),), "text"),
            ),
        ),
        Field("current", (el("span", id="our_price_display"),), scope=_ZS),
        Field("old", (el("p", id="old_price", not_cls="hidden"), el("span", id="old_price_display")), scope=_ZS),
        Field("title", (el("h1", cls="heading"),), scope=_ZS),
        Field("brand", (el("a", id="product_manufacturer_logo"), el("meta")), "attr:content", scope=_ZS),
        Field("image", (el("img", id="bigpic"),), "attr:src", scope=_ZS),
        Field("tags", (el("div", id="idTab211"), el("div", cls="pa_content"), el("a")), scope=_ZS),
        Field("spec_cells", (el(id="idTab2"), el("table"), el("td"))),
    ),
}


# Every link of a listing page, for link resolution and redirect checks.
ANCHOR_FIELD = Field("anchors", (el("a"),), "attr:href")


def field_registry() -> dict[str, tuple[Field, ...]]:
    """Fields per ``"<shop>:<role>"``; a seed page is also page 1 of its listing."""
    registry: dict[str, tuple[Field, ...]] = {}
    for shop in SHOPS:
        registry[f"{shop}:seed"] = HEADER_FIELDS[shop] + LISTING_FIELDS[shop] + (ANCHOR_FIELD,)
        registry[f"{shop}:listing"] = LISTING_FIELDS[shop] + (ANCHOR_FIELD,)
        registry[f"{shop}:product"] = PRODUCT_FIELDS[shop]
    return registry


# ---------------------------------------------------------------------------------------------
# Offer rules
# ---------------------------------------------------------------------------------------------

def _arr(name: str) -> Column:
    return F.coalesce(F.col("fields")[name], F.array().cast("array<string>"))


def _first(name: str) -> Column:
    return F.try_element_at(_arr(name), F.lit(1))


def _present(name: str) -> Column:
    return F.size(_arr(name)) > 0


def _joined(name: str) -> Column:
    """All text of a field joined with no separator; null when nothing matched."""
    return F.when(_present(name), F.array_join(_arr(name), ""))


def _words(c: Column) -> Column:
    return F.filter(F.split(F.coalesce(c, F.lit("")), r"(?U)\s+"), lambda t: t != F.lit(""))


def _reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def _empty() -> Column:
    return F.array().cast("array<string>")


def _no_specs() -> Column:
    return F.array().cast("array<struct<key:string,value:string>>")


def _bakkali() -> dict[str, Column]:
    ptype = F.col("product_type")
    title = _first("title")
    sale_raw = _first("sale_raw")
    regular_found = _first("regular")
    regular = F.when(F.coalesce(regular_found, F.lit("")) == "", F.lit("0,00€")).otherwise(regular_found)
    has_sale = F.coalesce(sale_raw, F.lit("")) != ""
    list_text = F.when(has_sale, F.translate(regular, "€" + NBSP, "")).when(sale_raw == "", F.lit(""))
    sale_text = F.when(has_sale, F.translate(sale_raw, "€", ""))
    brand_raw = _first("brand")
    has_brand = F.coalesce(brand_raw, F.lit("")) != ""
    brand_key = F.when(has_brand, tx.normalised_key(F.upper(brand_raw), tx.stop_list())).otherwise(ptype)
    model_stops = F.concat(F.array(F.lit("cachimba")), _words(F.lower(brand_key)))
    return {
        "title": title,
        "list_price_text": list_text,
        "sale_price_text": sale_text,
        "currency": tx.last_char(regular),
        "raw_price": sale_raw,
        "price_amount": F.translate(sale_raw, "€" + NBSP, ""),
        "on_sale": F.size(_arr("regular")) > 0,
        "brand_text": brand_raw,
        "brand_key": brand_key,
        "model_key": tx.normalised_key(title, model_stops),
        "sold_out": F.exists(_arr("availability"), lambda s: s.contains("Fuera de stock")),
        "quantity": F.lit(0),
        "description": _first("description"),
        "image": _first("image"),
        "photos": _arr("photos"),
        "tags": _empty(),
        "categories": F.array(ptype),
        "colors": _empty(),
        "specs": _no_specs(),
        "reject_reason": _reason(
            (title.isNull(), "missing_title"),
            (sale_raw.isNull(), "missing_price"),
            (~has_brand & ptype.isNull(), "missing_brand"),
        ),
    }


def _variant_kind(v: Column) -> Column:
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def bengala_payload() -> tuple[Column, Column]:
    """The product JSON of a bengala page as a variant, parsed once per row, and once more with its numbers as text."""
    own = F.when(F.col("shop") == "bengala", _first("json"))
    return F.try_parse_json(own), F.try_parse_json(quoted_numbers(own))


def _bengala() -> dict[str, Column]:
    data = F.col("payload")

    def val(path: str) -> Column:
        return F.try_variant_get(data, f"$.{path}", "variant")

    def txt(path: str) -> Column:
        return F.try_variant_get(data, f"$.{path}", "string")

    def json_text(path: str) -> Column:
        """A value as its JSON text (a number keeps ``58.0`` and ``12.50``)."""
        return F.when(data.isNotNull(), number_text(_first("json"), path))

    red = val("reduction")
    red_kind = _variant_kind(red)
    red_zero = (
        red_kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
        & (F.try_variant_get(red, "$", "double") == 0)
    ) | ((red_kind == "BOOLEAN") & (F.try_variant_get(red, "$", "boolean") == F.lit(False)))
    on_sale = ~F.coalesce(red_zero, F.lit(False))
    required = ["name", "price", "price_amount", "reduction", "quantity", "description_short", "features", "images"]
    features = F.try_variant_get(data, "$.features", "array<variant>")
    images = F.try_variant_get(data, "$.images", "array<variant>")
    feature_entries = F.transform(
        F.try_variant_get(F.col("payload_text"), "$.features", "array<variant>"),
        lambda x: F.struct(
            F.try_variant_get(x, "$.name", "string").alias("key"),
            F.try_variant_get(x, "$.value", "string").alias("value"),
        ),
    )
    photos = F.transform(images, lambda x: F.try_variant_get(x, "$.bySize.large_default.url", "string"))
    bad_features = F.exists(
        features,
        lambda x: F.try_variant_get(x, "$.name", "variant").isNull()
        | F.try_variant_get(x, "$.value", "variant").isNull(),
    )
    bad_images = F.exists(
        images, lambda x: F.try_variant_get(x, "$.bySize.large_default.url", "variant").isNull()
    )
    price = txt("price")
    bad_json = (
        data.isNull()
        | ~F.coalesce(_variant_kind(data).startswith("OBJECT"), F.lit(False))
        | F.exists(F.array(*[val(k).isNull() for k in required]), lambda b: b)
        | (on_sale & val("price_without_reduction").isNull())
        | (F.coalesce(price, F.lit("")) == "")
        | txt("description_short").isNull()
        | features.isNull()
        | images.isNull()
        | F.coalesce(bad_features, F.lit(False))
        | F.coalesce(bad_images, F.lit(False))
    )
    styles = _arr("color_styles")
    colors = F.filter(
        F.transform(styles, lambda s: tx.unicode_strip(F.split_part(s, F.lit(":"), F.lit(2)))),
        lambda c: c.rlike(r"^#(?:[0-9a-fA-F]{3}){1,2}$"),
    )
    title = txt("name")
    brand_text = _first("brand")
    brand_key = tx.normalised_key(brand_text, tx.stop_list())
    return {
        "title": title,
        "list_price_text": F.when(on_sale, json_text("price_without_reduction")).otherwise(json_text("price_amount")),
        "sale_price_text": F.when(on_sale, json_text("price_amount")),
        "currency": tx.last_char(price),
        "raw_price": price,
        "price_amount": json_text("price_amount"),
        "on_sale": on_sale,
        "brand_text": brand_text,
        "brand_key": brand_key,
        "model_key": tx.normalised_key(F.coalesce(title, F.lit("")), tx.stop_list(F.lower(brand_key))),
        "sold_out": _present("disabled"),
        "quantity": F.try_variant_get(data, "$.quantity", "int"),
        "description": tx.strip_tags(txt("description_short")),
        "image": _first("image"),
        "photos": F.coalesce(photos, _empty()),
        "tags": _arr("tags"),
        "categories": F.array(F.col("product_type")),
        "colors": colors,
        "specs": F.coalesce(feature_entries, _no_specs()),
        "reject_reason": _reason(
            (bad_json, "bad_json"),
            (F.exists(styles, lambda s: ~s.contains(":")), "bad_color"),
        ),
    }


def _hispa() -> dict[str, Column]:
    title = _first("title")
    on_sale = _present("old") & _present("new")
    regular = _first("regular")
    current = F.when(on_sale, _first("new")).otherwise(regular)
    og = _arr("og_images")
    segment = tx.segment_after(F.try_element_at(og, F.lit(1)), "catalog")
    brand_key = tx.normalised_key(F.upper(segment), tx.stop_list())
    model_stops = F.concat(F.array(F.lit("cachimba")), _words(F.lower(brand_key)))
    currency_source = F.when(_present("regular"), regular).otherwise(_first("new"))
    return {
        "title": title,
        "list_price_text": F.when(on_sale, tx.drop_last_char(_first("old"))).otherwise(tx.drop_last_char(regular)),
        "sale_price_text": F.when(on_sale, tx.drop_last_char(_first("new"))),
        "currency": tx.last_char(currency_source),
        "raw_price": current,
        "price_amount": tx.drop_last_char(current),
        "on_sale": on_sale,
        "brand_text": segment,
        "brand_key": brand_key,
        "model_key": tx.normalised_key(title, model_stops),
        "sold_out": F.lit(True),
        "quantity": F.lit(0),
        "description": _joined("description"),
        "image": _first("image"),
        "photos": F.when(F.size(og) > 0, F.array(tx.image_resize_url(F.element_at(og, -1)))).otherwise(_empty()),
        "tags": _arr("tags"),
        "categories": F.array(F.col("product_type")),
        "colors": _empty(),
        "specs": _no_specs(),
        "reject_reason": _reason(
            (title.isNull(), "missing_title"),
            (~on_sale & regular.isNull(), "missing_price"),
            (segment.isNull(), "missing_brand"),
        ),
    }


def _medusa() -> dict[str, Column]:
    ptype = F.col("product_type")
    title_raw = _first("title")
    on_sale = _present("on_sale")
    crumbs = _arr("breadcrumb")
    brand_raw = F.try_element_at(crumbs, F.lit(-1))
    brand_low = F.lower(brand_raw)
    digits = F.regexp_extract(F.coalesce(_first("in_stock"), F.lit("")), r"(?U)(\d+)", 1)
    from_text = F.when(digits != "", digits.try_cast("int"))
    has_max = _present("max")
    from_max = tx.unicode_strip(_first("max")).try_cast("int")
    quantity = F.coalesce(from_text, F.when(has_max, from_max), F.when(~has_max, F.lit(0)))
    price = F.when(on_sale, _first("sale_list")).otherwise(_first("price"))
    return {
        "title": tx.unicode_strip(title_raw),
        "list_price_text": price,
        "sale_price_text": F.when(on_sale, _first("sale_sale")),
        "currency": _first("currency"),
        "raw_price": price,
        "price_amount": price,
        "on_sale": on_sale,
        "brand_text": brand_raw,
        "brand_key": tx.normalised_key(brand_low, tx.stop_list(ptype)),
        "model_key": tx.normalised_key(title_raw, F.concat(tx.stop_list(ptype), _words(brand_low))),
        "sold_out": F.lit(False),
        "quantity": quantity,
        "description": _joined("description"),
        "image": _first("image"),
        "photos": _arr("photos"),
        "tags": _arr("tags"),
        "categories": F.array(ptype),
        "colors": _empty(),
        "specs": _no_specs(),
        "reject_reason": _reason(
            (title_raw.isNull(), "missing_title"),
            (_first("currency").isNull(), "missing_currency"),
            (brand_raw.isNull(), "missing_brand"),
            (~on_sale & ~_present("price"), "missing_price"),
            (quantity.isNull(), "bad_quantity"),
        ),
    }


def _tgs() -> dict[str, Column]:
    href = F.col("href")
    stops = tx.stop_list(F.col("seed_url"))
    brand_text = tx.url_segment(href, 3)
    return {
        "title": F.col("card_title"),
        "list_price_text": F.col("card_price1"),
        "sale_price_text": F.col("card_price2"),
        "currency": F.col("card_currency"),
        "raw_price": F.col("card_price1"),
        "price_amount": F.col("card_price1"),
        "on_sale": F.col("card_price2").isNotNull(),
        "brand_text": brand_text,
        "brand_key": tx.normalised_key(F.upper(brand_text), stops),
        "model_key": tx.normalised_key(F.upper(tx.url_segment(href, 2)), stops),
        "sold_out": _present("out_of_stock"),
        "quantity": F.lit(None).cast("int"),
        "description": _joined("description"),
        "image": F.col("card_image"),
        "photos": _empty(),
        "tags": _arr("tags"),
        "categories": _arr("categories"),
        "colors": _empty(),
        "specs": _no_specs(),
        "reject_reason": F.lit(None).cast("string"),
    }


def zulo_spec_entries(cells: Column) -> tuple[Column, Column]:
    """Spec entries from the table cells (last value of a name wins) and the bad-table flag."""
    labels = F.create_map(*[F.lit(x) for pair in ZULO_SPEC_LABELS.items() for x in pair])
    flags = F.array(*[F.lit(x) for x in ZULO_FLAG_LABELS])
    n = F.size(cells)
    raw = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(
            F.try_element_at(labels, F.try_element_at(cells, i)).alias("key"),
            F.when(
                F.array_contains(flags, F.try_element_at(cells, i)),
                F.when(F.try_element_at(cells, i + 1) == F.lit(ZULO_YES), F.lit("true")).otherwise(F.lit("false")),
            )
            .otherwise(F.try_element_at(cells, i + 1))
            .alias("value"),
            (i == n).alias("last"),
        ),
    )
    found = F.filter(raw, lambda e: e["key"].isNotNull())
    bad = F.exists(found, lambda e: e["last"])
    names = F.array_distinct(F.transform(found, lambda e: e["key"]))
    entries = F.transform(
        names,
        lambda k: F.struct(
            k.alias("key"),
            F.element_at(F.filter(found, lambda e: e["key"] == k), -1)["value"].alias("value"),
        ),
    )
    return F.when(n > 0, entries).otherwise(_no_specs()), F.coalesce(bad, F.lit(False))


def _zulo() -> dict[str, Column]:
    ptype = F.col("product_type")
    current = _first("current")
    on_sale = _present("old")
    old = _first("old")
    desc = _first("description")
    stops = tx.stop_list(ptype)
    title = _first("title")
    specs, bad_specs = zulo_spec_entries(_arr("spec_cells"))
    too_few = (
        current.isNull()
        | (F.size(F.split(current, " ")) < 2)
        | (on_sale & (F.size(F.split(old, " ")) < 2))
    )
    return {
        "title": title,
        "list_price_text": F.when(on_sale, tx.space_token(old, 2)).otherwise(tx.space_token(current, 2)),
        "sale_price_text": F.when(on_sale, tx.space_token(current, 2)),
        "currency": tx.space_token(current, 1),
        "raw_price": current,
        "price_amount": tx.space_token(current, 2),
        "on_sale": on_sale,
        "brand_text": _first("brand"),
        "brand_key": tx.normalised_key(_first("brand"), stops),
        "model_key": tx.normalised_key(title, stops),
        "sold_out": F.coalesce(_first("oos_style"), F.lit("")) == "",
        "quantity": F.lit(None).cast("int"),
        "description": tx.strip_tags(desc),
        "image": _first("image"),
        "photos": _arr("photos"),
        "tags": _arr("tags"),
        "categories": F.array(ptype),
        "colors": F.lit(None).cast("array<string>"),
        "specs": specs,
        "reject_reason": _reason(
            (desc.isNull(), "missing_description"),
            (too_few, "missing_price"),
            (bad_specs, "bad_spec_table"),
        ),
    }


OFFER_RULES: dict[str, Callable[[], dict[str, Column]]] = {
    "bakkali": _bakkali,
    "bengala": _bengala,
    "hispa": _hispa,
    "medusa": _medusa,
    "tgs": _tgs,
    "zulo": _zulo,
}

OFFER_FIELD_TYPES = {
    "title": "string",
    "list_price_text": "string",
    "sale_price_text": "string",
    "currency": "string",
    "raw_price": "string",
    "price_amount": "string",
    "on_sale": "boolean",
    "brand_text": "string",
    "brand_key": "string",
    "model_key": "string",
    "sold_out": "boolean",
    "quantity": "int",
    "description": "string",
    "image": "string",
    "photos": "array<string>",
    "tags": "array<string>",
    "categories": "array<string>",
    "colors": "array<string>",
    "specs": "array<struct<key:string,value:string>>",
    "reject_reason": "string",
}


_OFFER_COLUMNS_CACHE: dict[int, tuple[SparkContext, list[Column]]] = {}


def offer_columns() -> list[Column]:
    """One Column per offer field, each a switch over the six shops' rules.

    The expressions are unresolved and the same for every query, so they are built once per
    SparkContext (building them takes thousands of calls into the JVM).
    """
    sc = SparkContext._active_spark_context
    cached = _OFFER_COLUMNS_CACHE.get(id(sc))
    if cached is not None and cached[0] is sc:
        return cached[1]
    columns = _build_offer_columns()
    _OFFER_COLUMNS_CACHE.clear()
    _OFFER_COLUMNS_CACHE[id(sc)] = (sc, columns)
    return columns


def _build_offer_columns() -> list[Column]:
    per_shop = {shop: rule() for shop, rule in OFFER_RULES.items()}
    shop = F.col("shop")
    out = []
    for name, dtype in OFFER_FIELD_TYPES.items():
        expr = None
        for s, cols in per_shop.items():
            value = cols[name].cast(dtype)
            expr = F.when(shop == s, value) if expr is None else expr.when(shop == s, value)
        out.append(expr.alias(name))
    return out
