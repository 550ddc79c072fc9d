"""The page field extractor on small hand-written pages."""

from __future__ import annotations

from vitrina.operators.html import Field, el, extract

PAGE = """<html><head>
<meta property="og:image" content="https://s.example/img/catalog/acme/a.jpg">
<meta property="og:image" content="https://s.example/img/catalog/acme/b-600x315w.jpg">
<link rel="icon" sizes="32x32" href="/small.png"><link rel="icon" sizes="192x192" href="/big.png">
</head><body>
<div id="content">
  <h1 class="page-title">  Cachimba Año &amp; Co  </h1>
  <div class="block-content"><p>First <b>bold</b> part</p><p>Second</p></div>
  <ul class="tags"><li><a href="/t/1">uno</a><li><a href="/t/2">dos</a></ul>
  <p id="old_price" class="hidden"><span id="old_price_display">9,00 €</span></p>
  <p id="old_price"><span id="old_price_display">12,00 €</span></p>
  <img src="/x.png"><br>
  <button class="add-to-cart btn" disabled>Buy</button>
  <button class="add-to-cart other">Buy</button>
  <div class="card"><a class="l" href="/p/1">one</a><span class="price">1</span></div>
  <div class="card"><a class="l" href="/p/2">two</a></div>
  <div class="card"><span class="price">3</span></div>
  <section><p>para one<p>para two</section>
  <strong>early</strong>
  <div id="short_description_content"><p>desc <i>x</i></p></div>
</div>
</body></html>"""


def run(*fields: Field) -> dict[str, list]:
    return dict(extract(PAGE, fields))


def test_text_and_all_text():
    got = run(
        Field("title", (el(cls="page-title"),)),
        Field("first_p_text", (el("div", cls="block-content"), el("p", first_child=True)), "text"),
        Field("first_p_all", (el("div", cls="block-content"), el("p", first_child=True)), "all_text"),
    )
    assert got["title"] == ["  Cachimba Año & Co  "]
    assert got["first_p_text"] == ["First ", " part"]
    assert got["first_p_all"] == ["First ", "bold", " part"]


def test_attributes_and_attribute_filters():
    got = run(
        Field("og", (el("meta", attrs={"property": "og:image"}),), "attr:content"),
        Field("icon", (el("link", attrs={"rel": "icon", "sizes": "192x192"}),), "attr:href"),
        Field("disabled", (el("button", cls="add-to-cart"),), "attr:disabled"),
    )
    assert got["og"] == ["https://s.example/img/catalog/acme/a.jpg", "https://s.example/img/catalog/acme/b-600x315w.jpg"]
    assert got["icon"] == ["/big.png"]
    # A valueless attribute is present with an empty value; a missing one gives no value.
    assert got["disabled"][0] in ("", "disabled")
    assert len(got["disabled"]) in (1, 2)


def test_negated_class_and_unclosed_elements():
    got = run(
        Field("old", (el("p", id="old_price", not_cls="hidden"), el("span", id="old_price_display"))),
        Field("tags", (el(cls="tags"), el("a"))),
        Field("paras", (el("section"), el("p"))),
    )
    assert got["old"] == ["12,00 €"]
    assert got["tags"] == ["uno", "dos"]
    assert got["paras"] == ["para one", "para two"]


def test_scoped_fields_line_up_per_container():
    scope = (el("div", cls="card"),)
    got = run(
        Field("href", (el("a", cls="l"),), "attr:href", scope=scope, each=1),
        Field("price", (el("span", cls="price"),), scope=scope, each=1),
    )
    assert got["href"] == ["/p/1", "/p/2", None]
    assert got["price"] == ["1", None, "3"]


def test_alternatives_in_document_order_and_markup():
    got = run(
        Field(
            "description",
            alternatives=(
                Field("markup", (el(id="short_description_content"), el("p")), "markup"),
                Field("strong", (el("strong"),), "text"),
            ),
        ),
    )
    assert got["description"][0] == "early"
    assert "desc" in got["description"][1] and "<i>" in got["description"][1]


def test_presence_and_missing_page():
    got = run(Field("img", (el("img"),), "node"), Field("none", (el("table"),), "node"))
    assert len(got["img"]) == 1
    assert got["none"] == []
    assert extract(None, (Field("x", (el("p"),)),)) == []
