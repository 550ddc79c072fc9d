"""Field extraction from captured HTML pages.

Spark has no HTML parser (``xpath`` needs well-formed XML), so one Arrow-batched UDF parses each
page once with the standard library's ``html.parser`` and evaluates all named fields a shop
profile asks for. It returns ``map<string, array<string>>``: the raw matches of every field, in
document order. Every rule applied after that (prices, keys, stock, rejects) is a native Column
expression, so the UDF is the only Python step in the extraction plan.

Selectors are structured steps joined by the descendant combinator, which is all the shop
profiles need::

    (el("div", cls="product-info-row"), el(cls="page-title"), el("span"))

A step matches a tag, an id, classes, attribute values, absence of classes, and the first-child
and first-of-type positions. A field takes from each matched element its own text nodes
(``text``), all text beneath it (``all_text``), an attribute (``attr:<name>``), its markup
(``markup``) or just its presence (``node``).
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
_ARROW_FIELDS = pa.map_(pa.string(), pa.list_(pa.string()))

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split()
)
# Start tags that close an open element of the same family, up to a boundary element.
_IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
_P_BOUNDARY = frozenset({"button", "table", "td", "th", "caption", "object", "marquee", "template"})


@dataclass(frozen=True)
class Step:
    """One compound selector step."""

    tag: str | None = None
    id: str | None = None
    classes: tuple[str, ...] = ()
    attrs: tuple[tuple[str, str | None], ...] = ()
    not_classes: tuple[str, ...] = ()
    first_child: bool = False
    first_of_type: bool = False


def _as_tuple(v: str | tuple[str, ...]) -> tuple[str, ...]:
    return (v,) if isinstance(v, str) else tuple(v)


def el(
    tag: str | None = None,
    id: str | None = None,
    cls: str | tuple[str, ...] = (),
    attrs: dict[str, str | None] | None = None,
    not_cls: str | tuple[str, ...] = (),
    first_child: bool = False,
    first_of_type: bool = False,
) -> Step:
    """Build a :class:`Step`; ``attrs`` values of ``None`` only require the attribute to exist."""
    return Step(
        tag=tag,
        id=id,
        classes=_as_tuple(cls),
        attrs=tuple(sorted((attrs or {}).items())),
        not_classes=_as_tuple(not_cls),
        first_child=first_child,
        first_of_type=first_of_type,
    )


@dataclass(frozen=True)
class Field:
    """A named field: what to select and what to take from each match.

    ``scope`` selects container elements first; ``path`` is then matched inside each of them,
    where its first step may match the container itself. Without ``each`` the results of all
    containers are concatenated. With ``each = n`` the field gives exactly one value per
    container, its n-th result or null, so fields of one container line up by position.
    ``alternatives`` merges the results of several fields in document order.
    """

    name: str
    path: tuple[Step, ...] = ()
    take: str = "text"
    scope: tuple[Step, ...] | None = None
    each: int | None = None
    alternatives: tuple["Field", ...] = field(default=())


class Document:
    """A parsed page: elements in document order with their text nodes."""

    def __init__(self) -> None:
        self.tag: list[str] = ["#document"]
        self.attrs: list[dict[str, str]] = [{}]
        self.parent: list[int] = [-1]
        self.end: list[int] = [0]
        self.seq: list[int] = [0]
        self.t_start: list[int] = [0]
        self.t_end: list[int] = [0]
        self.first_child: list[bool] = [False]
        self.first_of_type: list[bool] = [False]
        self.content: list[list[tuple[bool, int]]] = [[]]
        self.texts: list[str] = []
        self.text_owner: list[int] = []
        self.text_seq: list[int] = []
        self.by_tag: dict[str, list[int]] = {}
        self.by_id: dict[str, list[int]] = {}
        self.by_class: dict[str, list[int]] = {}
        self.classes: list[frozenset[str]] = [frozenset()]

    # -- selection ---------------------------------------------------------------------------

    def _matches(self, i: int, step: Step) -> bool:
        if step.tag is not None and self.tag[i] != step.tag:
            return False
        attrs = self.attrs[i]
        if step.id is not None and attrs.get("id") != step.id:
            return False
        if step.classes or step.not_classes:
            have = self.classes[i]
            if any(c not in have for c in step.classes):
                return False
            if any(c in have for c in step.not_classes):
                return False
        for name, value in step.attrs:
            if name not in attrs or (value is not None and attrs[name] != value):
                return False
        if step.first_child and not self.first_child[i]:
            return False
        if step.first_of_type and not self.first_of_type[i]:
            return False
        return True

    def _candidates(self, step: Step) -> list[int]:
        if step.id is not None:
            pool = self.by_id.get(step.id, [])
        elif step.classes:
            pool = self.by_class.get(step.classes[0], [])
        elif step.tag is not None:
            pool = self.by_tag.get(step.tag, [])
        else:
            pool = range(1, len(self.tag))
        return [i for i in pool if self._matches(i, step)]

    def select(self, contexts: list[int], path: tuple[Step, ...], include_self: bool) -> list[int]:
        """Elements matching ``path`` beneath the contexts, unique and in document order."""
        current = contexts
        for k, step in enumerate(path):
            if not current:
                return []
            starts, ends = [], []
            for c in current:
                lo = c if (include_self and k == 0) else c + 1
                hi = self.end[c]
                if ends and lo <= ends[-1]:
                    ends[-1] = max(ends[-1], hi)
                else:
                    starts.append(lo)
                    ends.append(hi)
            out = []
            for e in self._candidates(step):
                j = bisect_right(starts, e) - 1
                if j >= 0 and e < ends[j]:
                    out.append(e)
            current = out
        return current

    # -- values ------------------------------------------------------------------------------

    def markup(self, i: int) -> str:
        tag = self.tag[i]
        attrs = "".join(
            f' {k}="{escape(v, quote=True)}"' if v != "" else f" {k}" for k, v in self.attrs[i].items()
        )
        if tag in VOID_ELEMENTS:
            return f"<{tag}{attrs}>"
        raw = tag in ("script", "style")
        inner = []
        for is_text, j in self.content[i]:
            if is_text:
                inner.append(self.texts[j] if raw else escape(self.texts[j], quote=False))
            else:
                inner.append(self.markup(j))
        return f"<{tag}{attrs}>{''.join(inner)}</{tag}>"

    def take(self, elements: list[int], how: str) -> list[tuple[int, str | None]]:
        """Values of ``elements`` as ``(document position, value)`` pairs."""
        if how == "text":
            idx = sorted({t for e in elements for t in range(self.t_start[e], self.t_end[e]) if self.text_owner[t] == e})
            return [(self.text_seq[t], self.texts[t]) for t in idx]
        if how == "all_text":
            idx = sorted({t for e in elements for t in range(self.t_start[e], self.t_end[e])})
            return [(self.text_seq[t], self.texts[t]) for t in idx]
        if how == "markup":
            return [(self.seq[e], self.markup(e)) for e in elements]
        if how == "node":
            return [(self.seq[e], self.tag[e]) for e in elements]
        if how.startswith("attr:"):
            name = how[5:]
            return [(self.seq[e], self.attrs[e][name]) for e in elements if name in self.attrs[e]]
        raise ValueError(f"unknown take {how!r}")

    def evaluate(self, f: Field) -> list[str | None]:
        if f.alternatives:
            merged = []
            for alt in f.alternatives:
                merged.extend(self._pairs(alt))
            merged.sort(key=lambda p: p[0])
            return [v for _, v in merged]
        if f.each is not None:
            out = []
            for s in self.select([0], f.scope or (), False):
                vals = self.take(self.select([s], f.path, True), f.take) if f.path else self.take([s], f.take)
                out.append(vals[f.each - 1][1] if len(vals) >= f.each else None)
            return out
        return [v for _, v in self._pairs(f)]

    def _pairs(self, f: Field) -> list[tuple[int, str | None]]:
        if f.scope is None:
            return self.take(self.select([0], f.path, False), f.take)
        out = []
        for s in self.select([0], f.scope, False):
            out.extend(self.take(self.select([s], f.path, True) if f.path else [s], f.take))
        return out


class _TreeBuilder(HTMLParser):
    """Builds a :class:`Document`, recovering from unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.doc = Document()
        self.stack = [0]
        self.counter = 1
        self.seen_tags: dict[int, set[str]] = {0: set()}
        self.text_open = False

    def _pop_to(self, depth: int) -> None:
        d = self.doc
        while len(self.stack) > depth:
            e = self.stack.pop()
            d.end[e] = len(d.tag)
            d.t_end[e] = len(d.texts)
            self.seen_tags.pop(e, None)

    def _close_nearest(self, names: set[str], boundary: set[str] | frozenset[str]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.doc.tag[self.stack[depth]]
            if tag in names:
                self._pop_to(depth)
                return
            if tag in boundary:
                return

    def handle_starttag(self, tag, attrs):
        self.text_open = False
        if tag in CLOSES_P:
            self._close_nearest({"p"}, _P_BOUNDARY)
        implied = _IMPLIED_END.get(tag)
        if implied:
            self._close_nearest(*implied)
        d = self.doc
        parent = self.stack[-1]
        i = len(d.tag)
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        d.tag.append(tag)
        d.attrs.append(amap)
        d.parent.append(parent)
        d.end.append(i + 1)
        d.seq.append(self.counter)
        self.counter += 1
        d.t_start.append(len(d.texts))
        d.t_end.append(len(d.texts))
        seen = self.seen_tags.setdefault(parent, set())
        d.first_child.append(not seen)
        d.first_of_type.append(tag not in seen)
        seen.add(tag)
        d.content.append([])
        d.content[parent].append((False, i))
        cls = frozenset(amap.get("class", "").split())
        d.classes.append(cls)
        d.by_tag.setdefault(tag, []).append(i)
        if "id" in amap:
            d.by_id.setdefault(amap["id"], []).append(i)
        for c in cls:
            d.by_class.setdefault(c, []).append(i)
        if tag not in VOID_ELEMENTS:
            self.stack.append(i)
            self.seen_tags[i] = set()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1] == len(self.doc.tag) - 1:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self.text_open = False
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.doc.tag[self.stack[depth]] == tag:
                self._pop_to(depth)
                return

    def handle_data(self, data):
        d = self.doc
        if self.text_open:
            d.texts[-1] += data
            return
        owner = self.stack[-1]
        d.content[owner].append((True, len(d.texts)))
        d.texts.append(data)
        d.text_owner.append(owner)
        d.text_seq.append(self.counter)
        self.counter += 1
        self.text_open = True

    def handle_comment(self, data):
        self.text_open = False

    def close(self) -> None:
        super().close()
        self._pop_to(1)
        self.doc.end[0] = len(self.doc.tag)
        self.doc.t_end[0] = len(self.doc.texts)


def parse_html(html: str) -> Document:
    """Parse a page into a :class:`Document`."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.doc


def extract(html: str | None, fields: tuple[Field, ...]) -> list[tuple[str, list[str | None]]]:
    """All ``fields`` of one page as ``(name, values)`` pairs; an absent page gives no fields."""
    if html is None or not fields:
        return []
    doc = parse_html(html)
    return [(f.name, doc.evaluate(f)) for f in fields]


def field_extractor(registry: dict[str, tuple[Field, ...]]):
    """A Column function ``(profile_key, html) -> map<string, array<string>>``.

    ``registry`` maps a profile key (for example ``"zulo:product"``) to the fields extracted for
    pages of that kind. The map travels with the UDF to the Python workers, and so does this
    module (pickled by value), so workers need no copy of the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.arrow_udf(FIELDS_TYPE)
    def _extract(keys: pa.Array, pages: pa.Array) -> pa.Array:
        out = []
        for key, page in zip(keys.to_pylist(), pages.to_pylist()):
            out.append(extract(page, registry.get(key, ())))
        return pa.array(out, type=_ARROW_FIELDS)

    def apply(profile_key: Column, html: Column) -> Column:
        return _extract(profile_key, html)

    return apply
