"""Lenient reading of landed pages, run inside Arrow-batched pandas UDFs.

The standard library tokenizer (``html.parser``) does the lexing.  Readers keep the open
elements on a stack and note only what they need, so deep nesting costs neither recursion nor a
tree.  An end tag closes the latest open element of its name and all opened after it; one
without such an element is ignored; what is open at the end closes there.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"})
# Elements whose text is not page text.
NON_TEXT = ("script", "style", "template", "rt", "rp")
# Elements that are not part of an article's text.
ASIDES = frozenset({"script", "style", "aside", "nav", "figure"})
NOT_FOUND = frozenset({"", "page introuvable", "erreur 404"})
SHORTEST_PARAGRAPH = 31

_WS = re.compile(r"\s+")


class _Span:
    """The text pieces noted while an element was open."""

    __slots__ = ("pieces", "begin", "end")

    def __init__(self, pieces: list[str]):
        self.pieces, self.begin, self.end = pieces, len(pieces), None

    def text(self, joiner: str = "") -> str:
        return joiner.join(self.pieces[self.begin:self.end])


class _Reader(HTMLParser):
    """Collects the trimmed text pieces of a page; subclasses also look at the elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self._open: list[tuple[str, _Span | None]] = []
        self._names, self._data = Counter(), []

    def read(self, html: str | None):
        self.feed(html or "")
        self.close()
        self._end_piece()
        while self._open:
            self._close_last()
        return self

    def opened(self, tag: str, attrs: dict[str, str]) -> _Span | None:
        """Called for each element; a span that it returns ends with the element."""

    def piece(self, text: str) -> None:
        self.pieces.append(text)

    def _end_piece(self, *_) -> None:
        text = "".join(self._data).strip()
        self._data.clear()
        if text and not any(self._names[tag] for tag in NON_TEXT):
            self.piece(text)

    def _close_last(self) -> str:
        tag, span = self._open.pop()
        self._names[tag] -= 1
        if span:
            span.end = len(span.pieces)
        return tag

    def handle_data(self, data):
        self._data.append(data)

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_piece

    def handle_starttag(self, tag, attrs):
        self._end_piece()
        # Of a repeated attribute, the first one counts.
        span = self.opened(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag not in VOID:
            self._open.append((tag, span))
            self._names[tag] += 1

    def handle_endtag(self, tag):
        self._end_piece()
        if self._names[tag]:
            while self._close_last() != tag:
                pass


class _Links(_Reader):
    def __init__(self):
        super().__init__()
        self.hrefs: list[str] = []

    def opened(self, tag, attrs):
        if tag == "a" and "href" in attrs:
            self.hrefs.append(attrs["href"])


class _Article(_Reader):
    """Notes a page's meta data, first heading and time, and the paragraphs of its container."""

    def __init__(self, container_class: str):
        super().__init__()
        self.container_class = container_class
        self.meta: dict[str, str] = {}
        self.first: dict[str, tuple[_Span, dict[str, str]]] = {}
        self.body: list[str] = []
        self.paragraphs: list[_Span] = []
        self.container = self.left_out = None

    def _in_body(self) -> bool:
        inside = self.container is not None and self.container.end is None
        return inside and (self.left_out is None or self.left_out.end is not None)

    def opened(self, tag, attrs):
        if tag == "meta":
            self.meta.setdefault(attrs.get("property", ""), attrs.get("content", ""))
        elif tag in ("h1", "time") and tag not in self.first:
            self.first[tag] = _Span(self.pieces), attrs
            return self.first[tag][0]
        elif tag == "div" and self.container is None and self.container_class in attrs.get("class", ""):
            self.container = _Span(self.body)
            return self.container
        elif self._in_body() and tag in ASIDES:
            self.left_out = _Span(self.body)
            return self.left_out
        elif self._in_body() and tag == "p":
            self.paragraphs.append(_Span(self.body))
            return self.paragraphs[-1]

    def piece(self, text):
        super().piece(text)
        if self._in_body():
            self.body.append(text)

    def title(self) -> str:
        heading = self.first["h1"][0].text(" ") if "h1" in self.first else ""
        return _WS.sub(" ", heading) or self.meta.get("og:title", "").strip()

    def text(self) -> str:
        long = [p.text(" ") for p in self.paragraphs if len(p.text()) >= SHORTEST_PARAGRAPH]
        return "\n\n".join(long) or self.meta.get("og:description", "").strip()

    def date(self) -> str:
        span, attrs = self.first.get("time", (None, {}))
        stated = self.meta.get("article:published_time") or self.meta.get("og:updated_time") or attrs.get("datetime")
        return stated or (span.text() if span else "")


def strip_html(text) -> str:
    """Text of a fragment: tags become a space, entities decoded, white space collapsed."""
    return _WS.sub(" ", " ".join(_Reader().read(text).pieces))


def clean_paragraphs(text) -> str:
    """strip_html applied to each blank-line separated paragraph; empty ones dropped."""
    return "\n\n".join(filter(None, map(strip_html, (text or "").split("\n\n"))))


def hrefs(html) -> list[str]:
    """href of every ``a`` element that has one, in document order, entities decoded."""
    return _Links().read(html).hrefs


def extract_article(html: str, container_class: str = "article-content") -> dict | None:
    """Title, body, image and date text of an article page; None for a missing or not-found page."""
    page = _Article(container_class).read(html)
    title = page.title()
    if title.lower() in NOT_FOUND:
        return None
    return {"titre": title, "resume": page.text(), "image_url": page.meta.get("og:image", "").strip(), "date_publication_str": page.date()}
