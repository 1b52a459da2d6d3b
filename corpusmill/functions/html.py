"""HTML helpers that run inside Spark tasks, one Arrow batch at a time.

Only the standard library's ``html.parser`` is used, so executors need no extra
packages. Real pages are messy: inline tags are left open (an unclosed ``<b>``),
scripts contain ``"</p>"`` and ``&nbsp;`` appears in text. The Markdown writer
drops scripts, styles and comments, decodes entities, closes open inline
markers at the end of each block, and keeps every word of the text in order.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_HTML_WS = re.compile(r"[ \t\n\r\f]+")
_BREAK = "\x00"

SKIP_TAGS = {"script", "style", "head"}
#: Elements of a head whose content is no text of the page, and all tags that don't end a head.
HEAD_HOLDERS = {"title", "noscript", "noframes", "template"}
HEAD_TAGS = HEAD_HOLDERS | {"html", "head", "base", "basefont", "bgsound", "link", "meta", "script", "style"}
BLOCK_TAGS = {
    "p", "div", "section", "article", "header", "footer", "main", "aside", "nav", "address",
    "figure", "figcaption", "form", "fieldset", "table", "thead", "tbody", "tfoot", "tr",
    "dl", "dt", "dd", "center", "details", "summary",
}
HEADINGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
INLINE_MARKS = {"b": "**", "strong": "**", "i": "*", "em": "*", "code": "`", "s": "~~", "strike": "~~", "del": "~~"}


class MarkdownWriter:
    """Turns a stream of start-tag, end-tag and text events into Markdown."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.cur: list[str] = []
        self.prefix = ""
        self.open_marks: list[str] = []
        self.skip: list[str] = []
        self.lists: list[list] = []
        self.quote = 0
        self.pre = 0
        self.hrefs: list[str | None] = []
        self.cells = 0

    # -- block handling
    def _flush(self) -> None:
        for mark in reversed(self.open_marks):
            self.cur.append(mark)
        self.open_marks = []
        raw = "".join(self.cur)
        self.cur = []
        if self.pre:
            text = raw.strip("\n")
        else:
            text = _HTML_WS.sub(" ", raw).replace(f" {_BREAK}", _BREAK).replace(f"{_BREAK} ", _BREAK).strip(" ")
            text = text.strip(_BREAK)
        if text.strip():
            lead = "> " * self.quote
            self.blocks.append(lead + self.prefix + text)
        self.prefix = ""
        self.cells = 0

    def start(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skip:
            if tag in SKIP_TAGS:
                self.skip.append(tag)
            return
        if tag == "body":
            return
        if tag in SKIP_TAGS:
            self.skip.append(tag)
            return
        a = dict(attrs)
        if tag == "br":
            self.cur.append(_BREAK)
        elif tag == "hr":
            self._flush()
            self.blocks.append("---")
        elif tag in HEADINGS:
            self._flush()
            self.prefix = "#" * HEADINGS[tag] + " "
        elif tag in ("ul", "ol"):
            self._flush()
            self.lists.append([tag, 0])
        elif tag == "li":
            self._flush()
            indent = "  " * max(len(self.lists) - 1, 0)
            if self.lists and self.lists[-1][0] == "ol":
                self.lists[-1][1] += 1
                self.prefix = f"{indent}{self.lists[-1][1]}. "
            else:
                self.prefix = f"{indent}- "
        elif tag == "blockquote":
            self._flush()
            self.quote += 1
        elif tag == "pre":
            self._flush()
            self.pre += 1
        elif tag in ("td", "th"):
            if self.cells:
                self.cur.append(" | ")
            self.cells += 1
        elif tag in BLOCK_TAGS:
            self._flush()
        elif tag in INLINE_MARKS and not self.pre:
            mark = INLINE_MARKS[tag]
            self.cur.append(mark)
            self.open_marks.append(mark)
        elif tag == "a":
            href = a.get("href")
            self.hrefs.append(href)
            if href:
                self.cur.append("[")
        elif tag == "img":
            src = a.get("src") or ""
            self.cur.append(f"![{a.get('alt') or ''}]({src})")

    def end(self, tag: str) -> None:
        if self.skip:
            if tag in self.skip:
                while self.skip and self.skip.pop() != tag:
                    pass
            return
        if tag in INLINE_MARKS and not self.pre:
            mark = INLINE_MARKS[tag]
            if mark in self.open_marks:
                idx = len(self.open_marks) - 1 - self.open_marks[::-1].index(mark)
                self.open_marks.pop(idx)
                self.cur.append(mark)
        elif tag == "a":
            href = self.hrefs.pop() if self.hrefs else None
            if href:
                self.cur.append(f"]({href})")
        elif tag in ("ul", "ol"):
            self._flush()
            if self.lists:
                self.lists.pop()
        elif tag == "blockquote":
            self._flush()
            self.quote = max(self.quote - 1, 0)
        elif tag == "pre":
            text = "".join(self.cur).strip("\n")
            self.cur = []
            if text.strip():
                self.blocks.append("```\n" + text + "\n```")
            self.pre = max(self.pre - 1, 0)
        elif tag in BLOCK_TAGS or tag in HEADINGS or tag == "li":
            self._flush()

    def data(self, text: str) -> None:
        if not self.skip:
            self.cur.append(text)

    def result(self) -> str:
        self._flush()
        return "\n\n".join(self.blocks).replace(_BREAK, "\n").strip()


class _ToMarkdown(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.w = MarkdownWriter()
        self.head = False  # until </head> or <body>, which a page may leave out

    def _end_head(self) -> None:
        self.w.skip.clear()
        self.head = False

    def handle_starttag(self, tag, attrs):
        in_head = self.w.skip[-1:] == ["head"]
        if tag == "body" and self.head:
            self._end_head()
        elif in_head and tag not in HEAD_TAGS:
            self.w.skip.pop()
        elif in_head and tag in HEAD_HOLDERS or self.head and tag == "title":
            self.w.skip.append(tag)
        self.head |= tag == "head"
        self.w.start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in ("br", "hr", "img"):
            self.w.end(tag)

    def handle_endtag(self, tag):
        if tag == "head" and self.head:
            self._end_head()
        self.w.end(tag)

    def handle_data(self, data):
        if self.w.skip[-1:] == ["head"] and data.strip(" \t\n\r\f\ufeff"):
            self.w.skip.pop()
        self.w.data(data)


def html_to_markdown(html: str) -> str:
    """Stripped Markdown of an HTML document or fragment."""
    p = _ToMarkdown()
    p.feed(html)
    p.close()
    return p.w.result()


def _classes(attrs: dict) -> set[str]:
    return set((attrs.get("class") or "").split())


class ArticlePage(HTMLParser):
    """Finds an article's parts by fixed elements.

    * body: the first ``div`` with ``id`` = ``body_id``, as Markdown;
    * title: full text of the first ``div`` with class ``title_class``;
    * date: text of the first ``div[itemprop=date_prop]`` inside the first
      ``div`` with class ``date_box_class``.
    """

    def __init__(self, body_id: str = "nw_txt", title_class: str = "title",
                 date_box_class: str = "l", date_prop: str = "datePublished") -> None:
        super().__init__(convert_charrefs=True)
        self.body_id, self.title_class = body_id, title_class
        self.date_box_class, self.date_prop = date_box_class, date_prop
        self.depth = 0
        self.body: MarkdownWriter | None = None
        self.body_depth: int | None = None
        self.has_body = False
        self.title: list[str] | None = None
        self.title_depth: int | None = None
        self.box_depth: int | None = None
        self.box_done = False
        self.date: list[str] | None = None
        self.date_depth: int | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.depth += 1
            a = dict(attrs)
            cls = _classes(a)
            if not self.has_body and a.get("id") == self.body_id:
                self.has_body, self.body, self.body_depth = True, MarkdownWriter(), self.depth
                return
            if self.title is None and self.title_class in cls:
                self.title, self.title_depth = [], self.depth
            if self.box_depth is None and not self.box_done and self.date_box_class in cls:
                self.box_depth = self.depth
            elif self.box_depth is not None and self.date is None and a.get("itemprop") == self.date_prop:
                self.date, self.date_depth = [], self.depth
        if self.body_depth is not None:
            self.body.start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        if tag == "div":
            return
        if self.body_depth is not None:
            self.body.start(tag, attrs)
            if tag not in ("br", "hr", "img"):
                self.body.end(tag)

    def handle_endtag(self, tag):
        if tag == "div":
            if self.body_depth == self.depth:
                self.body_depth = None
                self.depth -= 1
                return
            if self.title_depth == self.depth:
                self.title_depth = None
            if self.date_depth == self.depth:
                self.date_depth = None
            if self.box_depth == self.depth:
                self.box_depth, self.box_done = None, True
            self.depth = max(self.depth - 1, 0)
        if self.body_depth is not None:
            self.body.end(tag)

    def handle_data(self, data):
        if self.body_depth is not None:
            self.body.data(data)
        if self.title_depth is not None:
            self.title.append(data)
        if self.date_depth is not None:
            self.date.append(data)


def parse_article_page(html: str, **selectors) -> tuple[bool, str | None, str | None, str | None]:
    """(has_body, body Markdown, title text or None, date text or None)."""
    p = ArticlePage(**selectors)
    p.feed(html)
    p.close()
    body = p.body.result() if p.has_body else None
    title = "".join(p.title) if p.title is not None else None
    date = "".join(p.date) if p.date is not None else None
    return p.has_body, body, title, date


class TranslationTable(HTMLParser):
    """Rows of the first ``table`` with a given class: two-``td`` rows become
    pairs, rows holding a ``th`` are headers."""

    def __init__(self, table_class: str = "translation-table") -> None:
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.level = 0
        self.done = False
        self.row: dict | None = None
        self.cell: list[str] | None = None
        self.pairs: list[tuple[str, str]] = []

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row["td"].append(" ".join("".join(self.cell).split()))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and not self.row["th"] and len(self.row["td"]) == 2:
            self.pairs.append((self.row["td"][0], self.row["td"][1]))
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.level == 0 and self.table_class in _classes(dict(attrs)):
                self.level = 1
            elif self.level:
                self.level += 1
            return
        if self.level != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = {"td": [], "th": 0}
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = {"td": [], "th": 0}
            if tag == "th":
                self.row["th"] += 1
            else:
                self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.level:
            return
        if tag == "table":
            self.level -= 1
            if self.level == 0:
                self._close_row()
                self.done = True
            return
        if self.level != 1:
            return
        if tag == "tr":
            self._close_row()
        elif tag == "td":
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None and self.level == 1:
            self.cell.append(data)


def table_pairs(html: str, table_class: str = "translation-table") -> list[tuple[str, str]]:
    p = TranslationTable(table_class)
    p.feed(html)
    p.close()
    if not p.done:
        p._close_row()
    return p.pairs


def has_table(html: str, table_class: str) -> bool:
    """Whether a page has a table of the given class."""
    table = TranslationTable(table_class)
    table.feed(html)
    return table.level > 0 or table.done
