"""Per-document HTML reading used inside the extraction jobs.

A landed page is a fragment such as ``[<div class="stat">…</div>, …]``; it is
not well-formed XML, so it is tokenised with the standard library's
``html.parser`` and rebuilt as a light element tree with a tag stack:

- void tags (``br``, ``img``, …) never open an element;
- an end tag closes the most recent open element of that name, and any
  elements opened after it; an end tag with no open element is ignored;
- elements still open at the end of the text close there;
- entities are decoded; comments and script/style bodies are not text;
- a malformed ``<![`` section is skipped up to the next ``>``.

Each element keeps the character offsets of its start tag and of the end of
its closing tag, so a fragment can be cut out of the page exactly.

Selectors are the two class forms the pages use: a class *token* matches
any one word of the class attribute (``stat`` matches ``stat wide`` but not
``stats``), and an *exact* class matches the whole attribute word for word
(``team home`` does not match ``home team``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])

#: Tags that need none of the standard reader's care, which takes most of its time.
_PLAIN_START = re.compile(r'<(div|section|span|a|p|ul|li)((?: [a-z]+="[^"&<>]*")*)>')
_PLAIN_END = re.compile(r"</(div|section|span|a|p|ul|li)>")
_ATTRIBUTE = re.compile(r' ([a-z]+)="([^"]*)"')


class Element:
    """One element: tag, attributes, words of its class and offsets.

    Elements and texts of a page are kept in document order, so what lies
    inside an element is one run of each list.
    """

    __slots__ = ("tag", "attrs", "words", "start", "end", "page", "first", "last", "own")

    def __init__(self, tag: str, attrs: dict, start: int, page: "_TreeBuilder"):
        self.tag = tag
        self.attrs = attrs
        value = attrs.get("class")
        self.words = None if value is None else value.split()
        self.start = start
        self.end = -1
        self.page = page
        self.first = self.last = (len(page.nodes), len(page.texts))
        self.own: list[str] = []

    def close(self, end: int) -> None:
        self.end = end
        self.last = (len(self.page.nodes), len(self.page.texts))

    def elements(self) -> list["Element"]:
        """Descendant elements in document order (not the element itself)."""
        return self.page.nodes[self.first[0] + 1:self.last[0]]

    def strings(self) -> list[str]:
        """Descendant text nodes in document order, without script/style bodies."""
        return self.own or self.page.texts[self.first[1]:self.last[1]]

    def trimmed_text(self) -> str:
        """All descendant text joined, outer whitespace stripped."""
        return "".join(self.strings()).strip()

    def squeezed_text(self) -> str:
        """Each descendant text node stripped, then joined with nothing."""
        return "".join(s.strip() for s in self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self, text: str):
        super().__init__(convert_charrefs=True)
        self.text = text
        self.base = self.at = 0
        self.nodes: list[Element] = []
        self.texts: list[str] = []
        self.known: dict[str, dict] = {}
        self.root = Element("#document", {}, 0, self)
        self.nodes.append(self.root)
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Notes the place reached; the standard reader would count lines here."""
        self.at = j
        return j

    def _offset(self) -> int:
        return self.base + self.at

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if not plain:
            return super().parse_starttag(i)
        attrs = self.known.get(plain[2])
        if attrs is None:
            attrs = self.known[plain[2]] = dict(_ATTRIBUTE.findall(plain[2]))
        self._open(plain[1], attrs, False)
        return plain.end()

    def parse_endtag(self, i):
        plain = self.cdata_elem is None and _PLAIN_END.match(self.rawdata, i)
        if not plain:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def _open(self, tag: str, attrs: dict, void: bool) -> None:
        start = self._offset()
        el = Element(tag, attrs, start, self)
        self.nodes.append(el)
        if void:
            el.close(start + len(self.get_starttag_text() or ""))
        else:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._open(tag, dict(attrs), tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, dict(attrs), True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                pos = self._offset()
                close = self.text.find(">", pos)
                end = close + 1 if close >= 0 else len(self.text)
                for el in self.stack[i + 1:]:
                    el.close(pos)
                self.stack[i].close(end)
                del self.stack[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        (top.own if top.tag in RAW_TEXT_TAGS else self.texts).append(data)

    def parse_marked_section(self, i, report=1):
        """Skips a '<![' section; the standard reader stops on an unknown one."""
        close = self.rawdata.find(">", i)
        return close + 1 if close >= 0 else len(self.rawdata)

    def finish(self) -> Element:
        self.base, self.at = len(self.text) - len(self.rawdata), 0
        self.close()
        for el in self.stack:
            el.close(len(self.text))
        del self.stack[1:]
        return self.root


def parse(text: str | None) -> Element:
    """Parses a page into an element tree rooted at a document node."""
    builder = _TreeBuilder(text or "")
    builder.feed(text or "")
    return builder.finish()


def class_token(token: str) -> Callable[[Element], bool]:
    """Matches elements whose class attribute has ``token`` as one of its words."""
    def match(el: Element) -> bool:
        return el.words is not None and token in el.words
    return match


def class_exact(value: str) -> Callable[[Element], bool]:
    """Matches elements whose class attribute is ``value`` word for word."""
    words = value.split()

    def match(el: Element) -> bool:
        return el.words == words
    return match


def no_class(el: Element) -> bool:
    """Matches elements without a class attribute."""
    return "class" not in el.attrs


def find_all(root: Element, tag: str, pred: Callable[[Element], bool] | None = None) -> list[Element]:
    """Descendants of ``root`` with tag ``tag`` that satisfy ``pred``, in order."""
    return [e for e in root.elements() if e.tag == tag and (pred is None or pred(e))]


def find(root: Element, tag: str, pred: Callable[[Element], bool] | None = None) -> Element | None:
    """The first descendant that ``find_all`` would return, or None."""
    for e in root.elements():
        if e.tag == tag and (pred is None or pred(e)):
            return e
    return None


# ---------------------------------------------------------------------------
# Page readers: one list of record tuples per document.
# ---------------------------------------------------------------------------

FRAGMENT_SELECTORS: dict[str, tuple[str, Callable[[Element], bool]]] = {
    "fixtures": ("div", class_token("fixtures-results")),
    "game_stats": ("section", class_exact("poss-ter component-box")),
    "player_stats": ("div", lambda e: e.attrs.get("id") == "players-selector-result"),
    "teams": ("section", class_exact("team-field component-box team-events")),
}


def read_fragments(text: str | None, kind: str) -> list[tuple]:
    """(ordinal, fragment) for every element the kind's selector matches."""
    tag, pred = FRAGMENT_SELECTORS[kind]
    text = text or ""
    page = parse(text)
    return [(i, text[e.start:e.end]) for i, e in enumerate(find_all(page, tag, pred))]


def _trimmed(el: Element | None) -> str | None:
    return None if el is None else el.trimmed_text()


def _squeezed(el: Element | None) -> str | None:
    return None if el is None else el.squeezed_text()


def read_games(text: str | None) -> list[tuple]:
    """One record per listed match; a page listing none gives no record.

    Record: (ordinal, date, time, venue, home_team, away_team, home_score,
    away_score), all trimmed texts, NULL for a missing element.
    """
    out = []
    page = parse(text)
    for i, item in enumerate(find_all(page, "div", class_token("games-list-item"))):
        teams = []
        for side in ("team home", "team away"):
            el = find(item, "div", class_exact(side)) or find(item, "a", class_exact(side))
            teams.append(_trimmed(el))
        out.append((
            i,
            _trimmed(find(item, "div", class_token("date"))),
            _trimmed(find(item, "div", class_token("game-time"))),
            _trimmed(find(item, "div", class_token("venue"))),
            teams[0],
            teams[1],
            _trimmed(find(item, "div", class_exact("score home"))),
            _trimmed(find(item, "div", class_exact("score away"))),
        ))
    return out


def read_game_stats(text: str | None) -> list[tuple]:
    """One record per stat block: (ordinal, label, home value, away value)."""
    out = []
    page = parse(text)
    for i, block in enumerate(find_all(page, "div", class_token("stat"))):
        values = [e for e in block.elements() if e.tag == "div" and no_class(e)][:2]
        values += [None] * (2 - len(values))
        out.append((
            i,
            _squeezed(find(block, "div", class_exact("mid smaller"))),
            _squeezed(values[0]),
            _squeezed(values[1]),
        ))
    return out


def read_match_links(text: str | None) -> list[tuple]:
    """One record per listed match: (ordinal, squeezed date text, link href)."""
    out = []
    page = parse(text)
    for i, item in enumerate(find_all(page, "div", class_token("games-list-item"))):
        link = find(item, "a", class_token("link-box"))
        out.append((
            i,
            _squeezed(find(item, "div", class_token("date"))),
            None if link is None else link.attrs.get("href"),
        ))
    return out


def read_date_texts(text: str | None) -> list[str]:
    """Trimmed texts of every date element of a page, in document order."""
    page = parse(text)
    return [e.trimmed_text() for e in find_all(page, "div", class_token("date"))]


def _first(el: Element, token: str) -> Element | None:
    """The first descendant of any tag with the class token."""
    has_token = class_token(token)
    return next((e for e in el.elements() if has_token(e)), None)


def _player_listings(text: str | None, kind: str) -> Iterator[tuple[int, str, str, bool, Element]]:
    """(ordinal, side, player, first, element) of every player listed in the kind's sections.

    Listings without exactly one side or without a name are left out.
    ``first`` is false when an earlier listing of the page names the same
    player on the same side.
    """
    tag, pred = FRAGMENT_SELECTORS[kind]
    listings = {e.start: e for section in find_all(parse(text), tag, pred)
                for e in find_all(section, "div", class_token("player"))}
    seen = set()
    for i, start in enumerate(sorted(listings)):
        el = listings[start]
        sides = [s for s in ("home", "away") if class_token(s)(el)]
        player = _trimmed(_first(el, "name"))
        if len(sides) == 1 and player:
            key = (sides[0], player)
            yield i, *key, key not in seen, el
            seen.add(key)


def read_player_stats(text: str | None) -> list[tuple]:
    """One record per listed player: (ordinal, side, player, first, value)."""
    return [(i, side, player, first, _trimmed(_first(el, "value")))
            for i, side, player, first, el in _player_listings(text, "player_stats")]


def read_team_sheet(text: str | None) -> list[tuple]:
    """One record per listed player: (ordinal, side, player, first, number, on, off, tries, yellow_cards).

    ``on`` and ``off`` hold the texts of the substitution events; tries and
    yellow cards are counted.
    """
    out = []
    for *listing, el in _player_listings(text, "teams"):
        events = [e for e in el.elements() if class_token("event")(e)]
        times = [[e.trimmed_text() for e in events if class_token(t)(e)] for t in ("on", "off")]
        counts = [sum(map(class_token(t), events)) for t in ("try", "yellow")]
        out.append((*listing, _trimmed(_first(el, "number")), *times, *counts))
    return out
