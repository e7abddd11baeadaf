"""A web page as a tree of blocks with the measures that tell its main text from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

#: Elements that begin a block of their own; all others flow with the text around them.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("audio canvas datalist iframe map math noscript object script select style svg template textarea title video".split())
#: Elements that end an open one of the same kind, as far up as the nearest element of the last kind.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
        "tr": ("tr", "table")}
#: The end tag of any heading ends an open one.
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Blocks within one another; further ones count as their parents' text.
DEEPEST = 500
KINDS = ["p", "h1 h2 h3", "h4 h5 h6", "li dt dd", "td th tr table", "div section", "article main", "nav menu", "header hgroup", "footer address",
         "aside dialog details", "form fieldset button label legend", "blockquote pre figcaption", "ul ol dl", "text"]
KIND = {tag: k for k, tags in enumerate(KINDS) for tag in tags.split()}
#: What the words in ``class``, ``id`` and ``role`` say about a block.
ROLES = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager tabs toc skip toolbar links",
    "header": "header head masthead top topbar logo brand branding banner hero",
    "footer": "footer foot bottom copyright colophon legal imprint credits contentinfo",
    "sidebar": "sidebar side aside widget widgets rail secondary complementary",
    "notice": "notice notices cookie cookies consent gdpr privacy alert warning popup modal overlay dialog toast paywall announcement disclaimer info",
    "advert": "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion promoted commercial banner",
    "form": "form login signin signup subscribe subscription newsletter search register registration input contact survey poll",
    "comments": "comment comments commentlist reply replies respond response responses discussion disqus feedback review reviews thread reader readers",
    "extras": "related share sharing social recommended recommendations more tags popular trending latest follow author bio meta teaser",
    "article": "article content post entry story main body text hentry blog prose copy articlebody",
}
ROLE = {word: 0 for words in ROLES.values() for word in words.split()}
for _k, _words in enumerate(ROLES.values()):
    for _word in _words.split():
        ROLE[_word] |= 1 << _k
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Measures of a node that a parser notes as it goes.
NOTED = ["parent", "end", "depth", "kind", "own_roles", "roles", "above", "chars", "linked", "stops"]


class PageTree(HTMLParser):
    """Blocks and stretches of text of a page in page order; node 0 is the page.

    ``nodes`` has the columns of ``NOTED`` and ``texts`` the text of each node, empty for
    blocks.  White space is turned into single spaces; inline elements do not part words.
    Unclosed and stray tags are tolerated.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[list[int]] = [[-1, 0, 0, KIND["div"], 0, 0, 0, 0, 0, 0]]
        self.texts = [""]
        self.open = [("", 0)]
        self.silent = 0
        self.links = 0
        self.words: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_text()
        self._close_to(1)
        self.nodes[0][1] = len(self.nodes)

    def _add(self, kind: int, roles: int, text: str, linked: int) -> None:
        parent = self.open[-1][1]
        above = self.nodes[parent]
        self.nodes.append([parent, len(self.nodes) + 1, above[2] + 1, kind, roles, above[5] | roles, above[6] | 1 << above[3], len(text), linked,
                           sum(map(text.count, ".,;:!?")) if text else 0])
        self.texts.append(text)

    def _end_text(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self._add(KIND["text"], 0, text, min(self.linked, len(text)))
            self.words, self.linked = [], 0

    def _close_to(self, depth: int) -> None:
        self._end_text()
        while len(self.open) > depth:
            tag, node = self.open.pop()
            self.nodes[node][1] = len(self.nodes)
            self.silent -= tag in SILENT
        self.links = 0

    def _close_open(self, tags: str, scope: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags.split():
                return self._close_to(depth)
            if self.open[depth][0] in scope.split():
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SILENT:
            self._end_text()
            if self.open[-1][0] == "p" and tag in BLOCKS:
                self._close_to(len(self.open) - 1)
            if tag in ENDS:
                self._close_open(*ENDS[tag])
            if len(self.open) >= DEEPEST:
                return
            roles = 0
            for name, value in attrs:
                if name in ("class", "id", "role", "itemprop") and value:
                    for word in _WORD.findall(value):
                        roles |= ROLE.get(word.lower(), 0)
            self._add(KIND.get(tag, KIND["div"]), roles, "", 0)
            self.open.append((tag, len(self.nodes) - 1))
            self.silent += tag in SILENT
        elif tag == "a":
            self.links = 1
        elif tag in ("br", "hr"):
            self.words.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS or tag in SILENT:
            ended = HEADINGS if tag in HEADINGS else (tag,)
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ended:
                    self._close_to(depth)
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.words.append(data)
            self.linked += self.links and len(data.strip())


def measures(nodes: np.ndarray) -> np.ndarray:
    """One row of numbers per node, from the noted columns of one or more whole pages behind one another.

    ``parent`` and ``end`` count nodes over all pages; a page's own node has parent -1.
    """
    noted = dict(zip(NOTED, nodes.T))
    at, parent = np.arange(len(nodes)), np.maximum(noted["parent"], 0)

    def within(x: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(x))
        return upto[noted["end"]] - upto[at]

    is_text = (noted["kind"] == KIND["text"]).astype(np.int64)
    chars, linked, stops, texts = (within(x) for x in (noted["chars"], noted["linked"], noted["stops"], is_text))
    page = np.maximum.accumulate(np.where(noted["parent"] < 0, at, 0))
    order = np.argsort(noted["parent"], kind="stable")  # brothers and sisters side by side, in page order
    same = noted["parent"][order][1:] == noted["parent"][order][:-1]
    before, after = np.zeros(len(nodes)), np.zeros(len(nodes))
    before[order[1:]], after[order[:-1]] = chars[order[:-1]] * same, chars[order[1:]] * same
    children = np.bincount(parent, minlength=len(nodes))
    tag_key = parent * len(KINDS) + noted["kind"]
    alike = np.bincount(tag_key, minlength=1)[tag_key] if len(tag_key) else tag_key
    bit = [(noted[name][:, None] >> np.arange(n)) & 1 for name, n in (("own_roles", len(ROLES)), ("roles", len(ROLES)), ("above", len(KINDS)))]
    kinds = noted["kind"][:, None] == np.arange(len(KINDS))
    with_parent = [x / np.maximum(y, 1) for x, y in ((linked, chars), (stops, chars), (chars, texts), (chars, noted["end"] - at))]
    return np.column_stack([
        *bit, kinds, kinds[parent], bit[0][parent], np.log1p(chars), *with_parent, *(x[parent] for x in with_parent), np.log1p(chars[parent]),
        chars / np.maximum(chars[parent], 1), chars / np.maximum(chars[page], 1), noted["depth"], (at - page) / np.maximum(noted["end"][page] - page, 1),
        np.log1p(before), np.log1p(after), children[parent], alike / np.maximum(children[parent], 1)]).astype(np.float32)


def consistent(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Which nodes to keep, so that no node is kept without the block that holds it.

    ``scores`` are log-odds that a node holds main text.  From the innermost
    blocks outwards, a block's score gains the mean of its kept parts' scores,
    weighted by their share of its text; blocks above zero within kept ones stay.
    """
    parent, end = nodes[:, 0].tolist(), nodes[:, 1]
    upto = np.append(0, np.cumsum(nodes[:, NOTED.index("chars")]))
    chars = (upto[end] - upto[:-1]).tolist()
    value = scores.tolist()
    for i in range(len(value) - 1, -1, -1):
        if parent[i] >= 0 and value[i] > 0 and chars[i]:
            value[parent[i]] += value[i] * chars[i] / chars[parent[i]]
    kept = [True] * len(value)
    for i, above in enumerate(parent):
        kept[i] = above < 0 or (kept[above] and value[i] > 0)
    return np.array(kept, bool)
