"""Practice pages for a model that finds the main text: made-up words in the layouts that web sites use.

No labelled pages are needed, as each part of a page is put there as main text or
as something else.  Main text is marked by a private character.
"""

from __future__ import annotations

from random import Random

MARK = "\ue000"
#: Ways to write each part that is not main text: an element and its attributes.
FRAMES = {
    "menu": ["nav", "nav class=main-nav", "div class=menu", "div id=navigation", "ul class=navbar", "div class=breadcrumbs", "div role=navigation", "div", "div class=x1", ""],
    "header": ["header", "header class=site-header", "div id=header", "div class=masthead", "div class=top-bar"],
    "notice": ["div class=cookie-notice", "div id=consent", "div class='alert alert-info'", "section class=notice", "dialog open", "div class=gdpr-popup", "div role=alert"],
    "advert": ["div class=ad", "div class=advert", "div id=ads-top", "aside class=sponsored", "div class=promo-box", "section class=advertisement"],
    "sidebar": ["aside", "aside class=widget", "div class=sidebar", "div id=side", "section class=widget-area"],
    "form": ["form", "form class=newsletter", "div class=subscribe", "form id=search", "div class=login-form"],
    "comments": ["section id=comments", "div class=comments", "div id=respond", "section class=discussion", "ol class=commentlist", "div class=reader-comments",
                 "div id=disqus_thread", "section class=responses"],
    "extras": ["div class=related", "div class=share-links", "section class='more-stories recommended'", "ul class=tags", "div class=social", "div", "ul"],
    "footer": ["footer", "footer class=site-footer", "div id=footer", "div class=bottom", "div class=copyright", "div", "small"],
}
ARTICLES = ["article", "main", "article class=post", "div class=content", "div id=main-content", "div class=entry-content", "div class=article-body", "div class=story",
            "section class=text", "div itemprop=articleBody", "div", "td", ""]
WRAPPERS = ["div class=container", "div class=wrapper", "div id=page", "div class=row", "div", "section", "div class=inner", "table><tr><td"]


def _words(rng: Random, n: int) -> str:
    tail = rng.choice(["", "", "", "", "***", "%%", " |"])
    words = ["".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randint(1, 10))) + tail * (rng.random() < 0.5) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in words).capitalize() + rng.choice([".", ".", "", "!"])


def _framed(frame: str, content: str, closed: bool = True) -> str:
    if not frame:
        return content
    tags = [t.split()[0] for t in frame.split("><")]
    return f"<{frame}>{content}" + "".join(f"</{t}>" for t in reversed(tags)) * closed


def _link(rng: Random) -> str:
    return f"<a href=/{rng.randrange(99)}>{_words(rng, rng.randint(1, 6))}</a>"


def _other(rng: Random, kind: str) -> str:
    """A part of the page that is not main text."""
    size = rng.choice([0.1, 1, 1])
    sentence = lambda most: _framed(tag, _words(rng, rng.randint(1, max(1, int(size * most)))), tag != "p") if (tag := rng.choice(["p", "p", "", "div", "span"])) else _words(rng, most)
    links = "".join(f"<li>{_link(rng)}</li>" if rng.random() < 0.9 else _link(rng) for _ in range(rng.randint(1, max(2, int(size * 12)))))
    heading = _framed(rng.choice(["h2", "h3", "h4"]), _words(rng, rng.randint(1, 4))) if rng.random() < 0.5 else ""
    content = {
        "menu": lambda: rng.choice([f"<ul>{links}</ul>", links, " / ".join(_link(rng) for _ in range(4))]),
        "header": lambda: f"<h1>{_link(rng)}</h1>" * (rng.random() < 0.4) + sentence(8) + (_other(rng, "menu") if rng.random() < 0.5 else ""),
        "notice": lambda: sentence(30) + rng.choice(["", "<button>Ok</button>", _link(rng)]),
        "advert": lambda: heading + sentence(60) + rng.choice(["", _link(rng)]),
        "sidebar": lambda: heading + rng.choice([f"<ul>{links}</ul>", sentence(50), sentence(30) + heading + links]),
        "form": lambda: sentence(20) + "<label>Mail <input name=mail></label><button>Send</button>",
        "comments": lambda: heading + "".join(
            _framed(rng.choice(["div", "li", "article class=comment", "div class=comment-body"]), f"<b>{_words(rng, 1)}</b> {sentence(5)}<p>{_words(rng, rng.randint(1, 80))}</p>")
            for _ in range(rng.randint(1, 6))),
        "extras": lambda: heading + rng.choice([links, f"<ul>{links}</ul>"]),
        "footer": lambda: sentence(25) + rng.choice(["", links, "&copy; 2020", _other(rng, "menu")]),
    }[kind]()
    return _framed(rng.choice(FRAMES[kind]), content)


def _article(rng: Random) -> str:
    """Main text with its headings, lists, quotes and tables, and now and then something else in between."""
    most_words = rng.choice([3, 10, 120, 120, 120])
    text = lambda most: MARK + _words(rng, max(1, int(rng.random() ** 2 * min(most, most_words))))
    body = [f"<h1>{text(12)}</h1>"] if rng.random() < 0.8 else []
    if body and rng.random() < 0.2:
        body = [_framed(rng.choice(["header", "header class=entry-header", "div class=post-header"]), body[0])]
    paragraph = rng.choice(["p", "p", "p", "p", "div", "br"])
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        kind = rng.random()
        if kind < 0.72:
            inner = text(120) + (f" {_link(rng)} " + text(20) if rng.random() < 0.2 else "")
            body.append(f"{inner}<br><br>" if paragraph == "br" else f"<{paragraph}>{'<b>' * (rng.random() < 0.1)}{inner}" + f"</{paragraph}>" * (paragraph == "div" or rng.random() < 0.9))
        elif kind < 0.80:
            body.append(_framed(rng.choice(["h2", "h3", "h4"]), text(8)))
        elif kind < 0.86:
            body.append("<ul>" + "".join(f"<li>{text(20)}" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.90:
            body.append(rng.choice([f"<blockquote>{text(40)}</blockquote>", f"<pre>{text(30)}</pre>", f"<figure><img src=a><figcaption>{text(10)}</figcaption></figure>"]))
        elif kind < 0.92:
            body.append("<table>" + "".join(f"<tr><td>{text(3)}<td>{text(3)}" for _ in range(3)) + "</table>")
        else:
            body.append(_other(rng, rng.choice(["advert", "notice", "form", "extras", "sidebar"])))
    if rng.random() < 0.25:
        body.append(_other(rng, rng.choice(["comments", "extras", "form"])))
    return "".join(body)


def practice_page(rng: Random) -> str:
    """One page: an article, or rarely none, among menus, notices, adverts, comments and the like, within up to two wrappers."""
    frame = rng.choice(ARTICLES) if rng.random() < 0.6 else "article"
    article = _framed("table><tr><td" if frame == "td" else frame, _article(rng))
    if rng.random() < 0.06:
        article = ""
    often = rng.choice([0.1, 0.2, 0.4, 0.5])
    before = [_other(rng, k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < often]
    after = [_other(rng, k) for k in ("extras", "advert", "comments", "form", "sidebar", "notice", "footer") if rng.random() < often]
    rng.shuffle(before)
    parts = [*before, article, *after]
    if rng.random() < 0.1:  # an old layout, with a table's cells as columns
        row = lambda cells: "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"
        return f"<html><body><table>{row(before[:1])}{row([*before[1:], article, *after[:1]])}</table>{''.join(after[1:])}"
    for _ in range(rng.randrange(3)):
        lo, hi = sorted((rng.randint(0, len(before)), rng.randint(len(before) + 1, len(parts))))
        if lo <= len(before) < hi and len(parts) > 1:
            wrapped = _framed(rng.choice(WRAPPERS), "".join(parts[lo:hi]))
            parts, before = [*parts[:lo], wrapped, *parts[hi:]], parts[:lo]
    closing = "</body></html>" if rng.random() < 0.8 else ""
    return f"<!DOCTYPE html><html><head><title>{_words(rng, 4)}</title><style>p{{}}</style></head><body>{''.join(parts)}<script>var a='</p>'</script>{closing}"
