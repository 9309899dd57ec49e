"""Labelled web pages of common layouts, to train the page model on.

The element that holds the article carries data-main="1"; parts inside it that
are no article text carry data-main="0". Names, order and nesting of the parts
vary; the words are random and mean nothing.
"""

from __future__ import annotations

import random

LABEL = "data-main"

_WRAPPERS = [
    "article", "article", "main", "section class='article'", "div class='content'",
    "div id='main-content'", "div class='post-body'", "div class='entry'", "div class='story text'",
    "div class='article-body'", "td class='text'", "div itemprop='articleBody'", "div",
]
_MENUS = ["nav", "div class='menu'", "div id='navigation'", "ul class='breadcrumb'", "header", "div class='nav'"]
_NOTICES = ["div class='cookie-notice'", "div class='ad'", "div class='ads banner'", "div id='advert'",
            "div class='promo'", "div class='notice'", "div class='newsletter'", "div role='alert'", "aside class='ad'"]
_SIDES = ["aside", "div class='sidebar'", "div id='sidebar'", "div class='related'", "div class='widget'",
          "section class='related-posts'", "div class='share'"]
_COMMENTS = ["div class='comments'", "section id='comments'", "div class='comment-list'", "ol class='comments'"]
_FOOTERS = ["footer", "footer", "div class='footer'", "div id='footer'", "div class='copyright'"]


def labelled_pages(count: int = 600, seed: int = 0) -> list[str]:
    """``count`` pages; equal seeds give equal pages."""
    chance = random.Random(seed)
    return [_page(chance) for _ in range(count)]


def _words(chance: random.Random, low: int, high: int) -> str:
    return " ".join("".join(chance.choices("abcdefghilmnoprstuvw", k=chance.randint(2, 9)))
                    for _ in range(chance.randint(low, high)))


def _element(opening: str, inside: str, label: str = "") -> str:
    return f"<{opening}{label}>{inside}</{opening.split()[0]}>"


def _links(chance: random.Random) -> str:
    links = [f"<a href='/x'>{_words(chance, 1, 4)}</a>" for _ in range(chance.randint(1, 9))]
    if chance.random() < 0.7:
        return "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>"
    return " | ".join(links)


def _notice(chance: random.Random, label: str = "") -> str:
    return _element(chance.choice(_NOTICES), chance.choice(["", "<p>"]) + _words(chance, 3, 40), label)


def _form(chance: random.Random) -> str:
    return _element(chance.choice(["form", "form class='search'", "div class='login'"]),
                    f"<label>{_words(chance, 1, 3)}</label><input><button>{_words(chance, 1, 2)}</button>")


def _side(chance: random.Random) -> str:
    return _element(chance.choice(_SIDES), f"<h3>{_words(chance, 1, 4)}</h3>" + chance.choice(
        [_links(chance), f"<p>{_words(chance, 5, 40)}</p>"]))


def _comments(chance: random.Random) -> str:
    return _element(chance.choice(_COMMENTS), f"<h3>{_words(chance, 1, 2)}</h3>" + "".join(
        f"<div class='comment'><b>{_words(chance, 1, 2)}</b><p>{_words(chance, 3, 80)}</p></div>"
        for _ in range(chance.randint(1, 6))))


def _article(chance: random.Random) -> str:
    parts = [f"<h1>{_words(chance, 2, 12)}</h1>"] if chance.random() < 0.8 else []
    for _ in range(chance.choice([1, 2, 4, 8, 16])):
        text = _words(chance, *chance.choice([(1, 8), (10, 60), (60, 200)]))
        parts.append(chance.choices(
            [f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<p>{text} <a href='/y'>{_words(chance, 1, 4)}</a></p>",
             f"<h2>{_words(chance, 1, 8)}</h2>", f"<ul><li>{text}</li><li>{_words(chance, 1, 20)}</li></ul>",
             f"<blockquote>{text}</blockquote>", f"<div>{text}</div>", f"<pre>{text}</pre>",
             f"<table><tr><td>{_words(chance, 1, 4)}</td><td>{_words(chance, 1, 4)}</td></tr></table>",
             _notice(chance, f" {LABEL}='0'"), _element("div class='share'", _links(chance), f" {LABEL}='0'")],
            [10, 4, 3, 4, 2, 1, 1, 1, 0.3, 0.5, 0.5, 0.4])[0])
    return _element(chance.choice(_WRAPPERS), "".join(parts), f" {LABEL}='1'")


def _page(chance: random.Random) -> str:
    before = [_element(chance.choice(_MENUS), _links(chance))] * (chance.random() < 0.9)
    before += [_element("header", f"<a href='/'>{_words(chance, 1, 3)}</a>")] * (chance.random() < 0.3)
    before += [make(chance) for make in (_notice, _form, _side) if chance.random() < 0.35]
    after = [make(chance) for make in (_side, _notice, _comments, _form) if chance.random() < 0.35]
    chance.shuffle(before)
    chance.shuffle(after)
    body = "".join(before) + _article(chance) + "".join(after)
    if chance.random() < 0.4:
        body = _element(chance.choice(["div", "div id='page'", "div class='wrapper'", "div class='container'"]), body)
    body += _element(chance.choice(_FOOTERS), f"&copy; {_words(chance, 2, 20)}") * (chance.random() < 0.9)
    return (f"<!DOCTYPE html><html><head><title>{_words(chance, 2, 12)}</title><style>p{{}}</style>"
            f"<script>x()</script></head><body>{body}</body></html>")
