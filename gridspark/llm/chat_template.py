"""Compile a small template language for chats to Python closures.

A template is text with ``{{ expression }}`` and the statements ``for x in y``
... ``endfor``, ``if`` ... ``elif`` ... ``else`` ... ``endif`` and
``generation`` ... ``endgeneration``, each between ``{%`` and ``%}``.  What a
``generation`` block renders is what a model learns to write.  Text between
``{#`` and ``#}`` is a comment.  Inside a loop, ``loop.first`` and
``loop.last`` tell whether the item is the first or last one.

Expressions know quoted strings, names, ``name.key``, ``==``, ``!=``, ``not``,
``and``, ``or``, ``+``, parentheses and ``value | filter``.  Keys look up
mappings only and filters come from a given table, so a template can neither
reach Python objects nor call anything else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

Piece = tuple[str, bool]
Scope = dict[str, object]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%-?\s*(.*?)\s*-?%\}|\{#.*?#\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([A-Za-z_]\w*)|(==|!=|[|+().]))""", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """A template that doesn't follow the language."""


class _Expression:
    """Parses one expression into a tree of tuples, e.g. ``("+", ("text", "a"), ("name", "b"))``."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.tokens.append(found.groups())
            at = found.end()
        self.tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {next(filter(None, self.tokens[0]))!r}")

    def next_is(self, *words: str) -> str | None:
        if self.tokens and self.tokens[0][0] is None and (word := self.tokens[0][1] or self.tokens[0][2]) in words:
            self.tokens.pop(0)
            return word
        return None

    def chain(self, operators: tuple[str, ...], part: Callable[[], tuple]) -> tuple:
        tree = part()
        while word := self.next_is(*operators):
            tree = (word, tree, part())
        return tree

    def either(self) -> tuple:
        return self.chain(("or",), lambda: self.chain(("and",), self.negated))

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.next_is("not") else self.chain(("==", "!="), lambda: self.chain(("+",), self.value))

    def value(self) -> tuple:
        if self.next_is("("):
            tree = self.either()
            if not self.next_is(")"):
                raise TemplateError("a parenthesis isn't closed")
        elif not self.tokens or self.tokens[0][2]:
            raise TemplateError("a value is missing")
        else:
            quoted, name, _ = self.tokens.pop(0)
            tree = ("name", name) if name else ("text", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1], flags=re.DOTALL))
        while mark := self.next_is(".", "|"):
            if not self.tokens or not self.tokens[0][1]:
                raise TemplateError(f"a name is missing after {mark!r}")
            tree = (mark, tree, self.tokens.pop(0)[1])
        return tree


def _parse(source: str) -> list[tuple]:
    """The template's statements; a block holds the statements inside it."""
    root: list[tuple] = []
    open_: list[tuple[str, list]] = [("", root)]
    at = 0

    def close(*kinds: str) -> None:
        if open_[-1][0] not in kinds:
            raise TemplateError(f"{kinds[0]} isn't open")
        open_.pop()

    for tag in _TAGS.finditer(source):
        open_[-1][1].append(("show", ("text", source[at:tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            open_[-1][1].append(("show", _Expression(tag[1]).tree))
            continue
        if tag[2] is None:
            continue
        word, _, rest = tag[2].partition(" ")
        if word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            open_[-1][1].append(("for", loop[1], _Expression(loop[2]).tree, body := []))
            open_.append(("for", body))
        elif word == "if":
            open_[-1][1].append(("if", branches := [(_Expression(rest).tree, [])]))
            open_.append(("if", branches[0][1]))
        elif word in ("elif", "else"):
            close("if")
            branches = open_[-1][1][-1][1]
            branches.append((_Expression(rest).tree if word == "elif" else ("text", "else"), []))
            open_.append(("if", branches[-1][1]))
        elif word == "generation":
            open_[-1][1].append(("generation", body := []))
            open_.append(("generation", body))
        elif word in ("endfor", "endif", "endgeneration"):
            close(word[3:])
        else:
            raise TemplateError(f"unknown statement {tag[2]!r}")
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1][0]} isn't closed")
    root.append(("show", ("text", source[at:])))
    return root


def _fold(tree: tuple, filters: dict[str, Callable[[str], str]]) -> tuple:
    """The expression with all parts computed that don't depend on names."""
    if tree[0] in ("name", "text", "constant"):
        return tree
    parts = [_fold(x, filters) if isinstance(x, tuple) else x for x in tree[1:]]
    tree = (tree[0], *parts)
    if all(x[0] in ("text", "constant") for x in parts if isinstance(x, tuple)) and tree[0] != ".":
        value = _evaluator(tree, filters)({})
        return ("text" if isinstance(value, str) else "constant", value)
    return tree


def _evaluator(tree: tuple, filters: dict[str, Callable[[str], str]]) -> Callable[[Scope], object]:
    kind = tree[0]
    if kind in ("text", "constant"):
        return lambda scope, value=tree[1]: value
    if kind == "name":
        return lambda scope, name=tree[1]: scope.get(name)
    one = _evaluator(tree[1], filters)
    if kind == ".":
        return lambda scope, key=tree[2]: found.get(key) if isinstance(found := one(scope), dict) else None
    if kind == "|":
        if tree[2] not in filters:
            raise TemplateError(f"unknown filter {tree[2]!r}")
        return lambda scope, change=filters[tree[2]]: change(_shown(one(scope)))
    if kind == "not":
        return lambda scope: not one(scope)
    two = _evaluator(tree[2], filters)
    return {
        "==": lambda scope: one(scope) == two(scope),
        "!=": lambda scope: one(scope) != two(scope),
        "and": lambda scope: one(scope) and two(scope),
        "or": lambda scope: one(scope) or two(scope),
        "+": lambda scope: _shown(one(scope)) + _shown(two(scope)),
    }[kind]


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def _closure(statements: list[tuple], filters: dict, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps: list[Callable[[Scope], Iterable[Piece]]] = []
    for kind, *parts in statements:
        if kind == "show":
            tree = _fold(parts[0], filters)
            if tree[0] == "text":
                if tree[1]:
                    steps.append(lambda scope, piece=[(tree[1], learned)]: piece)
            else:
                steps.append(lambda scope, value=_evaluator(tree, filters): [(_shown(value(scope)), learned)])
        elif kind == "generation":
            steps.append(_closure(parts[0], filters, True))
        elif kind == "if":
            for test, body in reversed(branches := [(_fold(t, filters), b) for t, b in parts[0]]):
                if test[0] in ("text", "constant") and not test[1]:
                    branches.remove((test, body))
            steps.append(_choice([(_evaluator(t, filters), _closure(b, filters, learned)) for t, b in branches]))
        else:
            steps.append(_loop(parts[0], _evaluator(_fold(parts[1], filters), filters), _closure(parts[2], filters, learned)))

    def run(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return run


def _choice(branches: list[tuple[Callable, Callable]]) -> Callable[[Scope], Iterable[Piece]]:
    return lambda scope: next((body(scope) for test, body in branches if test(scope)), ())


def _loop(name: str, items: Callable, body: Callable) -> Callable[[Scope], Iterator[Piece]]:
    def run(scope: Scope) -> Iterator[Piece]:
        following, first, end = iter(items(scope) or ()), True, object()
        item = next(following, end)
        while item is not end:
            after = next(following, end)
            yield from body({**scope, name: item, "loop": {"first": first, "last": after is end}})
            item, first = after, False
    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders the template, piece by piece, with the names in a given mapping.

    Each piece is a text and whether it lies in a ``generation`` block.  Loops
    take their items one at a time, and one ahead to know the last, so an iterator
    need never be held whole.
    """
    return _closure(_parse(source), filters or {}, False)
