"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %}/{% elif %}/{% else %}`` and
``{% generation %}``, which marks what a model should learn to write. Expressions know strings, whole
numbers, names, ``a.b`` and ``a['b']``, ``== != in and or not ~`` and filters such as ``| trim``. They reach
only what the caller passes in: lookups work on dictionaries, and nothing can be called.

A template is parsed into a syntax tree, parts without names are computed once, and each node
becomes a closure that yields pieces of (text, whether it is marked). Loops read one item ahead at
most, so a conversation of any length streams through.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

Piece = tuple[str, bool]
_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.()\[\]]))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    pass


# Syntax tree. Expressions:
class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    """A pure function of other expressions."""

    function: Callable
    arguments: tuple


# Statements:
class Output(NamedTuple):
    value: Any


class Loop(NamedTuple):
    name: str
    items: Any
    body: tuple


class Choice(NamedTuple):
    """(condition, body) branches, of which the first true one runs."""

    branches: tuple


class Marked(NamedTuple):
    body: tuple


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _lookup(value: Any, key: Any) -> Any:
    return value.get(key) if isinstance(value, dict) else None


FILTERS: dict[str, Callable] = {
    "trim": lambda v: _text(v).strip(),
    "upper": lambda v: _text(v).upper(),
    "lower": lambda v: _text(v).lower(),
}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.tokens: list[tuple[str, Any]] = []
        self.filters, at, source = filters, 0, source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            string, number, name, sign = m.groups()
            if string is not None:
                value = re.sub(r"\\(.)", lambda e: _ESCAPES.get(e[1], e[1]), string[1:-1], flags=re.S)
                self.tokens.append(("const", value))
            elif number is not None:
                self.tokens.append(("const", int(number)))
            else:
                self.tokens.append(("name", name) if name else ("sign", sign))
            at = m.end()

    def parse(self) -> Any:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "const" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"expected {value!r}")

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = Apply(lambda a, b: a or b, (left, self.both()))
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = Apply(lambda a, b: a and b, (left, self.negated()))
        return left

    def negated(self) -> Any:
        return Apply(lambda a: not a, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        left = self.joined()
        sign = self.take("==", "!=", "in")
        if not sign:
            return left
        test = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: _text(a) in _text(b)}
        return Apply(test[sign], (left, self.joined()))

    def joined(self) -> Any:
        left = self.filtered()
        while self.take("~"):
            left = Apply(lambda a, b: _text(a) + _text(b), (left, self.filtered()))
        return left

    def filtered(self) -> Any:
        value = self.value()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else None
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(self.filters[name], (value,))
        return value

    def value(self) -> Any:
        if self.take("("):
            tree = self.either()
            self.need(")")
        elif self.tokens and self.tokens[0][0] != "sign":
            kind, content = self.tokens.pop(0)
            tree = Const(content) if kind == "const" else Name(content)
        else:
            raise TemplateError("a value is missing")
        while sign := self.take(".", "["):
            if sign == ".":
                if not self.tokens or self.tokens[0][0] != "name":
                    raise TemplateError("expected a name after '.'")
                key = Const(self.tokens.pop(0)[1])
            else:
                key = self.either()
                self.need("]")
            tree = Apply(_lookup, (tree, key))
        return tree


def _fold(tree: Any) -> Any:
    """Compute expressions without names once."""
    if not isinstance(tree, Apply):
        return tree
    arguments = tuple(map(_fold, tree.arguments))
    if all(isinstance(a, Const) for a in arguments):
        return Const(tree.function(*(a.value for a in arguments)))
    return Apply(tree.function, arguments)


def parse(source: str, filters: dict[str, Callable]) -> tuple:
    """The syntax tree of a template, with constant parts folded."""
    parts = [p for p in _PARTS.split(source) if p and not p.startswith("{#")]

    def expression(text: str) -> Any:
        return _fold(_Expression(text, filters).parse())

    def block(*ends: str) -> tuple[tuple, str]:
        """Statements up to one of the closing words, and the tag that closed them."""
        body: list = []

        def add(node: Any) -> None:
            if isinstance(node, Output) and isinstance(node.value, Const) and body:
                last = body[-1]
                if isinstance(last, Output) and isinstance(last.value, Const):
                    body[-1] = Output(Const(_text(last.value.value) + _text(node.value.value)))
                    return
            body.append(node)

        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                add(Output(expression(part[2:-2])))
            elif not part.startswith("{%"):
                add(Output(Const(part)))
            else:
                tag = part[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return tuple(body), tag
                if word == "for":
                    m = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)
                    if not m:
                        raise TemplateError(f"not a loop: {tag!r}")
                    add(Loop(m[1], expression(m[2]), block("endfor")[0]))
                elif word == "generation":
                    add(Marked(block("endgeneration")[0]))
                elif word == "if":
                    branches, condition = [], expression(rest)
                    while True:
                        inner, tag = block("elif", "else", "endif")
                        branches.append((condition, inner))
                        if tag == "endif":
                            break
                        condition = Const(True) if tag == "else" else expression(tag[4:])
                    branches = [b for b in branches if not isinstance(b[0], Const) or b[0].value]
                    if branches and isinstance(branches[0][0], Const):
                        for node in branches[0][1]:
                            add(node)
                    elif branches:
                        add(Choice(tuple(branches)))
                else:
                    raise TemplateError(f"unknown tag {tag!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(body), ""

    return block()[0]


def _compute(tree: Any) -> Callable[[dict], Any]:
    if isinstance(tree, Const):
        return lambda names, value=tree.value: value
    if isinstance(tree, Name):
        return lambda names, name=tree.name: names.get(name)
    function, arguments = tree.function, tuple(map(_compute, tree.arguments))
    return lambda names: function(*(a(names) for a in arguments))


def _with_last(items: Iterable) -> Iterator[tuple[Any, bool]]:
    items = iter(items)
    for item in items:
        for following in items:
            yield item, False
            item = following
        yield item, True


def _render(node: Any) -> Callable[[dict], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _compute(node.value)

        def output(names: dict) -> Iterator[Piece]:
            yield _text(value(names)), False

        return output
    if isinstance(node, Marked):
        body = _sequence(node.body)
        return lambda names: ((text, True) for text, _ in body(names))
    if isinstance(node, Choice):
        branches = [(_compute(condition), _sequence(body)) for condition, body in node.branches]

        def choice(names: dict) -> Iterator[Piece]:
            for condition, body in branches:
                if condition(names):
                    yield from body(names)
                    return

        return choice
    items, body = _compute(node.items), _sequence(node.body)

    def loop(names: dict) -> Iterator[Piece]:
        for i, (item, last) in enumerate(_with_last(items(names) or ())):
            yield from body(names | {node.name: item, "loop": {"index0": i, "first": i == 0, "last": last}})

    return loop


def _sequence(body: tuple) -> Callable[[dict], Iterator[Piece]]:
    steps = [_render(node) for node in body]

    def run(names: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return run


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function of named values that yields the rendered pieces: (text, inside a generation block)."""
    run = _sequence(parse(source, FILTERS | (filters or {})))
    return lambda **names: run(names)
