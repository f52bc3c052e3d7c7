"""A small template language for conversations, compiled to Python closures.

A template has text, ``{{ expression }}`` and the tags ``{% for x in xs %}``, ``{% if c %}``, ``{% elif c %}``,
``{% else %}`` and ``{% generation %}``, each block closed by its ``end`` tag. What a ``generation`` block
writes is the model's part of the conversation, which the loss is taken on. A line break right after a tag
belongs to the tag.

Expressions have strings, numbers, names, fields of messages (``message.role``), ``==``, ``!=``, ``in``,
``and``, ``or``, ``not``, ``+``, ``a if c else b`` and filters (``text | escape``). They are read with
Python's own grammar, and nothing outside this list compiles: there are no calls and no attributes of
Python objects, so a template can only read what it is given.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

Scope = dict[str, object]
#: A piece of output: its text and whether it is generated. ``None`` marks the end of a round of a loop.
Piece = tuple[str, bool] | None

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}\n?", re.DOTALL)


class TemplateError(ValueError):
    """The template uses something that the language doesn't have."""


@dataclass
class Text:
    text: str


@dataclass
class Output:
    value: ast.expr


@dataclass
class If:
    test: ast.expr
    then: list
    other: list = field(default_factory=list)


@dataclass
class For:
    name: str
    items: ast.expr
    body: list


@dataclass
class Generation:
    body: list


def parse(source: str) -> list:
    """The syntax tree of a template."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for match in _TAG.finditer(source):
        tokens.append(("text", source[at:match.start()]))
        tokens.append(("output", match[1].strip()) if match[1] is not None else ("tag", match[2].strip()))
        at = match.end()
    tokens.append(("text", source[at:]))
    tokens.reverse()
    nodes, end = _block(tokens)
    if end:
        raise TemplateError(f"unexpected {end}")
    return nodes


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _block(tokens: list[tuple[str, str]]) -> tuple[list, str]:
    """Nodes up to the tag that ends or continues the block, and that tag."""
    nodes: list = []
    while tokens:
        kind, value = tokens.pop()
        word, _, rest = value.partition(" ")
        if kind == "text":
            nodes += [Text(value)] if value else []
        elif kind == "output":
            nodes.append(Output(_expression(value)))
        elif word == "if":
            nodes.append(_if(tokens, rest))
        elif word == "for":
            name, found, items = rest.partition(" in ")
            if not found or not name.strip().isidentifier():
                raise TemplateError(f"not a loop: {value}")
            nodes.append(For(name.strip(), _expression(items), _closed(tokens, "endfor")))
        elif word == "generation":
            nodes.append(Generation(_closed(tokens, "endgeneration")))
        else:
            return nodes, value
    return nodes, ""


def _closed(tokens: list[tuple[str, str]], expected: str) -> list:
    nodes, end = _block(tokens)
    if end != expected:
        raise TemplateError(f"{expected} is missing")
    return nodes


def _if(tokens: list[tuple[str, str]], test: str) -> If:
    then, end = _block(tokens)
    if end.startswith("elif "):
        return If(_expression(test), then, [_if(tokens, end[5:])])
    if end == "else":
        return If(_expression(test), then, _closed(tokens, "endif"))
    if end != "endif":
        raise TemplateError("endif is missing")
    return If(_expression(test), then)


class Template:
    """A compiled template. ``filters`` are functions of one text."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]] | None = None):
        self.filters = filters or {}
        self.render_body = self._sequence(self.fold(parse(source)))

    def render(self, **scope: object) -> Iterator[Piece]:
        """The output piece by piece. Loops take their items one at a time, so these may be an iterator."""
        return self.render_body(scope, False)

    def fold(self, nodes: list) -> list:
        """Work out what doesn't depend on the conversation, and join neighbouring texts."""
        out: list = []
        for node in nodes:
            if isinstance(node, Output) and (value := self._constant(node.value)) is not None:
                node = Text(_text(value[0]))
            if isinstance(node, If) and (value := self._constant(node.test)) is not None:
                new = self.fold(node.then if value[0] else node.other)
            elif isinstance(node, If):
                new = [If(node.test, self.fold(node.then), self.fold(node.other))]
            elif isinstance(node, For):
                new = [For(node.name, node.items, self.fold(node.body))]
            elif isinstance(node, Generation):
                new = [Generation(self.fold(node.body))]
            else:
                new = [node]
            for item in new:
                if out and isinstance(item, Text) and isinstance(out[-1], Text):
                    out[-1] = Text(out[-1].text + item.text)
                else:
                    out.append(item)
        return out

    def _constant(self, node: ast.expr) -> tuple[object] | None:
        value = self._value(node)
        return None if any(isinstance(n, ast.Name) and n.id not in self.filters for n in ast.walk(node)) else (value({}),)

    def _sequence(self, nodes: list) -> Callable[[Scope, bool], Iterator[Piece]]:
        parts = [self._node(n) for n in nodes]

        def run(scope: Scope, generated: bool) -> Iterator[Piece]:
            for part in parts:
                yield from part(scope, generated)

        return run

    def _node(self, node: object) -> Callable[[Scope, bool], Iterable[Piece]]:
        if isinstance(node, Text):
            return lambda scope, generated: ((node.text, generated),)
        if isinstance(node, Output):
            value = self._value(node.value)
            return lambda scope, generated: ((_text(value(scope)), generated),)
        if isinstance(node, If):
            test, then, other = self._value(node.test), self._sequence(node.then), self._sequence(node.other)
            return lambda scope, generated: (then if test(scope) else other)(scope, generated)
        if isinstance(node, Generation):
            body = self._sequence(node.body)
            return lambda scope, generated: body(scope, True)
        items, body = self._value(node.items), self._sequence(node.body)

        def loop(scope: Scope, generated: bool) -> Iterator[Piece]:
            for item in items(scope):
                yield from body(scope | {node.name: item}, generated)
                yield None

        return loop

    def _value(self, node: ast.expr) -> Callable[[Scope], object]:
        match node:
            case ast.Constant(value=str() | int() | float() | None as constant):
                return lambda scope: constant
            case ast.Name(id=name):
                return lambda scope: scope.get(name)
            case ast.Attribute(value=owner, attr=name):
                of = self._value(owner)
                return lambda scope: item.get(name) if isinstance(item := of(scope), dict) else None
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                inner, change = self._value(left), self.filters[name]
                return lambda scope: change(_text(inner(scope)))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                one, two = self._value(left), self._value(right)
                return lambda scope: _text(one(scope)) + _text(two(scope))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                inner = self._value(operand)
                return lambda scope: not inner(scope)
            case ast.BoolOp(op=op, values=values):
                parts, wanted = [self._value(v) for v in values], isinstance(op, ast.Or)
                return lambda scope: any(p(scope) for p in parts) if wanted else all(p(scope) for p in parts)
            case ast.IfExp(test=test, body=then, orelse=other):
                asked, one, two = self._value(test), self._value(then), self._value(other)
                return lambda scope: one(scope) if asked(scope) else two(scope)
            case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() | ast.In() as op], comparators=[right]):
                one, two = self._value(left), self._value(right)
                if isinstance(op, ast.In):
                    return lambda scope: _text(one(scope)) in _text(two(scope))
                same = isinstance(op, ast.Eq)
                return lambda scope: (one(scope) == two(scope)) == same
        raise TemplateError(f"not allowed: {ast.unparse(node)}")


def _text(value: object) -> str:
    return "" if value is None else str(value)
