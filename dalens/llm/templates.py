"""A small, sandboxed template language for text with marked passages.

Templates hold text, ``{{ value }}`` and the blocks ``{% for x in xs %}``, ``{% if a %}``
(with ``elif`` and ``else``) and ``{% generation %}``, which marks what a model should
learn to write; each ends with its ``end...`` block.  A ``-`` inside a bracket
(``{%- ... -%}``) drops the white space beside it.  Values are names, strings, whole
numbers, ``true``, ``false`` and ``none``, joined by ``or``, ``and``, ``not``, ``==``,
``!=`` and ``+``, with members (``turn.role``) and filters (``text | trim``).  In a loop,
``loop.index``, ``loop.first`` and ``loop.last`` tell the place.

Nothing else can be reached: members are read from dictionaries only, there are no
calls, and filters come from the table given on compiling.

A template is parsed to a syntax tree, parts that depend on constants alone are worked
out once, and what remains becomes nested Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "lower": str.lower, "upper": str.upper}

_TAGS = re.compile(r"(\s*\{\{-|\{\{|\s*\{%-|\{%)(.*?)(-\}\}\s*|\}\}|-%\}\s*|%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[.|()+]))""")
_WORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """A template that cannot be read."""


class Node(NamedTuple):
    """Part of a syntax tree: its kind and what belongs to it."""

    kind: str
    parts: tuple


class Output:
    """Text being rendered, with the places of its marked passages in characters."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.size = 0
        self.marks: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Reads one expression; every method reads what binds at its level."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        """The next token if it is one of these words or signs."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] in ("name", "sign") and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("a name is missing")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def whole(self) -> Node:
        found = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return found

    def either(self) -> Node:
        left = self.both()
        while self.take("or"):
            left = Node("or", (left, self.both()))
        return left

    def both(self) -> Node:
        left = self.negated()
        while self.take("and"):
            left = Node("and", (left, self.negated()))
        return left

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        left = self.joined()
        sign = self.take("==", "!=")
        return Node(sign, (left, self.joined())) if sign else left

    def joined(self) -> Node:
        left = self.filtered()
        while self.take("+"):
            left = Node("+", (left, self.filtered()))
        return left

    def filtered(self) -> Node:
        value = self.value()
        while sign := self.take(".", "|"):
            value = Node("member" if sign == "." else "filter", (value, self.name()))
        return value

    def value(self) -> Node:
        if self.take("("):
            inner = self.either()
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
            return inner
        if self.at >= len(self.tokens):
            raise TemplateError("a value is missing")
        kind, text = self.tokens[self.at]
        self.at += 1
        if kind == "text":
            return Node("constant", (text[1:-1],))
        if kind == "number":
            return Node("constant", (int(text),))
        if kind == "name":
            return Node("constant", (_WORDS[text],)) if text in _WORDS else Node("name", (text,))
        raise TemplateError(f"unexpected {text!r}")


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for tag in _TAGS.finditer(source):
        if tag.start() > at:
            pieces.append(("text", source[at : tag.start()]))
        opened, closed = tag[1].strip()[:2], tag[3].strip()[-2:]
        if (opened, closed) not in (("{{", "}}"), ("{%", "%}")):
            raise TemplateError(f"brackets do not match: {tag[0].strip()!r}")
        pieces.append(("value" if opened == "{{" else "block", tag[2].strip()))
        at = tag.end()
    if "{%" in source[at:] or "{{" in source[at:]:
        raise TemplateError("a bracket is not closed")
    pieces.append(("text", source[at:]))
    pieces.reverse()
    tree, end = _sequence(pieces)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return tree


def _sequence(pieces: list[tuple[str, str]]) -> tuple[Node, str]:
    """What stands before the next closing block, and that block; ``pieces`` is in reverse."""
    found: list[Node] = []
    while pieces:
        kind, text = pieces.pop()
        if kind == "text":
            found.append(Node("write", (Node("constant", (text,)),)))
            continue
        if kind == "value":
            found.append(Node("write", (_Expression(text).whole(),)))
            continue
        word, _, rest = text.partition(" ")
        if word == "if":
            found.append(_branches(pieces, rest))
        elif word == "for":
            loop = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not loop:
                raise TemplateError(f"cannot read {text!r}")
            found.append(Node("for", (loop[1], _Expression(loop[2]).whole(), _closed(pieces, "endfor"))))
        elif word == "generation":
            found.append(Node("mark", (_closed(pieces, "endgeneration"),)))
        else:
            return Node("sequence", tuple(found)), text
    return Node("sequence", tuple(found)), ""


def _closed(pieces: list[tuple[str, str]], wanted: str) -> Node:
    inner, end = _sequence(pieces)
    if end != wanted:
        raise TemplateError(f"{wanted!r} is missing")
    return inner


def _branches(pieces: list[tuple[str, str]], test: str) -> Node:
    inner, end = _sequence(pieces)
    other = Node("sequence", ())
    if end.startswith("elif "):
        other = _branches(pieces, end[5:])
    elif end == "else":
        other = _closed(pieces, "endif")
    elif end != "endif":
        raise TemplateError("'endif' is missing")
    return Node("if", (_Expression(test).whole(), inner, other))


def fold(node: Node, constants: Mapping[str, Any], filters: Mapping[str, Callable[[str], str]]) -> Node:
    """The tree with everything worked out that depends on constants alone."""
    kind = node.kind
    if kind == "name" and node.parts[0] in constants:
        return Node("constant", (constants[node.parts[0]],))
    if kind == "for":  # the loop's own names hide constants
        name, source, inner = node.parts
        inside = {k: v for k, v in constants.items() if k not in (name, "loop")}
        return Node("for", (name, fold(source, constants, filters), fold(inner, inside, filters)))
    parts = tuple(fold(p, constants, filters) if isinstance(p, Node) else p for p in node.parts)
    node = Node(kind, parts)
    if kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].parts[0] else parts[2]
    if kind == "sequence":
        return Node(kind, tuple(_merged(parts)))
    values = [p for p in parts if isinstance(p, Node)]
    if kind in ("or", "and", "not", "==", "!=", "+", "member", "filter") and all(v.kind == "constant" for v in values):
        return Node("constant", (_value(node, filters)({}),))
    return node


def _merged(parts: tuple[Node, ...]) -> list[Node]:
    """Inner sequences taken apart, and neighbouring constant texts joined."""
    found: list[Node] = []
    for part in parts:
        for node in part.parts if part.kind == "sequence" else (part,):
            fixed = node.kind == "write" and node.parts[0].kind == "constant"
            text = _shown(node.parts[0].parts[0]) if fixed else ""
            if fixed and found and found[-1].kind == "write" and found[-1].parts[0].kind == "constant":
                text = found.pop().parts[0].parts[0] + text
            if not fixed:
                found.append(node)
            elif text:
                found.append(Node("write", (Node("constant", (text,)),)))
    return found


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    """A closure that works out an expression from the names in force."""
    kind, parts = node
    if kind == "constant":
        return lambda names, value=parts[0]: value
    if kind == "name":
        return lambda names, name=parts[0]: names.get(name)
    first = _value(parts[0], filters)
    if kind == "member":

        def member(names: dict) -> Any:
            holder = first(names)
            return holder.get(parts[1]) if isinstance(holder, dict) else None

        return member
    if kind == "filter":
        if parts[1] not in filters:
            raise TemplateError(f"there is no filter {parts[1]!r}")
        return lambda names, change=filters[parts[1]]: change(_shown(first(names)))
    if kind == "not":
        return lambda names: not first(names)
    second = _value(parts[1], filters)
    return {
        "or": lambda names: first(names) or second(names),
        "and": lambda names: first(names) and second(names),
        "==": lambda names: first(names) == second(names),
        "!=": lambda names: first(names) != second(names),
        "+": lambda names: _shown(first(names)) + _shown(second(names)),
    }[kind]


def _writer(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict, Output], None]:
    """A closure that renders part of a template."""
    kind, parts = node
    if kind == "write":
        if parts[0].kind == "constant":
            return lambda names, out, text=_shown(parts[0].parts[0]): out.write(text)
        value = _value(parts[0], filters)
        return lambda names, out: out.write(_shown(value(names)))
    if kind == "sequence":
        steps = [_writer(p, filters) for p in parts]

        def sequence(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)

        return sequence
    if kind == "if":
        test, yes, no = _value(parts[0], filters), _writer(parts[1], filters), _writer(parts[2], filters)
        return lambda names, out: (yes if test(names) else no)(names, out)
    if kind == "mark":
        inner = _writer(parts[0], filters)

        def mark(names: dict, out: Output) -> None:
            start = out.size
            inner(names, out)
            out.marks.append((start, out.size))

        return mark
    name, source, body = parts[0], _value(parts[1], filters), _writer(parts[2], filters)

    def loop(names: dict, out: Output) -> None:
        items = source(names)
        items = items if isinstance(items, list) else []
        for i, item in enumerate(items, 1):
            body({**names, name: item, "loop": {"index": i, "first": i == 1, "last": i == len(items)}}, out)

    return loop


def compiled(source: str, constants: Mapping[str, Any] | None = None, filters: Mapping[str, Callable[[str], str]] = FILTERS) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and its marked passages (start, end in characters)."""
    write = _writer(fold(parse(source), constants or {}, filters), filters)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.pieces), out.marks

    return render
