"""A small, closed template language for chats, compiled to Python closures.

A template holds text, ``{{ value }}``, ``{% for m in messages %}``,
``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% generation %}``, which
marks what a model should learn to write. Values are names, texts in quotes,
``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and brackets. A dot looks up a
key; there are no calls and no attributes, so a template reads only what it is
given. Values that do not depend on the input are worked out while compiling.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

Piece = tuple[str, bool]  # a part of the output, and whether it is to be learned
Render = Callable[[dict, bool], Iterator[Piece]]

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<name>[A-Za-z_][\w.]*)|(?P<mark>==|!=|[+()]))""")
BINDING = [("or",), ("and",), ("==", "!="), ("+",)]  # the loosest first
OPERATIONS = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b,
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: f"{a}{b}",
}


class TemplateError(ValueError):
    """The template cannot be read."""


def parse_value(source: str) -> tuple:
    """The syntax tree of a value: ``const``, ``name``, ``not`` and operation nodes."""
    tokens, at = [], 0
    while source[at:].strip():
        match = TOKEN.match(source, at)
        if not match:
            raise TemplateError(f"unexpected {source[at:].strip()!r}")
        tokens.append((match.lastgroup, match[match.lastgroup]))
        at = match.end()

    def operation(level: int) -> tuple:
        if level == len(BINDING):
            return single()
        left = operation(level + 1)
        while tokens and tokens[0][1] in BINDING[level] and tokens[0][0] != "text":
            left = (tokens.pop(0)[1], left, operation(level + 1))
        return left

    def single() -> tuple:
        kind, token = tokens.pop(0) if tokens else ("", "")
        if kind == "text":
            return "const", token[1:-1]
        if token == "(":
            inner = operation(0)
            if not tokens or tokens.pop(0)[1] != ")":
                raise TemplateError(f"missing ) in {source!r}")
            return inner
        if token == "not":
            return "not", single()
        if kind == "name" and token not in OPERATIONS:
            return "name", token
        raise TemplateError(f"missing value in {source!r}")

    tree = operation(0)
    if tokens:
        raise TemplateError(f"unexpected {tokens[0][1]!r} in {source!r}")
    return tree


def fold(tree: tuple) -> tuple:
    """The tree with every part that has only constants worked out."""
    if tree[0] in ("const", "name"):
        return tree
    parts = [fold(part) for part in tree[1:]]
    if all(part[0] == "const" for part in parts):
        values = [part[1] for part in parts]
        return "const", not values[0] if tree[0] == "not" else OPERATIONS[tree[0]](*values)
    return tree[0], *parts


def compile_value(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "const":
        return lambda names: parts[0]
    if kind == "name":
        first, *keys = parts[0].split(".")

        def look_up(names: dict):
            value = names[first]
            for key in keys:
                value = value[key]
            return value

        return look_up
    inner = [compile_value(part) for part in parts]
    if kind == "not":
        return lambda names: not inner[0](names)
    return lambda names: OPERATIONS[kind](inner[0](names), inner[1](names))


def compile_template(source: str, escape: Callable[[str], str] = str) -> Callable[[dict], Iterator[Piece]]:
    """A function from the names a template may use to the pieces of its output.

    Pieces come one at a time and ``messages`` may be an iterator, so a chat of
    any length needs the memory of one message. ``escape`` is applied to every
    value that comes from the input.
    """
    parts, at = [], 0
    for match in TAG.finditer(source):
        parts += [("text", source[at:match.start()]), ("value", match[1]) if match[1] is not None
                  else ("tag", match[2].strip())]
        at = match.end()
    parts = [part for part in [*parts, ("text", source[at:])] if part[1]]

    def block(*ends: str) -> tuple[Render, str]:
        """Closures up to one of the tags ``ends``, and that tag."""
        steps: list[Render] = []
        while parts:
            kind, body = parts.pop(0)
            if kind == "text":
                steps.append(constant(body))
            elif kind == "value":
                steps.append(output(fold(parse_value(body))))
            elif body.split(" ")[0] in ends:
                return in_turn(steps), body
            else:
                steps.append(tag(body))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return in_turn(steps), ""

    def constant(text: str) -> Render:
        return lambda names, learned: iter([(text, learned)])

    def output(tree: tuple) -> Render:
        if tree[0] == "const":
            return constant(str(tree[1]))
        value = compile_value(tree)
        return lambda names, learned: iter([(escape(str(value(names))), learned)])

    def in_turn(steps: list[Render]) -> Render:
        def run(names, learned):
            for step in steps:
                yield from step(names, learned)
        return run

    def tag(body: str) -> Render:
        if body == "generation":
            inner, _ = block("endgeneration")
            return lambda names, learned: inner(names, True)
        if loop := re.fullmatch(r"for (\w+) in ([\w.]+)", body):
            name, items = loop[1], compile_value(("name", loop[2]))
            inner, _ = block("endfor")

            def repeat(names, learned):
                for item in items(names):
                    yield from inner({**names, name: item}, learned)
            return repeat
        if body.startswith("if "):
            return choice(body)
        raise TemplateError(f"unknown tag {body!r}")

    def choice(head: str) -> Render:
        tree = fold(parse_value(head.split(" ", 1)[1]))
        yes, end = block("elif", "else", "endif")
        no = choice(end) if end.startswith("elif ") else block("endif")[0] if end == "else" else in_turn([])
        if tree[0] == "const":
            return yes if tree[1] else no
        test = compile_value(tree)
        return lambda names, learned: (yes if test(names) else no)(names, learned)

    render, _ = block()
    return lambda names: render(names, False)
