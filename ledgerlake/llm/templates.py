"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` writes a value; ``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% endif %}``,
``{% for x in xs %}``, ``{% endfor %}`` and ``{% set x = value %}`` control the flow, and
text between ``{% generation %}`` and ``{% endgeneration %}`` is marked as written by the
model. A dash inside a tag (``{%-``, ``-%}``) removes the white space next to it.

Templates run in a sandbox: they see only the values given to them, read only
the keys of mappings and the filters by name, call nothing, and every loop is over a
given sequence. Names are checked when a template is compiled, and parts that
do not depend on the input are computed then.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any


class TemplateError(ValueError):
    """The template is malformed or leaves its sandbox."""


class Output:
    """Text written so far, with the spans that the model is to learn."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def take(self) -> tuple[str, list[tuple[int, int]]]:
        """What was written since the last call."""
        text, spans = "".join(self.pieces), self.spans
        self.__init__()
        return text, spans


Scope = dict[str, Any]
Expression = Callable[[Scope], Any]
Statement = Callable[[Scope, Output], Iterator[None]]

_TAG = re.compile(r"(\{\{-?.*?-?\}\}|\{%-?.*?-?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"""
                    r"""|(?P<sign>==|!=|<=|>=|[-+~%<>().|\[\]=]))""", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}
_COMPARISONS = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt,
                ">=": operator.ge, "in": lambda a, b: a in b, "not in": lambda a, b: a not in b}
_SUMS = {"+": operator.add, "-": operator.sub, "~": lambda a, b: _text(a) + _text(b)}
_FILTERS: dict[str, Callable[[Any], Any]] = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _modulo(a: int, b: int) -> int:
    if not isinstance(a, int):  # on a text, % would format it
        raise TemplateError("% needs numbers")
    return a % b


def _member(value: Any, key: Any) -> Any:
    if value is None or isinstance(value, Mapping):
        return value and value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    raise TemplateError(f"{type(value).__name__} has no readable member {key!r}")


class _Expressions:
    """A recursive-descent parser from one tag's tokens to a tree of tuples: ("value", x), ("name", n) or ("apply", f, parts)."""

    def __init__(self, source: str, names: set[str], filters: Mapping[str, Callable[[Any], Any]]):
        self.source, self.names, self.filters, self.at = source, names, filters, 0
        self.tokens: list[tuple[str, str]] = []
        end, at = len(source.rstrip()), 0
        while at < end:
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of ``wanted``; texts never are."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "text" and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, *wanted: str) -> str:
        found = self.take(*wanted)
        if found is None:
            raise TemplateError(f"{' or '.join(wanted)} expected in {self.source!r}")
        return found

    def name(self) -> str:
        if self.at == len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError(f"name expected in {self.source!r}")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def end(self) -> None:
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {self.source!r}")

    def value(self) -> tuple:
        left = self._both()
        while self.take("or"):
            left = ("or", left, self._both())
        return left

    def _both(self) -> tuple:
        left = self._negated()
        while self.take("and"):
            left = ("and", left, self._negated())
        return left

    def _negated(self) -> tuple:
        return ("apply", operator.not_, [self._negated()]) if self.take("not") else self._comparison()

    def _comparison(self) -> tuple:
        left = self._sum()
        sign = self.take("==", "!=", "<", "<=", ">", ">=", "in", "not")
        if sign == "not":
            sign += " " + self.need("in")
        return ("apply", _COMPARISONS[sign], [left, self._sum()]) if sign else left

    def _sum(self) -> tuple:
        left = self._product()
        while sign := self.take("+", "-", "~"):
            left = ("apply", _SUMS[sign], [left, self._product()])
        return left

    def _product(self) -> tuple:
        left = self._member()
        while self.take("%"):
            left = ("apply", _modulo, [left, self._member()])
        return left

    def _member(self) -> tuple:
        value = self._atom()
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                value = ("apply", _member, [value, ("value", self.name())])
            elif sign == "[":
                value = ("apply", _member, [value, self.value()])
                self.need("]")
            else:
                name = self.name()
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                value = ("apply", self.filters[name], [value])
        return value

    def _atom(self) -> tuple:
        if self.take("("):
            value = self.value()
            self.need(")")
            return value
        if self.at == len(self.tokens):
            raise TemplateError(f"value expected in {self.source!r}")
        kind, token = self.tokens[self.at]
        self.at += 1
        if kind == "text":
            return "value", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL)
        if kind == "number":
            return "value", int(token)
        if kind == "name" and token in _CONSTANTS:
            return "value", _CONSTANTS[token]
        if kind == "name" and token in self.names:
            return "name", token
        raise TemplateError(f"unknown name or sign {token!r} in {self.source!r}")


def fold(tree: tuple) -> tuple:
    """The same expression with every part that has a constant value replaced by it."""
    if tree[0] == "apply":
        parts = [fold(part) for part in tree[2]]
        if all(part[0] == "value" for part in parts):
            return "value", tree[1](*(part[1] for part in parts))
        return "apply", tree[1], parts
    if tree[0] in ("and", "or"):
        left, right = fold(tree[1]), fold(tree[2])
        if left[0] == "value":
            return right if bool(left[1]) == (tree[0] == "and") else left
        return tree[0], left, right
    return tree


def _closure(tree: tuple) -> Expression:
    """A function from the scope to the value of a folded expression."""
    kind = tree[0]
    if kind == "value":
        return lambda scope, value=tree[1]: value
    if kind == "name":
        return operator.itemgetter(tree[1])
    if kind == "apply":
        apply, parts = tree[1], [_closure(part) for part in tree[2]]
        if len(parts) == 1:
            return lambda scope, only=parts[0]: apply(only(scope))
        return lambda scope, left=parts[0], right=parts[1]: apply(left(scope), right(scope))
    left, right = _closure(tree[1]), _closure(tree[2])
    return (lambda scope: left(scope) and right(scope)) if kind == "and" else (lambda scope: left(scope) or right(scope))


def _sequence(statements: list[Statement]) -> Statement:
    def run(scope: Scope, out: Output) -> Iterator[None]:
        for statement in statements:
            yield from statement(scope, out)
    return run


def _write(tree: tuple) -> Statement:
    value = _closure(tree)

    def run(scope: Scope, out: Output) -> Iterator[None]:
        out.write(_text(value(scope)))
        return iter(())
    return run


def _choose(tests: list[tuple[tuple, Statement]]) -> Statement:
    closures = [(_closure(test), body) for test, body in tests]

    def run(scope: Scope, out: Output) -> Iterator[None]:
        for test, body in closures:
            if test(scope):
                return body(scope, out)
        return iter(())
    return run


def _assign(name: str, tree: tuple) -> Statement:
    value = _closure(tree)

    def run(scope: Scope, out: Output) -> Iterator[None]:
        scope[name] = value(scope)
        return iter(())
    return run


def _generated(body: Statement) -> Statement:
    def run(scope: Scope, out: Output) -> Iterator[None]:
        start = out.length
        for _ in body(scope, out):
            pass  # a marked span is never cut
        out.spans.append((start, out.length))
        return iter(())
    return run


def _repeat(name: str, tree: tuple, body: Statement) -> Statement:
    """One turn of the body per item; the items may be a stream, of which three are held at a time."""
    items = _closure(tree)
    end = object()

    def run(scope: Scope, out: Output) -> Iterator[None]:
        outer = {key: scope[key] for key in (name, "loop") if key in scope}
        stream = iter(items(scope) or ())
        before, item, index = None, next(stream, end), 0
        while item is not end:
            after = next(stream, end)
            scope[name] = item
            scope["loop"] = {"index0": index, "index": index + 1, "first": index == 0, "last": after is end,
                             "previtem": before, "nextitem": None if after is end else after}
            yield from body(scope, out)
            yield
            before, item, index = item, after, index + 1
        scope.update(outer)
    return run


class _Compiler:
    def __init__(self, source: str, names: Iterable[str], filters: Mapping[str, Callable[[Any], Any]]):
        self.names, self.filters = set(names), filters
        self.parts = _TAG.split(source)
        for at in range(1, len(self.parts), 2):
            if self.parts[at][2] == "-":
                self.parts[at - 1] = self.parts[at - 1].rstrip()
            if self.parts[at][-3] == "-":
                self.parts[at + 1] = self.parts[at + 1].lstrip()
        self.at = 0

    def _expressions(self, source: str) -> _Expressions:
        return _Expressions(source, self.names, self.filters)

    def block(self, *ends: str) -> tuple[Statement, str, _Expressions | None]:
        """Statements up to a tag in ``ends``, that tag and what follows in it."""
        statements: list[Statement] = []
        constant = ""  # text that goes before the next statement
        while self.at < len(self.parts):
            part, is_tag = self.parts[self.at], self.at % 2
            self.at += 1
            if not is_tag:
                constant += part
                continue
            inner = self._expressions(part[2:-2].removeprefix("-").removesuffix("-"))
            if part.startswith("{{"):
                tree = fold(inner.value())
                inner.end()
                if tree[0] == "value":
                    constant += _text(tree[1])
                    continue
                statement = _write(tree)
            else:
                tag = inner.name()
                if tag in ends:
                    return _sequence([*statements, _write(("value", constant))]), tag, inner
                statement = self._statement(tag, inner)
            if constant:
                statements.append(_write(("value", constant)))
                constant = ""
            if statement:
                statements.append(statement)
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return _sequence([*statements, _write(("value", constant))]), "", None

    def _statement(self, tag: str, inner: _Expressions) -> Statement | None:
        if tag == "set":
            name = inner.name()
            inner.need("=")
            tree = fold(inner.value())
            inner.end()
            self.names.add(name)
            return _assign(name, tree)
        if tag == "for":
            name = inner.name()
            inner.need("in")
            tree = fold(inner.value())
            inner.end()
            outer = set(self.names)
            self.names |= {name, "loop"}
            body = self.block("endfor")[0]
            self.names = outer
            return _repeat(name, tree, body)
        if tag == "generation":
            inner.end()
            return _generated(self.block("endgeneration")[0])
        if tag == "if":
            return self._condition(inner)
        raise TemplateError(f"unexpected tag {tag!r}")

    def _condition(self, inner: _Expressions) -> Statement | None:
        tests = []
        while True:
            test = fold(inner.value())
            inner.end()
            body, tag, inner = self.block("elif", "else", "endif")
            tests.append((test, body))
            if tag == "else":
                tests.append((("value", True), self.block("endif")[0]))
            if tag != "elif":
                break
        tests = [(test, body) for test, body in tests if test[0] != "value" or test[1]]
        if tests and tests[0][0][0] == "value":
            return tests[0][1]
        return _choose(tests) if tests else None


def compile_template(source: str, names: Iterable[str] = ("messages",),
                     filters: Mapping[str, Callable[[Any], Any]] | None = None) -> Statement:
    """A function that writes one rendering of the template.

    It takes the values of ``names`` and an ``Output``, and is a generator that pauses
    after each turn of a loop, so that its caller can take what was written.
    ``filters`` adds filters to trim, lower, upper and length.
    """
    return _Compiler(source, names, _FILTERS | dict(filters or {})).block()[0]
