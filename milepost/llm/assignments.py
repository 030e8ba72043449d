"""A lenient lexer that finds source code and configuration assignments anywhere in a text.

It handles ``name = value`` and its variants (``:``, ``:=``, ``=>``, ``<-``, typed and quoted names, ``<name>value``) in
Python, JavaScript, Go, shell, JSON, YAML, TOML, INI, XML, URLs and connection strings. A value is a string, a bare
word, a reference to an earlier constant, or several of these concatenated with ``+``. Strings may be multiline,
parenthesized, on the following line, or a YAML block scalar.

Names and values have no length limit. Each term is parsed at most once, so time and memory are linear in text length.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_TARGET = re.compile(
    r"""
      \b (?:var|const) [ \t]++ (?P<declared>\w++) [ \t]++ [\w.*\[\]]++ [ \t]*+ =(?!=) [ \t]*+
    | (?<![\w.-]) (?: (?![A-Za-z_]) [\w.]*+ - )*+ (?P<name>[A-Za-z_][\w.-]*+) ["']?\]? [ \t]*+
      (?: :[ \t]*+ &?[A-Za-z_][\w.\[\]]*+ (?:[ \t]*+ \| [ \t]*+ \w++)*+ (?: [ \t]++(?==) | (?==[ \t]*+[bfru(]?["'`]) )
        | (?<=[ \t]) (?:string|\[\]byte) [ \t]*+ (?==) )?
      (?: := | => | <- | =(?!=) | :(?![:/]) ) [ \t]*+
    | < (?P<element>[A-Za-z_][\w.-]*+) >
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
      [bfru]{0,2} (?P<quote>(?P<long>\"\"\"|\'\'\'|`)|["'])
      (?P<string> (?: \\[\s\S] | (?!(?P=quote)) (?(long)[^\\]|[^\\\n]) )*+ ) (?P=quote)
    | (?P<bare>\$\{\w+\} | [^\s"'`,;:&?<>(){}\[\]]++) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
# Allowed between an operator and its value: whitespace, newlines, backslash continuations and opening parentheses.
_VALUE_PREFIX = re.compile(r"(?:[\s(]|\\\r?\n)*+")
_PLUS = re.compile(r"[ \t]*+\+(?:\s|\\\r?\n)*+")
_PLUS_OR_SPACE = re.compile(r"\s*+\+?\s*+")
_COLON = re.compile(r"[ \t]*+:")
_BLOCK_SCALAR_HEADER = r"[|>][-+0-9]{0,2}[ \t]*+\r?\n"
_BLOCK_START = re.compile(
    rf"{_BLOCK_SCALAR_HEADER}(?:[ \t]*+\r?\n)*+(?=(?P<indent> ++))"
)
_LINE = re.compile(r"(?P<indent> *+)(?P<content>[^\r\n]*+)\r?\n?")
_OPENS_BLOCK = re.compile(rf":[ \t]*+{_BLOCK_SCALAR_HEADER}")
_INTERPOLATED = re.compile(r"(?:\$\{?|\{)([A-Za-z_]\w*)")
_QUALIFIER = re.compile(r"^(?:self|this)\.")


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assigned ``name``, the ``literals`` in its value, and the indices of the earlier assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order. A name used in a value resolves to its most recent preceding assignment."""
    assignments = []
    index_by_name = {}
    visited = set()
    position = 0
    while target := _TARGET.search(text, position):
        literals, refs, position = [], [], target.end()
        if block := _parse_block_scalar(target):
            literals.append(block)
        for term, may_be_literal in (
            () if block else _lex_terms(text, position, visited)
        ):
            if term["quote"]:
                literals.append(Literal(*term.span("string"), quoted=True))
                refs += _INTERPOLATED.findall(term["string"])
                continue
            # Skip past bare words, but keep scanning inside strings, which may contain nested assignments.
            position = term.end() if term.start() == target.end() else position
            if (name := _QUALIFIER.sub("", term["bare"].strip("${}"))) in index_by_name:
                refs.append(name)
            elif may_be_literal and not term["call"]:
                literals.append(Literal(*term.span("bare"), quoted=False))
        name = _QUALIFIER.sub(
            "", target["declared"] or target["name"] or target["element"]
        )
        assignments.append(
            Assignment(
                name,
                literals,
                [index_by_name[ref] for ref in refs if ref in index_by_name],
            )
        )
        index_by_name[name] = len(assignments) - 1
    return assignments


def propagate_literals(
    assignments: list[Assignment], targets: Iterable[int]
) -> Iterator[tuple[int, list[tuple[Literal, int]]]]:
    """Yield each target with the literals that flow into it and the number of reference hops to each.

    A literal is attributed only to the first target it reaches, which keeps the traversal linear in time.
    """
    visited = set()
    for target in targets:
        literals, frontier = [], [(target, 0)]
        for index, hops in frontier:
            if index not in visited:
                visited.add(index)
                literals += [(literal, hops) for literal in assignments[index].literals]
                frontier += [
                    (source, hops + 1) for source in assignments[index].sources
                ]
        yield target, literals


def _lex_terms(
    text: str, start: int, visited: set[int]
) -> Iterator[tuple[re.Match, bool]]:
    """Yield each term of the value at ``start``, with a flag for whether a bare word there may be a literal.

    The value ends at the next assignment, or at a term already ``visited`` as part of another value.
    """
    prefix = _VALUE_PREFIX.match(text, start)[0]
    position = start + len(prefix)
    separator_pattern = _PLUS_OR_SPACE if "(" in prefix else _PLUS
    strings_only = False
    while position not in visited and (term := _TERM.match(text, position)):
        if term["quote"]:
            if "\n" in prefix and _COLON.match(text, term.end()):
                return
        elif strings_only or position > start and _TARGET.match(text, position):
            return
        visited.add(position)
        yield term, not prefix
        if not (separator := separator_pattern.match(text, term.end())):
            return
        position = separator.end()
        strings_only = "+" not in separator[0]


def _parse_block_scalar(target: re.Match) -> Literal | None:
    """Parse the YAML block scalar after ``: |`` or ``: >``, stopping at a dedent or a line that opens another block."""
    text = target.string
    if not (
        target[0].rstrip().endswith(":")
        and (block := _BLOCK_START.match(text, target.end()))
    ):
        return None
    start = end = block.end("indent")
    for line in _LINE.finditer(text, block.end()):
        if line["content"]:
            if len(line["indent"]) < len(block["indent"]) or _OPENS_BLOCK.search(
                text, *line.span()
            ):
                break
            end = line.end("content")
    return Literal(start, end, quoted=True)
