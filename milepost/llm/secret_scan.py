"""Detect credentials in text: known secret patterns, and literals assigned to variables with sensitive names.

``assignments`` lexes each text into names and literals and propagates constants between variables. Spark then scores
every literal that reaches a sensitive name, based on that name, the value's apparent randomness and the number of hops.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.assignments import lex_assignments, propagate_literals
from milepost.llm.spans import SPAN_FIELDS, sort_spans, scan_text

# Regex and minimum capture group length for each kind of secret: a value after a keyword, a cloud access key id,
# and a hexadecimal number.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = (*SECRET_PATTERNS, "literal")

# How strongly a name's suffix indicates a secret. "token_url" and "password_file" do not match.
_NAME_WEIGHTS = {
    1.0: r"pass_?(word|wd|phrase)|secret|(api|access|private|secret|signing|encryption|master)_?key",
    0.9: r"token|credentials?|(^|_)(pwd|pass)",
    0.6: r"(^|_)(key|auth|authorization|salt)",
}
_SENSITIVE_NAME_PREFILTER = r"(?i)pass|secret|key|token|credential|pwd|auth|salt"

# Placeholders rather than real secrets: templates, masks, dummy values, URLs, paths and dotted names.
_PLACEHOLDER = r"(?i)\$\{|\{\{|^\$\w+$|\{\w*\}|^<.*>$|^%|x{4}|\*{3}|change_?me|example|placeholder|^your|^\w+://|^\.{0,2}/\w+/"
_VARIABLE = r"^[\pL_]++(\.[\w.]*+)?\W*$"

_MATCH_TYPE = pa.struct({**SPAN_FIELDS, "kind": pa.string()})
_FLOW_TYPE = pa.struct(
    {
        **SPAN_FIELDS,
        "quoted": pa.bool_(),
        "value": pa.string(),
        "hops": pa.int32(),
        "whole_length": pa.int32(),
        "name": pa.string(),
        "weight": pa.float64(),
    }
)


def find_secrets(
    docs: DataFrame, min_score: float = 0.5, column: str = "secrets"
) -> DataFrame:
    """Add ``column``: spans with a ``kind``, a ``score`` and the assigned variable's ``name``, sorted by position.

    ``SECRET_PATTERNS`` matches are always reported, with score 1. A literal is reported as kind ``literal`` if it
    scores at least ``min_score`` and no pattern match already covers it. Null and empty texts have no spans, long texts
    are not truncated, and duplicate rows are kept. All other columns are preserved, and empty input gives empty output.
    No shuffle is required.
    """
    matches = scan_text(
        "text",
        _match_secret_patterns,
        _MATCH_TYPE,
        "|".join(pattern for pattern, _ in SECRET_PATTERNS.values()),
    )
    flows = scan_text(
        "text", _find_sensitive_flows, _FLOW_TYPE, _SENSITIVE_NAME_PREFILTER
    )
    pattern_spans = F.transform(
        matches,
        lambda match: _span_struct(
            match, match.kind, F.lit(1.0), F.lit(None).cast("string")
        ),
    )
    literal_spans = F.transform(
        flows,
        lambda flow: _span_struct(
            flow, F.lit("literal"), literal_score(flow), flow["name"]
        ),
    )
    spans = F.concat(
        pattern_spans, F.filter(literal_spans, lambda span: span.score >= min_score)
    )
    return docs.withColumn(column, sort_spans(spans, KINDS))


def literal_score(flow: Column) -> Column:
    """Score a literal from 0 to 1: the name's weight, reduced per hop and for short, simple or prose-like values."""
    num_classes = sum(
        flow.value.rlike(pattern).cast("int")
        for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\pL\pN\s]")
    )
    length_factor = F.least(flow.whole_length / 8, F.lit(1.0)) ** 2
    prose_factor = F.when(flow.value.rlike(r"\s\S+\s"), 0.6).otherwise(1.0)
    is_placeholder = flow.value.rlike(_PLACEHOLDER) | (
        ~flow.quoted & flow.value.rlike(_VARIABLE)
    )
    score = (
        flow.weight
        * length_factor
        * prose_factor
        * F.least(0.3 + 0.25 * num_classes, F.lit(1.0))
        * F.pow(0.97, flow.hops)
    )
    return F.when(is_placeholder | (F.length(flow.value) < 3), 0.0).otherwise(score)


def name_weight(name: str) -> float:
    """Return a name's sensitivity weight, in any naming style: ``dbPassword``, ``DB_PASSWORD``, ``db.password``."""
    normalized = (
        re.sub(r"(?<=[a-z])(?=[A-Z])|[.-]", "_", name).lower().rstrip("_0123456789")
    )
    return next(
        (
            weight
            for weight, suffix in _NAME_WEIGHTS.items()
            if re.search(f"(?:{suffix})$", normalized)
        ),
        0.0,
    )


def _span_struct(span: Column, kind: Column, score: Column, name: Column) -> Column:
    fields = {
        "start": span.start,
        "end": span.end,
        "kind": kind,
        "score": score,
        "name": name,
    }
    return F.struct(*(value.alias(field) for field, value in fields.items()))


def _match_secret_patterns(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            (*match.span(), kind) for match in matches if len(match[1]) >= min_length
        )


def _find_sensitive_flows(text: str) -> Iterator[tuple]:
    """Yield the literals that reach a sensitive name and are not covered by a ``SECRET_PATTERNS`` match."""
    assignments = lex_assignments(text)
    covered = bytearray(len(text))
    weights = {
        index: weight
        for index, assignment in enumerate(assignments)
        if (weight := name_weight(assignment.name))
    }
    for start, end, _ in _match_secret_patterns(text) if weights else ():
        covered[start:end] = b"\1" * (end - start)
    for target, literals in propagate_literals(
        assignments, sorted(weights, key=weights.get, reverse=True)
    ):
        total_length = sum(literal.end - literal.start for literal, _ in literals)
        for (start, end, quoted), hops in literals:
            if not all(covered[start:end]):
                yield start, end, quoted, text[
                    start:end
                ], hops, total_length, assignments[target].name, weights[target]
