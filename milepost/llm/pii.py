"""PII detection using bootstrapped contextual extraction (based on Brin 1998; Agichtein and Gravano 2000).

Fixed-format identifiers are the *seeds*. The words around each seed or candidate identifier form its *patterns*,
such as ``call me on _``. Patterns and distinct strings, the *instances*, form a bipartite graph that Spark scores
iteratively: a pattern's confidence reflects the fraction of its instances known to be of one kind, and a trusted
pattern propagates that kind to its other instances, which may in turn make more patterns trusted.
"""

import logging
import re
from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.identifiers import (
    KINDS,
    IDENTIFIER_PREFILTER,
    find_candidate_spans,
    find_seed_spans,
)
from milepost.llm.spans import SPAN_FIELDS, sort_spans, scan_text
from milepost.llm.tables import (
    DOCUMENT_KEYS,
    document_keys,
    store,
    stored,
    join_findings,
)
from milepost.operators.skew import join_many_to_one
from milepost.workspace import IterationState

_log = logging.getLogger(__name__)

_MENTION_TYPE = pa.struct(
    {
        **SPAN_FIELDS,
        "kind": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_CONTEXT_TOKEN = re.compile(r"[^\W_]+|[^\w\s]")
_CONTEXT_CHARACTERS = 64

# The z-score for a 99% confidence interval. A pattern needs about seven seeds before it can be trusted.
_WILSON_Z = 2.58
_CONVERGENCE_TOLERANCE = 0.01


def find_personal_data(
    docs: DataFrame,
    iterations: int | None = None,
    min_confidence: float = 0.5,
    column: str = "personal_data",
) -> DataFrame:
    """Add ``column``, an array of PII spans in text order, each with a ``kind``, ``confidence`` and ``learned`` flag.

    Seeds are always included, with confidence 1; a learned span never overlaps one. Null and empty texts have no spans,
    and long ones are not truncated. Duplicate rows are preserved, but each instance counts only once in scoring.
    Other columns pass through regardless of name, and empty input gives empty output. Bootstrapping runs until
    convergence; if an ``iterations`` limit is given and reached first, a warning is logged.
    """
    spans = _spans_by_document(docs, iterations, min_confidence).withColumnRenamed(
        "spans", column
    )
    return join_findings(docs, spans).withColumn(column, F.coalesce(column, F.array()))


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention. Candidates have a null ``kind``; values are kept only as hashes."""
    scanned = docs.select(
        *document_keys(),
        scan_text("text", _iter_mentions, _MENTION_TYPE, IDENTIFIER_PREFILTER).alias(
            "found"
        ),
    )
    # A plain inline would make Spark scan each text twice, once to filter out those without a mention.
    mentions = scanned.select(*DOCUMENT_KEYS, F.inline_outer("found")).filter(
        "start IS NOT NULL"
    )
    return mentions.withColumn("instance", F.xxhash64("value")).drop("value")


def bootstrap(
    mentions: DataFrame, iterations: int | None, min_confidence: float
) -> DataFrame:
    """Return each seed or learned ``instance`` with its ``kind`` and ``confidence``.

    An instance takes the confidence of its best pattern; ties between kinds are broken by name. Confidences never
    decrease and are bounded by 1, so the loop converges even without an ``iterations`` limit.
    """
    edges = store(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct(),
        "graph",
    )
    seeds = mentions.filter("kind IS NOT NULL").selectExpr(
        "instance", "kind", "1D AS confidence"
    )
    instance_state = IterationState("instances")
    pattern_state = IterationState("patterns")
    labeled = instance_state.advance(_select_best_matches(seeds))
    total_confidence = labeled.count()
    for _ in islice(count(), iterations):
        trusted = pattern_state.advance(
            score_patterns(edges, labeled).filter(F.col("confidence") >= min_confidence)
        )
        matches = join_many_to_one(edges, trusted, ["pattern"]).drop("pattern")
        labeled = instance_state.advance(
            _select_best_matches(labeled.unionByName(matches))
        )
        prev_total = total_confidence
        total_confidence = labeled.agg(F.sum("confidence")).first()[0] or 0
        if total_confidence - prev_total < _CONVERGENCE_TOLERANCE:
            break
    else:
        _log.warning(
            "Bootstrapping stopped at its limit of %d iterations, so identifiers may be missed",
            iterations,
        )
    return labeled


def score_patterns(edges: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its best-supported ``kind`` and its ``confidence``.

    The score is the Wilson lower bound on the fraction of its instances of that kind, weighted by their confidence.
    """
    support = [
        F.struct(F.sum(F.expr(f"if(kind = '{kind}', confidence, 0)")), F.lit(kind))
        for kind in KINDS
    ]
    pattern_stats = join_many_to_one(edges, labeled, ["instance"], "left").groupBy(
        "pattern"
    )
    top_kind = F.greatest(*support).cast("struct<hits double, kind string>")
    pattern_stats = pattern_stats.agg(F.count("*").alias("n"), top_kind.alias("top"))
    margin = f"{_WILSON_Z} * sqrt(top.hits * greatest(1 - top.hits / n, 0) + {_WILSON_Z**2 / 4})"
    lower_bound = f"(top.hits + {_WILSON_Z**2 / 2} - {margin}) / (n + {_WILSON_Z**2}D)"
    return pattern_stats.selectExpr(
        "pattern", "top.kind", f"{lower_bound} AS confidence"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind"))
    return (
        matches.groupBy("instance").agg(best.alias("best")).select("instance", "best.*")
    )


@stored
def _spans_by_document(
    docs: DataFrame, iterations: int | None, min_confidence: float
) -> DataFrame:
    mentions = store(extract_mentions(docs), "mentions")
    labeled = bootstrap(mentions, iterations, min_confidence)
    seeds = mentions.filter("kind IS NOT NULL").withColumns(
        {"confidence": F.lit(1.0), "learned": F.lit(False)}
    )
    learned = join_many_to_one(
        mentions.filter("kind IS NULL").drop("kind"), labeled, ["instance"]
    )
    spans = F.collect_set(F.struct("start", "end", "kind", "confidence", "learned"))
    pii_mentions = seeds.unionByName(learned.withColumn("learned", F.lit(True)))
    return pii_mentions.groupBy(*DOCUMENT_KEYS).agg(
        sort_spans(spans, KINDS).alias("spans")
    )


def _iter_mentions(text: str) -> Iterator[tuple]:
    seeds = list(find_seed_spans(text))
    seed_mask = bytearray(len(text))
    for start, end, _ in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    candidates = [
        (start, end, None)
        for start, end in find_candidate_spans(text)
        if not any(seed_mask[start:end])
    ]
    for start, end, kind in seeds + candidates:
        yield start, end, kind, text[start:end], _extract_context_patterns(
            text, start, end
        )


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the 1, 2 and 3 tokens before a span and from one on each side, keeping those with a word."""
    before = _CONTEXT_TOKEN.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
    )
    after = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    contexts = [
        *([*before[-length:], "_"] for length in (1, 2, 3)),
        [*before[-1:], "_", *after[:1]],
    ]
    return sorted(
        {" ".join(tokens) for tokens in contexts if any(map(str.isalpha, tokens))}
    )
