"""PII detection by pattern bootstrapping from well-formed identifiers.

Well-formed emails, addresses, cards and phone numbers are the seeds. The words around a mention are
its context patterns, and patterns and identifiers form a bipartite graph. A pattern whose
identifiers are mostly of one kind propagates that label to its other identifiers, which propagate
it to their other patterns in the next round. For example, ``call me at +49 30 901820`` is evidence
that ``call me at 030/901821`` also contains a phone number.

Edges are deduplicated, so duplicate documents add no evidence.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.llm.columns import null_safe_lookup_join, temp_column_name
from dimtide.llm.identifiers import PII_KINDS, mentions, seed_spans
from dimtide.llm.tasks import make_row_udf
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize

_SPAN_SCHEMA = "kind string, start int, end int"
# Use decimals so that sums do not depend on aggregation order.
_SCORE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and identifiers.

    A pattern's confidence is the summed score of its identifiers of one kind, divided by its total
    identifier count plus the smoothing term ``doubt``. Seeds score 1. Any other identifier gets the
    confidence of its best pattern, provided that patterns reaching ``min_confidence`` account for
    at least ``min_share`` of either its mentions or its patterns. This excludes values such as
    dates, which appear in any context. The mention share does not drop as the corpus grows, and the
    pattern share does not drop when a signature repeats. Duplicate texts count once, and mentions
    with no adjacent word are not counted.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    min_share: float = 0.1

    def __post_init__(self) -> None:
        if self.rounds < 1 or not 0.5 < self.min_confidence <= 1:
            raise ValueError(
                "rounds must be positive and min_confidence above 0.5, at most 1"
            )


class BootstrapResult(NamedTuple):
    """The learned ``(pattern, kind, confidence)`` and ``(identifier, kind, score)`` rows."""

    patterns: DataFrame
    identifiers: DataFrame


def extract_mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``(text_hash, kind, start, end, identifier, patterns)`` rows. Only seeds have a kind."""
    return_type = (
        f"array<struct<{_SPAN_SCHEMA}, identifier long, patterns array<string>>>"
    )
    mentions_col = make_row_udf(docs.sparkSession, mentions, return_type)(text)
    mentions_by_doc = docs.select(
        F.xxhash64(text).alias("text_hash"), mentions_col.alias("mentions")
    )
    return materialize(mentions_by_doc.select("text_hash", F.inline("mentions")))


def _build_pattern_graph(occurrences: DataFrame, rules: BootstrapConfig) -> DataFrame:
    """Return edges with their pattern's support, dropping patterns too rare to reach ``min_confidence``."""
    edges = materialize(occurrences.select("identifier", "pattern").distinct())
    pattern_support = edges.groupBy("pattern").agg(F.count("*").alias("support"))
    max_confidence = (F.col("support") / (F.col("support") + rules.doubt)).cast(
        _SCORE_TYPE
    )
    candidate_patterns = pattern_support.where(max_confidence >= rules.min_confidence)
    return materialize(lookup(edges, candidate_patterns, ["pattern"], "inner"))


def _usage_counts() -> Column:
    """Count the distinct ``mentions`` and ``patterns`` in a group of occurrences."""
    mention_count = F.count_distinct("text_hash", "start")
    pattern_count = F.count_distinct("pattern")
    return F.struct(mention_count.alias("mentions"), pattern_count.alias("patterns"))


def _score_patterns(
    graph: DataFrame, known_identifiers: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    confidence = (F.sum("score") / (F.max("support") + rules.doubt)).cast(_SCORE_TYPE)
    grouped_edges = lookup(graph, known_identifiers, ["identifier"], "inner").groupBy(
        "pattern", "kind"
    )
    scored = grouped_edges.agg(confidence.alias("confidence"))
    return scored.where(F.col("confidence") >= rules.min_confidence)


def _score_identifiers(
    occurrences: DataFrame,
    totals: DataFrame,
    patterns: DataFrame,
    rules: BootstrapConfig,
) -> DataFrame:
    best_match = F.max(F.struct("confidence", "kind"))
    grouped_matches = lookup(occurrences, patterns, ["pattern"], "inner").groupBy(
        "identifier"
    )
    candidates = grouped_matches.agg(
        best_match.alias("best"), _usage_counts().alias("trusted")
    )
    shares = (
        F.col("trusted")[field] / F.col("total")[field]
        for field in ("mentions", "patterns")
    )
    return (
        candidates.join(totals, "identifier")
        .where(F.greatest(*shares) >= rules.min_share)
        .select("identifier", "best.kind", F.col("best.confidence").alias("score"))
    )


def bootstrap_patterns(
    mentions_df: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> BootstrapResult:
    """Score the graph built from :func:`extract_mentions` until convergence or the round limit."""
    occurrences = mentions_df.select(
        "identifier", "text_hash", "start", F.explode("patterns").alias("pattern")
    )
    graph = _build_pattern_graph(occurrences, rules)
    totals = materialize(
        occurrences.groupBy("identifier").agg(_usage_counts().alias("total"))
    )
    seeds = mentions_df.where(F.col("kind").isNotNull()).groupBy("identifier")
    seed_score = F.lit(1).cast(_SCORE_TYPE).alias("score")
    seeds = materialize(seeds.agg(F.min("kind").alias("kind"), seed_score))
    known_identifiers, total_score = seeds, None
    for _ in range(rules.rounds):
        patterns = materialize(_score_patterns(graph, known_identifiers, rules))
        scored_identifiers = _score_identifiers(occurrences, totals, patterns, rules)
        learned_identifiers = materialize(
            lookup(scored_identifiers, seeds, ["identifier"], "anti")
        )
        previous_score = total_score
        total_score = learned_identifiers.agg(F.sum("score")).first()[0]
        if total_score == previous_score:
            break
        known_identifiers = seeds.unionByName(learned_identifiers)
    return BootstrapResult(patterns, learned_identifiers)


def _find_learned_spans(
    mentions_df: DataFrame, identifiers: DataFrame, output_col: str
) -> DataFrame:
    def to_output_span(span: Column) -> Column:
        kind = F.concat(F.lit("like_"), span.kind)
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    sortable_span = F.struct(
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), "kind", "start", "end"
    )
    matches = lookup(mentions_df.drop("kind"), identifiers, ["identifier"], "inner")
    spans = F.transform(F.sort_array(F.collect_set(sortable_span)), to_output_span)
    return materialize(matches.groupBy("text_hash").agg(spans.alias(output_col)))


def find_pii(
    docs: DataFrame,
    text: str = "text",
    *,
    rules: BootstrapConfig = BootstrapConfig(),
    into: str = "personal",
) -> DataFrame:
    """Add the column ``into`` with the ``(kind, start, end)`` of each PII mention, in code points.

    Seeds come first, ordered by :data:`PII_KINDS` and then by start offset. Mentions of learned
    identifiers follow in the same order, labelled ``like_email``, ``like_phone`` and so on.

    Null and empty texts have no spans, and long texts are scanned in full. Identical texts get
    identical spans, regardless of other columns. If an identifier ties between two kinds, the
    alphabetically later one is used. Empty input returns an empty DataFrame.
    """
    mentions_df = extract_mentions(docs, text)
    temp_col = temp_column_name()
    learned_spans = _find_learned_spans(
        mentions_df, bootstrap_patterns(mentions_df, rules).identifiers, temp_col
    )
    seeds = make_row_udf(
        docs.sparkSession, seed_spans, f"array<struct<{_SPAN_SCHEMA}>>"
    )(text)
    joined = null_safe_lookup_join(
        docs.withColumn(into, seeds), learned_spans, {"text_hash": F.xxhash64(text)}
    )
    return joined.withColumn(
        into, F.concat(into, F.coalesce(temp_col, F.array()))
    ).drop(temp_col)


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += [
                text[offset : span["start"]],
                f"<{span['kind'].removeprefix('like_').upper()}>",
            ]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])


def redact_pii(
    docs: DataFrame, text: str = "text", *, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with tags such as ``<EMAIL>``.

    Overlapping spans are merged into one tag, taken from the earliest span and then the longest. No
    rows are dropped, and texts without PII, including null and empty ones, are unchanged.
    """
    spans_col = temp_column_name()
    annotated = find_pii(docs, text, rules=rules, into=spans_col)
    affected_text = F.when(F.size(spans_col) > 0, F.col(text))
    masked_text = make_row_udf(docs.sparkSession, _mask_spans, "string")(
        affected_text, spans_col
    )
    return annotated.withColumn(text, F.coalesce(masked_text, text)).drop(spans_col)
