"""Convert email and forum messages to chat transcripts by linking quotes to their sources."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.llm.quoting import parse_message
from dimtide.llm.tasks import make_row_udf
from dimtide.plans.joins import lookup, semi_join
from dimtide.plans.ordered import order_by_key, max_before, position
from dimtide.plans.scratch import materialize

CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
"""ChatML template for one turn, formatted with a role and its text."""

_PARSED_MESSAGE_SCHEMA = (
    "struct<text string, passages array<struct<level int, passage long, weight int>>>"
)
_QUOTE_KEY_COLUMNS = ("message_id", "level")


def _parse_messages(messages: DataFrame, within: Sequence[str]) -> DataFrame:
    parsed = make_row_udf(messages.sparkSession, parse_message, _PARSED_MESSAGE_SCHEMA)(
        "text"
    )
    scope = F.xxhash64(F.lit(0), *within).alias("scope")
    valid_messages = messages.dropna(subset="message_id").select(
        "message_id",
        F.struct("sent", "role", scope, parsed.alias("parsed")).alias("all"),
    )
    deduplicated = valid_messages.groupBy("message_id").agg(F.min("all").alias("all"))
    return materialize(
        deduplicated.select("message_id", "all.*")
        .select("*", "parsed.*")
        .drop("parsed")
    )


def _explode_passages(parsed: DataFrame) -> DataFrame:
    passages = parsed.select("scope", "sent", "message_id", F.inline("passages"))
    derived_cols = {
        "passage": F.xxhash64("scope", "passage"),
        "own": F.col("level") == 0,
    }
    return passages.withColumns(derived_cols).drop("scope")


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to the latest earlier message that contains it unquoted.

    An as-of join avoids a many-to-many explosion on common passages. ``quoted`` is the total weight
    of the quote, and ``disputed`` is true if its passages match different source messages.
    """
    ordered = order_by_key(
        passages, ["passage"], ["sent", "message_id", "own", "level"]
    )
    source_message = F.when(F.col("own"), F.struct("sent", "message_id"))
    joined = ordered.add(source=max_before(source_message)).rows
    source_id = F.col("source.message_id")
    quote_window = Window.partitionBy(*_QUOTE_KEY_COLUMNS)
    sources = joined.where(~F.col("own")).select(
        *_QUOTE_KEY_COLUMNS,
        "sent",
        "passage",
        "weight",
        source_id.alias("parent_id"),
        F.sum("weight").over(quote_window).alias("quoted"),
        (
            F.min(source_id).over(quote_window) != F.max(source_id).over(quote_window)
        ).alias("disputed"),
    )
    return materialize(sources.dropna(subset="parent_id"))


def _aggregate_source_votes(sources: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = sources.groupBy(*_QUOTE_KEY_COLUMNS, "quoted", "parent_id", *extra_keys)
    return grouped.agg(F.sum("weight").alias("weight"))


def _resolve_ambiguous_sources(
    ambiguous: DataFrame, passages: DataFrame, min_share: float
) -> DataFrame:
    """Score the sources of ambiguous quotes by the total weight of the quoted passages each wrote.

    The latest sources are scored first. Any source that outscores them must contain one of the
    rarer passages, because the others do not carry enough weight. Only those rarer passages are
    therefore joined to all of their sources (prefix filtering).
    """
    sort_key = F.struct("sent", "message_id")
    originals = semi_join(passages.where("own"), ambiguous, ["passage"])
    originals = materialize(
        originals.select("passage", "message_id", sort_key).toDF(
            "passage", "parent_id", "at"
        )
    )
    quotes = ambiguous.drop("parent_id")

    def score_candidates(candidates: DataFrame) -> DataFrame:
        pairs = (
            candidates.select(*_QUOTE_KEY_COLUMNS, "parent_id")
            .distinct()
            .join(quotes, [*_QUOTE_KEY_COLUMNS])
        )
        return _aggregate_source_votes(
            lookup(pairs, originals, ["parent_id", "passage"], "inner"), "at"
        )

    initial_votes = materialize(score_candidates(ambiguous).drop("at"))
    max_weights = initial_votes.groupBy(*_QUOTE_KEY_COLUMNS).agg(
        F.max("weight").alias("lead")
    )
    with_counts = lookup(
        quotes, originals.groupBy("passage").count(), ["passage"], "inner"
    )
    frequency_window = Window.partitionBy(*_QUOTE_KEY_COLUMNS).orderBy(
        F.desc("count"), "passage"
    )
    cumulative_weights = with_counts.withColumn(
        "reach", F.sum("weight").over(frequency_window)
    )
    can_outscore = (F.col("reach") > F.col("lead")) & (
        F.col("reach") / F.col("quoted") >= min_share
    )
    rare_passages = cumulative_weights.join(max_weights, [*_QUOTE_KEY_COLUMNS]).where(
        can_outscore
    )
    extra_votes = score_candidates(
        rare_passages.join(originals, "passage").where(F.col("at") < sort_key)
    )
    higher_votes = (
        extra_votes.join(max_weights, [*_QUOTE_KEY_COLUMNS])
        .where("weight > lead")
        .groupBy(*_QUOTE_KEY_COLUMNS, "quoted")
    )
    best_votes = higher_votes.agg(
        F.max(F.struct("weight", "at", "parent_id")).alias("best")
    )
    return initial_votes.unionByName(
        best_votes.select(
            *_QUOTE_KEY_COLUMNS, "quoted", "best.parent_id", "best.weight"
        )
    )


def _find_parents(passages: DataFrame, min_share: float) -> DataFrame:
    """Return each reply's top source at the shallowest quote level where one meets ``min_share``."""
    sources = _find_quote_sources(passages)
    votes = _aggregate_source_votes(sources.where("NOT disputed"))
    ambiguous = sources.where("disputed")
    if not ambiguous.isEmpty():
        votes = votes.unionByName(
            _resolve_ambiguous_sources(ambiguous, passages, min_share)
        )
    candidates = votes.where(F.col("weight") / F.col("quoted") >= min_share)
    best_candidate = F.min(F.struct("level", -F.col("weight"), "parent_id"))
    return materialize(
        candidates.groupBy("message_id").agg(
            best_candidate.parent_id.alias("parent_id")
        )
    )


def _add_root_and_depth(parents: DataFrame) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` by pointer doubling.

    A reply leaves the loop once its root is resolved, so only deep replies need many iterations.
    """
    initial_cols = {
        "root": F.col("parent_id"),
        "depth": F.lit(1).cast("long"),
        "arrived": F.lit(False),
    }
    update_cols = {
        "root": F.coalesce("further", "root"),
        "depth": F.col("depth") + F.zeroifnull("more"),
        "arrived": F.coalesce("is_final", F.lit(True)),
    }
    pending = parents.withColumns(initial_cols)
    resolved = []
    while True:
        all_replies = reduce(DataFrame.union, resolved, pending)
        if pending.isEmpty():
            return all_replies.drop("arrived")
        ancestors = all_replies.drop("parent_id").toDF(
            "root", "further", "more", "is_final"
        )
        updated = (
            lookup(pending, ancestors, ["root"])
            .withColumns(update_cols)
            .select(pending.columns)
        )
        updated = materialize(updated)
        resolved.append(updated.where("arrived"))
        pending = updated.where("NOT arrived")


def link_replies(
    messages: DataFrame, within: Sequence[str] = (), *, min_share: float = 0.4
) -> DataFrame:
    """Group ``(message_id, sent, role, text)`` rows into conversations and strip quoted text.

    A message's parent is the source of most of its first quote level. If that source is missing,
    the next level is used to find an older one. A source must account for ``min_share`` of a level,
    be earlier by ``sent`` and then by id, and match on the ``within`` columns, such as a mailing list.

    Adds ``parent_id``, ``depth``, ``conversation_id`` (the id of the root message) and a 1-based
    ``position`` ordered by depth, ``sent`` and id. Other columns are not returned.

    Null text is treated as empty and a null ``sent`` sorts first. Rows with a null id are dropped,
    and rows are deduplicated by id, keeping the earliest. Long texts are read in full. Ties between
    sources go to the minimum id among the latest sources of the quoted sentences, or otherwise to
    the latest source. Empty input produces empty output.
    """
    parsed = _parse_messages(messages, within)
    ancestry = _add_root_and_depth(_find_parents(_explode_passages(parsed), min_share))
    threaded = lookup(
        parsed.select("message_id", "sent"), ancestry, ["message_id"]
    ).select(
        F.coalesce("root", "message_id").alias("conversation_id"),
        "message_id",
        "parent_id",
        F.zeroifnull("depth").alias("depth"),
        "sent",
    )
    ordered = order_by_key(
        materialize(threaded), ["conversation_id"], ["depth", "sent", "message_id"]
    )
    numbered = ordered.add(position=position()).rows
    return numbered.join(parsed.select("message_id", "role", "text"), "message_id")


def format_chats(
    linked: DataFrame, *, max_turns: int = 256, turn: str = CHAT_TURN_TEMPLATE
) -> DataFrame:
    """Build ``(conversation_id, part, turns, chat)`` rows from the output of :func:`link_replies`.

    ``turns`` lists each message's ``message_id``, ``parent_id`` and ``sent``, and ``chat`` is the
    transcript, in which a null role defaults to ``user``. Conversations are split into parts of at
    most ``max_turns`` messages, numbered from 0. Control tokens such as ``<|im_end|>`` in a role or
    text are escaped as ``<| im_end |>``, so a message cannot inject a turn.
    """

    def extract_metadata(message: Column) -> Column:
        return message.dropFields("position", "said")

    fields = F.coalesce("role", F.lit("user")), F.col("text")
    escaped_fields = (
        F.regexp_replace(field, r"<\|(\w+)\|>", "<| $1 |>") for field in fields
    )
    formatted_turn = F.format_string(turn, *escaped_fields).alias("said")
    message = F.struct("position", "message_id", "parent_id", "sent", formatted_turn)
    part = F.floor((F.col("position") - 1) / max_turns).alias("part")
    sorted_messages = F.sort_array(F.collect_list(message))
    parts = linked.groupBy("conversation_id", part).agg(sorted_messages.alias("all"))
    return parts.select(
        "conversation_id",
        "part",
        F.transform("all", extract_metadata).alias("turns"),
        F.array_join("all.said", "").alias("chat"),
    )
