"""Reconstruct conversations from quoted text and format them as chats with the quotes removed.

Mail and forum archives often lack reliable reply headers, but a reply quotes its parent with a `>`
prefix and its grandparent with `>>`. Each quote level is split into normalised passages, which are
joined by hash to the unquoted passages of other messages.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    get,
    inline,
    lead,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sendscope.llm.batches import add_text_columns
from sendscope.operators.joins import lookup_join
from sendscope.operators.metrics import union_all
from sendscope.operators.running import running_total
from sendscope.session import eager_shuffle_cleanup
from sendscope.sources.scratch import ScratchDir, materialize

CHAT_TEMPLATE = "<|%s|>\n%s\n"
UNKNOWN_ROLE = "unknown"

# Maximum number of words in an author name in an attribution line.
NAME_WORDS = 5

_QUOTE_MARKS = re.compile(r"[ \t]*>[> \t]*|")
_CODE_FENCE = re.compile(r"\s*(?:```+[^`]*|~~~.*)")
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"

# Verbs that mail clients use in attribution lines, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b")

_LEVELS_TYPE = pa.list_(
    pa.struct({"depth": pa.int32(), "text": pa.string(), "by": pa.string()})
)


def split_quote_levels(text: str | None) -> dict[int, str]:
    """Split text by quote depth, dropping attribution lines. Depth 0 is the unquoted text.

    Inside a fenced code block, `>` is treated as code rather than as a quote marker.
    """
    return _levels_and_attributions(text)[0]


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent using `message_id`, `sent_at`, `role` and `text`.

    Returns one row per message: `message_id`, `role`, the unquoted text as `body`, `parent_id`, the
    `quote_depth` at which the parent was matched, `conversation_id` and `turn`.

    The parent is the earlier message that covers the largest share, and at least half, of the
    shallowest quote level. If none qualifies, the next level is tried, so a missing message does
    not break the thread. Matching ignores case, punctuation and line wrapping, unless a level has
    no letters or digits.

    If several messages match the quoted text in full, prefer the one that also matches the next
    quote level, then one whose `role` appears in the attribution line, then the latest. A partial
    quote resolves to the earliest text that covers most of it, and then to the attributed or latest
    message with that text. The first reply to a message continues its conversation; each later
    reply starts a new one with its own id as `conversation_id`.

    Messages are ordered by `sent_at` (nulls first), then maximum quote depth, then id, so links
    never form a cycle. Null text produces an empty body. Rows with a null id are dropped, and
    duplicate ids are deduplicated to the latest row. Other columns are ignored, and empty input
    returns an empty result.
    """
    valid_df = messages.select("message_id", "sent_at", "role", "text").dropna(
        subset="message_id"
    )
    column_types = {
        "body": "string",
        "levels": "array<struct<depth int, text string, by string>>",
    }
    max_depth = array_max("levels.depth").alias("nesting")
    with ScratchDir(messages.sparkSession) as scratch, eager_shuffle_cleanup(
        messages.sparkSession
    ):
        # Materialize only the hashes and sizes of quoted passages, not their text.
        parsed_df = scratch.materialize(
            add_text_columns(valid_df, _parse_messages, column_types)
            .withColumn("place", struct("sent_at", max_depth, "message_id"))
            .withColumn("levels", transform("levels", _normalise_level))
            .withColumn("levels", transform("levels", _hash_passages))
            .select("message_id", "place", "role", "body", "levels")
        )
        parsed_df = _deduplicate_by_id(parsed_df, scratch)
        levels = parsed_df.select("place", "role", inline("levels"))
        parents = scratch.materialize(_find_parents(levels, scratch))
        return materialize(
            parsed_df.select("message_id", "role", "body")
            .join(parents.drop("place"), "message_id", "left")
            .join(_compute_turn_depths(parents, scratch), "message_id", "left")
            .withColumn("conversation_id", coalesce("conversation_id", "message_id"))
            .fillna({"turn": 0})
        )


def format_conversations(
    linked_df: DataFrame, template: str = CHAT_TEMPLATE, turns_per_part: int = 64
) -> DataFrame:
    """Group the output of `link_replies` into chats, in reply order.

    Returns `conversation_id`, `part`, `message_ids`, `messages` (structs of `role` and `content`)
    and `text`, which concatenates the messages rendered with `template`. Long conversations are
    split into parts to bound row size. A conversation that branches off another starts with the
    parent message. Null roles become `unknown`.
    """
    branches = linked_df.filter("turn = 0 AND parent_id IS NOT NULL").selectExpr(
        "parent_id AS message_id", "conversation_id", "-1L AS turn"
    )
    branch_parents = lookup_join(
        branches, linked_df.select("message_id", "role", "body"), "message_id"
    )
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    message = struct(role.alias("role"), col("body").alias("content")).alias("message")
    part = expr(f"greatest(turn, 0) div {turns_per_part}").alias("part")
    lines = transform(
        "turns.message", lambda m: format_string(template, m.role, m.content)
    )
    return (
        linked_df.select(*branch_parents.columns)
        .union(branch_parents)
        .groupBy("conversation_id", part)
        .agg(
            sort_array(collect_list(struct("turn", "message_id", message))).alias(
                "turns"
            )
        )
        .select(
            "conversation_id",
            "part",
            col("turns.message_id").alias("message_ids"),
            col("turns.message").alias("messages"),
            array_join(lines, "").alias("text"),
        )
    )


def _parse_quote_lines(text: str) -> list[tuple[int, str]]:
    """Return each line's quote depth and content. Unclosed code fences are ignored."""
    raw_lines, lines, open_fences = re.split(r"\r\n?|\n", text), [], {}
    for line in raw_lines:
        prefix = _QUOTE_MARKS.match(line)[0]
        depth, content = prefix.count(">"), line[len(prefix) :]
        if open_fences and line.strip():
            open_fences = {
                level: index for level, index in open_fences.items() if level <= depth
            }
        if _CODE_FENCE.fullmatch(content):
            if (start := open_fences.pop(depth, None)) is None:
                open_fences[depth] = len(lines) + 1
            else:
                code_lines = (
                    raw_line.split(">", depth)[-1]
                    for raw_line in raw_lines[start : len(lines)]
                )
                lines[start:] = [
                    (depth, code.removeprefix(" " if depth else ""))
                    for code in code_lines
                ]
        lines.append((depth, content))
    return lines


def _levels_and_attributions(text: str | None) -> tuple[dict[int, str], dict[int, str]]:
    """Return the `split_quote_levels` result and the first attribution line for each depth."""
    levels = defaultdict(list)
    attributions = {}
    next_depth = 0
    for depth, content in reversed(_parse_quote_lines(text or "")):
        introduces_quote = next_depth > depth and content.rstrip().endswith(":")
        if introduces_quote and _ATTRIBUTION.search(content):
            attributions[next_depth] = content
        else:
            levels[depth].append(content)
        if content.strip():
            next_depth = depth
    joined = {
        depth: "\n".join(reversed(lines)) for depth, lines in sorted(levels.items())
    }
    cleaned = {
        depth: re.sub(r"\n{3,}", "\n\n", level) for depth, level in joined.items()
    }
    return {
        depth: level.strip("\n") for depth, level in cleaned.items() if level.strip()
    }, attributions


def _parse_messages(texts: pa.Array) -> pa.RecordBatch:
    bodies, level_rows = [], []
    for levels, attributions in map(_levels_and_attributions, texts.to_pylist()):
        bodies.append(levels.get(0, ""))
        level_rows.append(
            [
                (depth, level, attributions.get(depth, ""))
                for depth, level in levels.items()
            ]
        )
    return pa.record_batch(
        {
            "body": pa.array(bodies, pa.string()),
            "levels": pa.array(level_rows, _LEVELS_TYPE),
        }
    )


def _normalise_level(level: Column) -> Column:
    """Replace a level's `text` with `sentences`, lowercased and reduced to letters and digits.

    A level with no letters or digits becomes a single sentence of its non-whitespace characters.
    """
    delimited = regexp_replace(lower(level.text), r"[!?。！？]|\n\n", ".")
    sentences = split(regexp_replace(delimited, r"[^.\p{L}\p{N}]+", ""), r"\.")
    symbols = array(regexp_replace(level.text, r"\s+", ""))
    alnum_sentences = when(
        level.text.rlike(r"[\p{L}\p{N}]"), array_remove(sentences, "")
    )
    return level.withField("sentences", alnum_sentences.otherwise(symbols)).dropFields(
        "text"
    )


def _hash_passages(level: Column, position: Column) -> Column:
    """Convert one element of the normalised `levels` column to passage hashes with match weights.

    Sentence hashes match partial quotes. The full-level hash outweighs all sentences combined. The
    hash of the level plus the next deeper one outweighs both, because it distinguishes identical
    texts in different threads.
    """
    full_text = array_join(level.sentences, "")
    next_sentences = get("levels", position + 1).sentences
    size = length(full_text).cast("long")

    def make_passage(weight: Column, *parts: Column) -> Column:
        return struct(
            xxhash64(*parts).alias("passage"), weight.cast("long").alias("weight")
        )

    sentences = transform(
        level.sentences, lambda sentence: make_passage(length(sentence), sentence)
    )
    nested = when(
        next_sentences.isNotNull(),
        make_passage(4 * size, full_text, array_join(next_sentences, "")),
    )
    passages = concat(
        sentences, array_compact(array(make_passage(2 * size, full_text), nested))
    )
    fields = {"depth": level.depth, "by": level.by, "size": size, "passages": passages}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _deduplicate_by_id(parsed_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Keep the latest row per id. Ids are counted first so only duplicates' bodies are shuffled."""
    duplicate_ids = scratch.materialize(
        parsed_df.groupBy("message_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return parsed_df
    latest_df = (
        lookup_join(parsed_df, duplicate_ids, "message_id", "left_semi")
        .groupBy("message_id")
        .agg(
            F.max(struct("place.sent_at", "role", "body", "place", "levels")).alias(
                "row"
            )
        )
        .select("message_id", "row.*")
        .drop("sent_at")
    )
    unique_df = lookup_join(parsed_df, duplicate_ids, "message_id", "left_anti")
    return scratch.materialize(unique_df.unionByName(latest_df))


def _find_parents(levels: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find parents by matching full levels first, then resolving ambiguous or unmatched ones."""
    passages = levels.select("place", "role", "depth", "by", "size", inline("passages"))
    body_passages = passages.filter("depth = 0 AND weight > size")
    writers = scratch.materialize(
        passages.filter("depth = 0")
        .groupBy("passage")
        .agg(
            F.min("place").alias("writer"),
            count("*").alias("n_written"),
            expr("min(xxhash64(place)) != max(xxhash64(place)) AS is_shared"),
            expr("bool_or(weight > size) AS is_whole"),
        )
    )
    match_struct = "struct(-weight, weight, writer, passage, is_shared, is_whole)"
    level_matches = scratch.materialize(
        lookup_join(
            passages.filter("depth > 0 AND weight > size"), writers, "passage", "left"
        )
        .groupBy("place", "depth", "by")
        .agg(expr(f"min(if(writer < place, {match_struct}, NULL)) AS best"))
        .select("place", "depth", "by", "best.*")
    )
    is_excerpt = expr("is_shared AND NOT is_whole")
    matched_df = level_matches.filter(~is_excerpt)
    excerpts = level_matches.filter(is_excerpt)
    if not (unmatched_df := level_matches.filter("writer IS NULL")).isEmpty():
        excerpts = union_all(
            [excerpts, _find_earliest_sources(unmatched_df, levels, writers, scratch)]
        )
    if not excerpts.isEmpty():
        matched_df = union_all(
            [
                matched_df,
                _with_full_text_passage(excerpts, body_passages, writers, scratch),
            ]
        )
    candidates = matched_df.select("place", "depth", "writer", "weight")
    if not (ambiguous_df := matched_df.filter("is_shared")).isEmpty():
        candidates = candidates.union(
            _resolve_quoted_writers(ambiguous_df, body_passages, scratch)
        )
    return (
        candidates.groupBy("place")
        .agg(expr("min(struct(depth, -weight, writer)) AS best"))
        .selectExpr(
            "place",
            "place.message_id",
            "best.writer.message_id AS parent_id",
            "best.depth AS quote_depth",
        )
    )


def _find_earliest_sources(
    unmatched_df: DataFrame, levels: DataFrame, writers: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """For each unmatched level, find the earliest `writer` with the largest sentence overlap."""
    level_keys = ["place", "depth"]
    sentences = scratch.materialize(
        levels.filter("depth > 0")
        .join(unmatched_df, level_keys, "left_semi")
        .select(*level_keys, "size", inline("passages"))
        .filter("weight <= size")
        .groupBy(*level_keys, "size", "passage")
        .agg(F.sum("weight").alias("weight"))
    )
    quoted_sentences = lookup_join(sentences, writers, "passage").filter(
        "writer < place"
    )
    return scratch.materialize(
        _partial_matches(scratch.materialize(quoted_sentences), levels, scratch)
        .groupBy(*level_keys)
        .agg(
            F.max("weight").alias("weight"),
            expr("min(struct(-weight, writer)).writer writer"),
        )
        .join(unmatched_df.select(*level_keys, "by"), level_keys)
    )


def _with_full_text_passage(
    excerpts: DataFrame,
    body_passages: DataFrame,
    writers: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Set each excerpt's `passage` to the hash of its source's full body, which may be shared."""
    body_hashes = body_passages.filter("weight = 2 * size").select(
        "place.message_id", "passage"
    )
    sources = excerpts.select(
        "place", "depth", "by", "weight", "writer", "writer.message_id"
    )
    joined_df = scratch.materialize(
        lookup_join(sources, body_hashes, "message_id").drop("message_id")
    )
    shared_flags = writers.select("passage", "is_shared")
    return scratch.materialize(lookup_join(joined_df, shared_flags, "passage"))


def _resolve_quoted_writers(
    quotes: DataFrame, body_passages: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Match each quote to the latest earlier writer of its text, preferring attributed writers.

    This is an as-of join: writers and quotes are partitioned by passage and name, with an
    empty-name partition as the fallback. Each quote joins only to the preceding writer in its
    partition, which avoids comparing it with every writer.
    """
    words = regexp_extract_all(lower("by"), lit(r"[\p{L}\p{N}]+"), 0)

    def build_ngrams(_: Column, start: Column) -> Column:
        sizes = range(1, NAME_WORDS + 1)
        return array(
            *(array_join(F.slice("words", start + 1, size), "") for size in sizes)
        )

    def explode_names(df: DataFrame, names: Column, *extra_cols: str) -> DataFrame:
        name = explode(array_union(array_compact(names), array(lit("")))).alias("name")
        return df.select("passage", name, "place", "depth", *extra_cols)

    candidate_names = flatten(transform("words", build_ngrams))
    role = regexp_replace(lower(col("role").cast("string")), _NON_ALPHANUMERIC, "")
    quoted_passages = scratch.materialize(quotes.select("passage").distinct())
    events = union_all(
        [
            explode_names(quotes.withColumn("words", words), candidate_names, "weight"),
            explode_names(
                lookup_join(body_passages, quoted_passages, "passage", "left_semi"),
                array(role),
            ),
        ]
    )
    partition_cols = ["passage", "name"]
    order_cols = ["place", desc("depth")]
    is_writer = expr("int(depth = 0)")
    numbered_df = scratch.materialize(
        running_total(
            scratch.materialize(events), partition_cols, order_cols, is_writer, "number"
        )
    )
    writers = numbered_df.filter("depth = 0").selectExpr(
        *partition_cols, "number", "place AS writer"
    )
    return (
        lookup_join(
            numbered_df.filter("depth > 0 AND number > 0"),
            writers,
            [*partition_cols, "number"],
        )
        .groupBy("place", "depth")
        .agg(expr("max(struct(length(name), writer)).writer"), F.max("weight") + 1)
    )


def _partial_matches(
    quoted_sentences: DataFrame, levels: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each level's candidate sources and overlap weights, always including the best match.

    Candidates are pruned by prefix filtering. The best match must cover at least half of the level,
    and at least as much as the first writer of the level's rarest sentence. Going from the rarest
    sentence to the most frequent, candidates are generated only while the remaining weight meets
    both bounds. Each candidate is then scored against all the sentences.
    """
    level_keys = ["place", "depth"]
    passage_index = scratch.materialize(
        levels.filter("depth = 0")
        .groupBy(array_distinct("passages.passage").alias("passages"))
        .agg(F.min("place").alias("writer"))
        .select(explode("passages").alias("passage"), "writer")
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        return (
            candidates.select(*level_keys, "writer")
            .distinct()
            .join(quoted_sentences.drop("writer"), level_keys)
            .join(passage_index, ["passage", "writer"], "left_semi")
            .groupBy(*level_keys, "size", "writer")
            .agg(F.sum("weight").alias("weight"))
        )

    frequency_window = Window.partitionBy(*level_keys).orderBy(
        desc("n_written"), "passage"
    )
    ranked_df = scratch.materialize(
        quoted_sentences.withColumn(
            "rest", F.sum("weight").over(frequency_window)
        ).withColumn("is_rarest", lead("passage").over(frequency_window).isNull())
    )
    lower_bounds = score_candidates(ranked_df.filter("is_rarest")).selectExpr(
        *level_keys, "weight AS floor"
    )
    prefix_df = scratch.materialize(
        ranked_df.join(lower_bounds, level_keys).filter(
            "rest >= floor AND 2 * rest >= size"
        )
    )
    # A message matching only the most frequent sentence cannot outrank its first writer.
    first_writers = prefix_df.filter("rest = weight")
    other_writers = (
        prefix_df.filter("rest > weight").drop("writer").join(passage_index, "passage")
    )
    candidates = first_writers.unionByName(other_writers.filter("writer < place"))
    return (
        score_candidates(candidates)
        .filter("2 * weight >= size")
        .select(*level_keys, "writer", "weight")
    )


def _compute_turn_depths(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute each first reply's distance from the head of its chain by pointer doubling."""
    chains = scratch.materialize(
        parents.groupBy(col("parent_id").alias("conversation_id"))
        .agg(F.min("place").message_id.alias("message_id"))
        .selectExpr("message_id", "conversation_id", "1L AS turn", "false AS at_head")
    )
    while not chains.filter("NOT at_head").isEmpty():
        ancestors = chains.toDF(
            "conversation_id", "further", "further_turns", "further_at_head"
        )
        updated_chains = (
            chains.filter("NOT at_head")
            .join(ancestors, "conversation_id", "left")
            .selectExpr(
                "message_id",
                "coalesce(further, conversation_id)",
                "turn + coalesce(further_turns, 0)",
                "coalesce(further_at_head, true)",
            )
        )
        chains = scratch.materialize(chains.filter("at_head").union(updated_chains))
    return chains.drop("at_head")
