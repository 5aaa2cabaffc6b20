"""Reconstruct reply threads from quoted text using only DataFrame functions.

Quoted sentences are hashed and joined to the message they first appeared in, which identifies each
message's parent. The reply trees are then ordered depth-first by list ranking their Euler tours, so
no task holds a whole conversation, regardless of its depth or fan-out. Messages are parsed
map-side: quoted text is only ever stored or shuffled as hashes.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stopflow.functions.columns import let
from stopflow.scaling import ROWS_PER_TASK, summary
from stopflow.storage import materialize

_QUOTE_MARKERS = r"^[ \t>]*>"
_QUOTED_LINE = r"(?md)^[ \t]*+>.*+\n?"
_ATTRIBUTION = (
    r"(?md)^.{1,300} (?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t\r]*\n(?=\s*+>)"
)
_SENTENCE_END = r"[.!?]\s|\n[ \t\r]*+\n"

_SIBLING_KEYS = ("conversation", "parent_node")

# Turns per sibling sort bucket, and the number of hash bits used to split a skewed turn.
_TURNS_PER_PERIOD, _TIE_BITS = 128, 12


def split_quote_blocks(text: Column) -> Column:
    """Group consecutive lines by ``>`` count into structs of ``level`` and unprefixed ``body``."""

    def parse_line(raw_line: Column) -> Column:
        markers = F.translate(F.regexp_extract(raw_line, _QUOTE_MARKERS, 0), " \t", "")
        body = F.regexp_replace(raw_line, _QUOTE_MARKERS, "")
        return F.struct(F.length(markers).alias("level"), body.alias("body"))

    def group_lines(lines: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(lines, index)["level"].eqNullSafe(
                F.get(lines, index - 1)["level"]
            )

        def build_block(start: Column, end: Column) -> Column:
            body = F.array_join(F.slice(lines, start + 1, end - start)["body"], "\n")
            return F.struct(lines[start]["level"].alias("level"), body.alias("body"))

        def split_at(bounds: Column) -> Column:
            n_blocks = F.size(bounds) - 1
            return F.zip_with(
                F.slice(bounds, 1, n_blocks), F.slice(bounds, 2, n_blocks), build_block
            )

        return let(F.filter(F.sequence(F.lit(0), F.size(lines)), is_boundary), split_at)

    return let(F.transform(F.split(text, "\n"), parse_line), group_lines)


def _strip_quotes(text: Column) -> Column:
    unquoted = F.btrim(F.regexp_replace(text, _QUOTED_LINE, ""), F.lit(" \t\r\n"))
    return F.when(text.rlike(_QUOTED_LINE), unquoted).otherwise(text)


def _extract_passages(text: Column) -> Column:
    """Hash each sentence, ignoring case, whitespace and punctuation; keep its quote ``level``."""

    def normalize(sentence: Column) -> Column:
        # Most removed characters are spaces, and a literal replace is much cheaper than a regex.
        return F.regexp_replace(
            F.replace(sentence, F.lit(" ")), r"[^a-z\p{L}\p{N}]++", ""
        )

    def hash_block_sentences(block: Column) -> Column:
        def hash_sentence(normalized: Column) -> Column:
            passage_hash = F.xxhash64(normalized)
            weight = F.octet_length(normalized)
            return F.struct(
                block["level"].alias("level"),
                passage_hash.alias("passage"),
                weight.alias("weight"),
            )

        sentences = F.transform(
            F.split(F.lower(block["body"]), _SENTENCE_END), normalize
        )
        return F.transform(F.array_remove(sentences, ""), hash_sentence)

    return F.flatten(F.transform(split_quote_blocks(text), hash_block_sentences))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract unquoted ``text`` and ``passages``, with a unique, time-ordered ``message`` key."""
    turn = F.col("turn").cast("long")
    message_key = F.struct(
        turn.isNull().alias("undated"),
        F.zeroifnull(turn).alias("time"),
        F.xxhash64("text", "role").alias("tie"),
        F.monotonically_increasing_id().alias("node"),
    )

    def parse_text(text: Column) -> Column:
        return F.struct(
            _strip_quotes(text).alias("text"), _extract_passages(text).alias("passages")
        )

    cleaned_text = F.when(
        F.col("text").contains(">"), F.regexp_replace("text", _ATTRIBUTION, "")
    )
    return messages.select(
        F.struct("conv_id").alias("conversation"),
        message_key.alias("message"),
        "turn",
        "role",
        let(F.coalesce(cleaned_text, "text", F.lit("")), parse_text).alias("parts"),
    ).select("conversation", "message", "message.node", "turn", "role", "parts.*")


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Return each quoting message's ``parent`` and its counts of quoted and linked passages."""
    passages = parsed.select("conversation", "message", F.inline("passages"))
    join_keys = ["conversation", "passage"]
    originals = (
        passages.filter("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("message").alias("original"))
    )
    source = F.when(F.col("original") < F.col("message"), F.col("original"))
    candidates = (
        passages.filter("level > 0")
        .join(summary(originals), join_keys, "left")
        .groupBy(F.col("message.node").alias("node"), "level", source.alias("source"))
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    )
    is_linked = F.col("source").isNotNull()
    rank_key = F.struct((-F.col("level")).alias("nearness"), "weight", "source")
    return candidates.groupBy("node").agg(
        F.max(F.when(is_linked, rank_key))["source"].alias("parent"),
        F.sum("n").alias("n_quoted"),
        F.sum(F.when(is_linked, F.col("n"))).alias("n_linked"),
    )


def _assign_buckets(children: DataFrame, rows_per_task: int) -> DataFrame:
    """Add an order-preserving ``bucket``: a range of turns, split by turn and hash if oversized."""
    period = F.struct(
        "message.undated", F.expr(f"message.time div {_TURNS_PER_PERIOD} AS number")
    )
    children = children.withColumn("period", period)
    period_keys = [*_SIBLING_KEYS, "period"]
    skewed_periods = (
        children.groupBy(*period_keys).count().filter(F.col("count") > rows_per_task)
    )
    sub_bucket = F.struct(
        "message.time", F.shiftright("message.tie", 64 - _TIE_BITS).alias("tie")
    )
    bucket = F.struct(
        "period", F.when(F.col("count").isNotNull(), sub_bucket).alias("part")
    )
    joined = children.join(summary(skewed_periods), period_keys, "left")
    return joined.select(*_SIBLING_KEYS, "message", "node", bucket.alias("bucket"))


def _build_euler_tours(tree: DataFrame, rows_per_task: int) -> DataFrame:
    """Build Euler tours as linked lists in which ``before`` points to the previous ``step``.

    A tour enters node n at step 2n and exits at step 2n + 1. Messages without a parent are siblings
    under a virtual root, node -1, which the tour does not visit.
    """
    parent_node = F.coalesce("parent.node", F.lit(-1))
    children = _assign_buckets(
        tree.withColumn("parent_node", parent_node), rows_per_task
    )
    bucket_window = Window.partitionBy(*_SIBLING_KEYS).orderBy("bucket")
    buckets = (
        children.groupBy(*_SIBLING_KEYS, "bucket")
        .agg(F.max("message")["node"].alias("youngest"))
        .withColumn("before_bucket", F.lag("youngest").over(bucket_window))
        .withColumn("is_last", F.lead("youngest").over(bucket_window).isNull())
    )
    last_children = buckets.filter("is_last AND parent_node >= 0").select(
        "parent_node", "youngest"
    )
    prev_in_bucket = F.lag("node").over(
        Window.partitionBy(*_SIBLING_KEYS, "bucket").orderBy("message")
    )
    linked_nodes = (
        children.join(buckets, [*_SIBLING_KEYS, "bucket"])
        .withColumn("elder", F.coalesce(prev_in_bucket, "before_bucket"))
        .join(last_children.toDF("node", "last_child"), "node", "left")
    )
    return linked_nodes.selectExpr("""stack(2,
            2 * node, coalesce(2 * elder + 1, 2 * nullif(parent_node, -1)), 1L, 0L,
            2 * node + 1, coalesce(2 * last_child + 1, 2 * node), 0L, 1L
        ) AS (step, before, n_entered, n_left)""")


def _compute_tour_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute prefix sums of ``n_entered`` and ``n_left`` along each tour by pointer jumping.

    Each step is referenced by at most one other, so these joins cannot be skewed.
    """
    resolved = steps.limit(0)
    while True:
        pending_metrics = Observation()
        steps = materialize(
            steps.observe(pending_metrics, F.count("before").alias("n")), "tour"
        )
        if not pending_metrics.get["n"]:
            return resolved.union(steps)
        predecessors = resolved.union(steps).toDF(
            "before", "further", "entered_before", "left_before"
        )
        resolved = resolved.union(steps.filter(F.col("before").isNull()))
        steps = steps.join(predecessors, "before").selectExpr(
            "step",
            "further AS before",
            "n_entered + entered_before AS n_entered",
            "n_left + left_before AS n_left",
        )


def link_quotations(
    messages: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) and strip their quoted text.

    A line that starts with ``>`` is a quote, nested one level per marker. Quotes are removed, along
    with any attribution line such as "Ann wrote:" above them. A quoted sentence links to the first
    message in its conversation that contains it unquoted, provided that message is earlier.
    Matching ignores case and line wrapping. A message's parent is the one it quotes most at the
    lowest quote level that has a link; ties go to the later message. Returns the four input columns
    plus:

    - ``parent_turn`` and ``depth`` in the reply tree: null and 0 if no quote is linked;
    - ``position``, contiguous from 0: depth-first preorder, with siblings in turn order;
    - ``n_quoted`` and ``n_linked``: the number of quoted sentences, and how many were linked.

    Texts are not truncated, and null text is treated as empty. Rows with a null ``conv_id`` form
    one conversation. Null turns sort last. Tied turns are ordered by a hash, across several tasks
    if they exceed ``rows_per_task`` rows. Rows are deduplicated using a 64-bit hash of the text.
    Other columns are dropped, and empty input produces empty output.
    """
    parsed = materialize(_parse_messages(messages), "messages")
    duplicate_groups = parsed.groupBy("conversation", "turn", "role", "message.tie")
    deduplicated = duplicate_groups.agg(F.min("message").alias("message"))
    nodes = deduplicated.select("conversation", "message", "message.node")
    tree = materialize(nodes.join(_find_reply_links(parsed), "node", "left"), "replies")
    entry_steps = _compute_tour_prefix_sums(
        _build_euler_tours(tree, rows_per_task)
    ).filter("step % 2 = 0")
    positions = entry_steps.selectExpr(
        "step div 2 AS node",
        "n_entered - 1 AS position",
        "n_entered - n_left - 1 AS depth",
    )
    links = tree.select("node", "parent", "n_quoted", "n_linked")
    return parsed.join(positions.join(links, "node"), "node").select(
        "conversation.conv_id",
        "turn",
        "role",
        "text",
        F.when(~F.col("parent.undated"), F.col("parent.time")).alias("parent_turn"),
        "depth",
        "position",
        F.zeroifnull("n_quoted").alias("n_quoted"),
        F.zeroifnull("n_linked").alias("n_linked"),
    )


def render_chatml(
    ordered_messages: DataFrame, messages_per_part: int = 64
) -> DataFrame:
    """Render ordered messages as ChatML, splitting long conversations into one row per ``part``.

    A null role is rendered as ``unknown``, and ChatML markup inside a role or text is escaped.
    """
    role, text = (
        F.replace(value, F.lit("<|"), F.lit("< |"))
        for value in (F.coalesce("role", F.lit("unknown")), F.col("text"))
    )
    markup = F.concat(
        F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n")
    )
    turns = F.array_sort(F.collect_list(F.struct("position", markup.alias("markup"))))
    return ordered_messages.groupBy(
        "conv_id", F.expr(f"position div {messages_per_part:d} AS part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.array_join(turns["markup"], "").alias("transcript"),
    )
