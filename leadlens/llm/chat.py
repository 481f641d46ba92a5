"""Build training conversations from reply trees by selecting the top-ranked branches and formatting them as ChatML.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Special tokens in roles
and texts are escaped to prevent turn injection, and :func:`parse_turns` reverses the escaping losslessly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    first,
    flatten,
    instr,
    length,
    lit,
    nanvl,
    nullif,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from leadlens.llm.expressions import let
from leadlens.runtime import cut_lineage, fits_broadcast

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LARGE_TREE_THRESHOLD = 10_000

# Escape sequences, applied in order. Roles also escape newlines, because a role must fit on a single line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
_MESSAGE_KEYS = ["conv_id", "message_id"]
_CONTENT_KEYS = ["conv_id", "content_id"]
_BRANCH_KEYS = ["conv_id", "leaf_id"]


def format_reply_trees(
    messages: DataFrame,
    max_branches: int = 1,
    loss_role: str = "assistant",
    skew_threshold: int = LARGE_TREE_THRESHOLD,
) -> DataFrame:
    """Format each of the top ``max_branches`` root-to-leaf paths of every tree as a conversation.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. Branches are ranked by descending mean score, then descending length, then leaf id. The output has
    ``conv_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, ``formatted`` and ``loss_mask``, which holds the
    ``start`` and exclusive ``end`` offsets, in code points, of each ``loss_role`` text. The texts of trees with more
    than ``skew_threshold`` messages are distributed across all tasks, which does not affect the result.

    A null role or text is treated as empty, and a null or NaN score as 0. A message whose parent is null or missing
    is a root. Messages with a null ``conv_id`` or ``message_id``, or whose ancestors form a cycle, are dropped.
    Messages with the same ids are deduplicated, keeping the highest score. Empty input yields an empty result.
    """
    hashed = _with_content_id(messages, "message_id", "parent_id", "score").dropna(
        subset=_MESSAGE_KEYS
    )
    return _format_branches(hashed, hashed, max_branches, loss_role, skew_threshold)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, treating each turn as a reply to the previous one.

    The output schema matches :func:`format_reply_trees`. Every row with a non-null ``conv_id`` becomes a message,
    including duplicates. Null turns sort last, and ties are broken by role and then by content hash.
    """
    hashed = _with_content_id(turns, "turn").dropna(subset="conv_id")
    turn_window = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "content_id"
    )
    numbered = hashed.select(
        *_CONTENT_KEYS, row_number().over(turn_window).alias("message_id")
    )
    edges = numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )
    return _format_branches(edges, hashed, 1, loss_role, LARGE_TREE_THRESHOLD)


def parse_turns(formatted: Column) -> Column:
    """Parse a ChatML conversation into an array of structs with each turn's unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = instr(turn, "\n")
        role = substr(turn, lit(len(TURN_START) + 1), newline_pos - len(TURN_START) - 1)
        return struct(
            _unescape(role).alias("role"),
            _unescape(substr(turn, newline_pos + 1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Extract, unescape and concatenate the text spans covered by a loss mask.

    Seeking to a code point offset requires a linear scan. To avoid rescanning a long conversation for every span,
    the n spans are grouped into batches of sqrt(n), and each span is extracted from its batch's chunk of the text.
    """
    batch_size = ceil(sqrt(size(loss_mask))).cast("int")

    def extract_batch(batch: Column) -> Column:
        chunk_start = batch[0]["start"]

        def extract_span(chunk: Column, span: Column) -> Column:
            return _unescape(
                chunk.substr(
                    span["start"] - chunk_start + 1, span["end"] - span["start"]
                )
            )

        chunk_expr = formatted.substr(
            chunk_start + 1, element_at(batch, -1)["end"] - chunk_start
        )
        return let(
            chunk_expr,
            lambda chunk: transform(batch, lambda span: extract_span(chunk, span)),
        )

    batches = transform(
        sequence(lit(1), size(loss_mask), batch_size),
        lambda i: F.slice(loss_mask, i, batch_size),
    )
    return when(size(loss_mask) == 0, "").otherwise(
        array_join(flatten(transform(batches, extract_batch)), "")
    )


def _with_content_id(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``content_id``, a 64-bit hash of the role and text that serves as their surrogate key within a tree."""
    content_columns = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    return df.select("conv_id", *extra_columns, *content_columns).withColumn(
        "content_id", xxhash64("role", "text")
    )


def _format_branches(
    edges: DataFrame,
    contents: DataFrame,
    max_branches: int,
    loss_role: str,
    skew_threshold: int,
) -> DataFrame:
    """Select branches using only the edges, then attach the texts and format them.

    The texts of a regular tree are shuffled once, to the task that formats its branches. To limit skew, the texts
    of a large tree are joined to its branches on the content hash, and only the selected texts are aggregated.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    best = F.max(struct(score, "parent_id", "content_id")).alias("best")
    deduplicated = edges.groupBy(*_MESSAGE_KEYS).agg(best, count("*").alias("copies"))
    nodes = cut_lineage(deduplicated.select(*_MESSAGE_KEYS, "best.*", "copies"))
    tree_sizes = nodes.groupBy("conv_id").agg(F.sum("copies").alias("messages"))
    max_tree_size = tree_sizes.agg(F.max("messages")).first()[0] or 0
    replies = nodes.select(
        "conv_id",
        col("message_id").alias("origin"),
        col("parent_id").alias("message_id"),
    )
    pointers = cut_lineage(
        replies.dropna(subset="message_id").join(
            nodes.select(*_MESSAGE_KEYS), _MESSAGE_KEYS, "left_semi"
        )
    )
    leaves = _select_best_leaves(nodes, pointers, max_branches, max_tree_size)
    steps = _rank_branch_steps(
        _find_leaf_ancestors(leaves, pointers, max_tree_size).join(nodes, _MESSAGE_KEYS)
    )
    texts = contents.select(*_CONTENT_KEYS, "role", "text")
    if max_tree_size <= skew_threshold:
        return _format_steps(_with_texts_by_tree(steps, texts), loss_role)

    large_tree_ids = cut_lineage(
        tree_sizes.filter(col("messages") > skew_threshold).select("conv_id")
    )
    large_tree_ids = (
        broadcast(large_tree_ids) if fits_broadcast(large_tree_ids) else large_tree_ids
    )
    join_inputs = cut_lineage(steps), texts
    regular_turns = _with_texts_by_tree(
        *[df.join(large_tree_ids, "conv_id", "left_anti") for df in join_inputs]
    )
    large_steps, large_texts = (
        df.join(large_tree_ids, "conv_id", "left_semi") for df in join_inputs
    )
    large_turns = large_steps.join(
        large_texts.dropDuplicates(_CONTENT_KEYS), _CONTENT_KEYS
    )
    return _format_steps(regular_turns, loss_role).unionByName(
        _format_steps(large_turns, loss_role)
    )


def _select_best_leaves(
    nodes: DataFrame, pointers: DataFrame, max_branches: int, max_tree_size: int
) -> DataFrame:
    """Return the leaves of each tree's top ``max_branches`` branches.

    ``pointers`` maps each reply (``origin``) to its parent. A long thread with a side reply at every turn has as many
    paths as turns, so paths are ranked by their totals, one row each, and only the best are later expanded into
    individual messages.
    """
    leaves = cut_lineage(
        nodes.select(*_MESSAGE_KEYS).join(
            pointers.select(*_MESSAGE_KEYS).distinct(), _MESSAGE_KEYS, "left_anti"
        )
    )
    trees_to_prune = cut_lineage(
        leaves.groupBy("conv_id").count().filter(col("count") > max_branches)
    )
    if trees_to_prune.isEmpty():
        return leaves
    totals = _compute_path_totals(
        nodes.join(trees_to_prune, "conv_id", "left_semi"), pointers, max_tree_size
    )
    ranked = _rank_branches(
        totals.join(leaves, _MESSAGE_KEYS, "left_semi").withColumnRenamed(
            "message_id", "leaf_id"
        )
    )
    best = ranked.filter(col("branch_rank") <= max_branches).select(
        "conv_id", col("leaf_id").alias("message_id")
    )
    return leaves.join(trees_to_prune, "conv_id", "left_anti").unionByName(best)


def _compute_path_totals(
    nodes: DataFrame, pointers: DataFrame, max_tree_size: int
) -> DataFrame:
    """Compute the ``total`` score and ``length`` of the path from a root to each message reachable from it.

    Uses pointer jumping. A path segment runs from a message up to, but excluding, the ancestor ``above``, which is
    null once the segment includes the root. Each self-join appends that ancestor's segment, doubling the length.
    """
    parents = pointers.selectExpr(
        "conv_id", "origin AS message_id", "message_id AS above"
    )
    initial = nodes.join(parents, _MESSAGE_KEYS, "left").selectExpr(
        *_MESSAGE_KEYS, "above", "score AS total", "1L AS length"
    )
    segments = cut_lineage(initial)
    reached_root = col("above").isNull()
    hops = 1
    while hops < max_tree_size and not segments.filter(~reached_root).isEmpty():
        ancestors = segments.selectExpr(
            "conv_id", "message_id AS above", "struct(above, total, length) AS rest"
        )
        joined = segments.filter(~reached_root).join(ancestors, ["conv_id", "above"])
        extended = joined.selectExpr(
            *_MESSAGE_KEYS, "rest.above", "total + rest.total", "length + rest.length"
        )
        segments = cut_lineage(segments.filter(reached_root).union(extended))
        hops = 2 * hops
    return segments.filter(reached_root)


def _find_leaf_ancestors(
    leaves: DataFrame, pointers: DataFrame, max_tree_size: int
) -> DataFrame:
    """For each leaf reachable from a root, list every ``message_id`` on its path with its ``height`` above the leaf.

    Uses pointer jumping. Each pointer links a message to its ancestor ``hops`` levels up. Each self-join extends the
    known paths along these pointers and doubles ``hops``, so a tree of depth d takes log2(d) joins, none of which
    shuffles message text.
    """
    paths = leaves.withColumns(
        {"origin": col("message_id"), "height": lit(0).cast("long")}
    )
    active_paths = paths
    is_path_row = col("height").isNotNull()
    hops = 1
    while hops < max_tree_size and not pointers.isEmpty():
        lookup = pointers.select(
            "conv_id",
            col("origin").alias("message_id"),
            col("message_id").alias("ancestor"),
        )
        joined = cut_lineage(
            active_paths.unionByName(pointers, allowMissingColumns=True).join(
                lookup, _MESSAGE_KEYS
            )
        )
        ancestors = joined.selectExpr(
            "conv_id", "origin", "ancestor AS message_id", f"height + {hops} AS height"
        )
        paths = paths.unionByName(ancestors.filter(is_path_row))
        # Unmatched rows have no higher ancestor either, so one deep tree does not keep the others in later joins.
        active_paths = (
            joined.drop("ancestor").unionByName(ancestors).filter(is_path_row)
        )
        pointers = ancestors.filter(~is_path_row).drop("height")
        hops *= 2
    # Any remaining pointer spans at least as many hops as its tree has messages, which indicates a cycle.
    acyclic_paths = paths.join(
        pointers.select("conv_id", "origin"), ["conv_id", "origin"], "left_anti"
    )
    return acyclic_paths.withColumnRenamed("origin", "leaf_id")


def _rank_branches(paths: DataFrame) -> DataFrame:
    """Add ``branch_score`` and ``branch_rank``, computed from each branch's ``total`` score and ``length``."""
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("branch_score"), desc("length"), "leaf_id"
    )
    # Round so that floating-point summation order across tasks cannot affect tie-breaking.
    scored = paths.withColumn("branch_score", F.round(col("total") / col("length"), 9))
    return scored.withColumn("branch_rank", row_number().over(rank_window))


def _rank_branch_steps(steps: DataFrame) -> DataFrame:
    """Attach ``branch_rank`` and ``branch_score`` to each step (message) of the selected branches."""
    ranked = _rank_branches(
        steps.groupBy(*_BRANCH_KEYS).agg(
            F.sum("score").alias("total"), count("*").alias("length")
        )
    )
    return steps.join(ranked, _BRANCH_KEYS).select(
        *_BRANCH_KEYS, "branch_rank", "branch_score", "height", "content_id"
    )


def _with_texts_by_tree(steps: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach ``role`` and ``text`` with a union and window. Unlike a join, this keeps each tree in one partition."""
    combined = steps.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    fill_window = (
        Window.partitionBy(*_CONTENT_KEYS)
        .orderBy("height")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.withColumns(
        {name: first(name).over(fill_window) for name in ("role", "text")}
    )
    return filled.filter(col("height").isNotNull())


def _format_steps(steps: DataFrame, loss_role: str) -> DataFrame:
    suffix = TURN_END + "\n"
    turns = steps.withColumn("body", _escape(col("text"), _TEXT_ESCAPES)).withColumn(
        "turn",
        concat(
            lit(TURN_START),
            _escape(col("role"), _ROLE_ESCAPES),
            lit("\n"),
            "body",
            lit(suffix),
        ),
    )
    turn_window = (
        Window.partitionBy(*_BRANCH_KEYS)
        .orderBy(desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn(
        "end", (F.sum(length("turn")).over(turn_window) - len(suffix)).cast("int")
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy(*_BRANCH_KEYS, "branch_rank", "branch_score").agg(
        array_join(sort_array(collect_list(struct("end", "turn")))["turn"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias(
            "loss_mask"
        ),
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), escapes, text
    )


def _unescape(text: Column) -> Column:
    return _escape(
        text, tuple((escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES))
    )
