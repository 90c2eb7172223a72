"""Convert reply trees into training conversations. Uses only DataFrame functions.

Ancestors are found by pointer jumping: after k self-joins, each message has its ancestor 2^k levels up and the
cumulative score along that path, so a thread of depth d takes log2(d) joins. Each leaf then represents its
root-to-leaf path, and leaves are ranked within each tree. Only the selected paths are expanded, by replaying
the jumps from longest to shortest, and joined to their texts. The join key includes the message id, so a very
large tree is distributed across all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.chat_template import TURN_END, escape, format_turn_header
from tillroll.llm.steps import stored_result
from tillroll.llm.words import text_or_empty
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import top_k_per_group
from tillroll.workspace import materialize

_BRANCH_COLUMNS = ("tree_id", "branch", "leaf_id", "score")


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has
    ``tree_id``, a 1-based ``branch``, ``leaf_id``, the path's mean ``score``, the ``formatted`` text (see
    ``chat_template``) and ``loss_spans``: the 0-based ``start`` and the ``length`` of each ``trained_role`` text.

    Ties are broken by longer path, then smaller leaf id. A message with a null or missing parent is a root;
    messages in or below a cycle are excluded. Null roles and texts are treated as empty, null or NaN scores as 0,
    and null tree or message ids as regular ids. Messages are deduplicated by id, keeping the highest score. Other
    columns are ignored, and empty input returns no rows.
    """
    messages = _deduplicate_messages(messages)
    paths_df = _select_best_paths(messages.select("node", "parent", "score"), branches)
    turns_df = salted_join(
        paths_df, messages.select("node", "role", "text"), "node"
    ).select(
        *_BRANCH_COLUMNS,
        "depth",
        (F.col("role") == trained_role).alias("trained"),
        format_turn_header(F.col("role")).alias("header"),
        escape(F.col("text")).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy(*_BRANCH_COLUMNS)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = F.sum(F.length("header") + F.length("body") + len(TURN_END)).over(
        cumulative_window
    ) - len(TURN_END)
    span = F.struct(
        (F.col("end") - F.length("body")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    turn = F.struct("depth", F.concat("header", "body", F.lit(TURN_END)).alias("turn"))
    return (
        turns_df.withColumn("end", end_offset)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["turn"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to trees where each row replies to the previous one.

    Rows are ordered by turn, role and text, nulls last. Every row becomes a message, including duplicates.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    numbered_df = conversations.select(
        "conv_id", "role", "text", F.row_number().over(turn_window).alias("number")
    )
    return numbered_df.select(
        F.col("conv_id").alias("tree_id"),
        F.col("number").alias("message_id"),
        F.nullifzero(F.col("number") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


@stored_result
def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def build_node_key(id_col: str) -> Column:
        return F.struct(
            "tree_id",
            F.col(id_col)
            .cast(messages.schema["message_id"].dataType)
            .alias("message_id"),
        )

    score = F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0.0))).alias(
        "score"
    )
    candidate = F.struct(
        score,
        "parent_id",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    deduplicated_df = messages.groupBy("tree_id", "message_id").agg(
        F.max(candidate).alias("best")
    )
    parent = F.when(F.isnotnull("best.parent_id"), build_node_key("best.parent_id"))
    return deduplicated_df.select(
        build_node_key("message_id").alias("node"),
        parent.alias("parent"),
        "best.score",
        "best.role",
        "best.text",
    )


@stored_result
def _select_best_paths(links: DataFrame, branches: int) -> DataFrame:
    """Return one row per message on each top-ranked path: the branch columns, ``node`` and its 1-based ``depth``."""
    rooted_df, jump_tables = _compute_ancestors(links)
    leaves_df = salted_join(
        rooted_df,
        links.select(F.col("parent").alias("node")).distinct(),
        "node",
        "left_anti",
    ).select(
        "node.tree_id",
        F.col("node.message_id").alias("leaf_id"),
        (F.col("total") / F.col("depth")).alias("score"),
        "node",
        "depth",
    )
    sort_order = [F.desc("score"), F.desc("depth"), F.asc_nulls_last("leaf_id")]
    paths_df = top_k_per_group(leaves_df, ["tree_id"], sort_order, branches, "branch")
    for level, jump_df in reversed(list(enumerate(jump_tables))):
        current = F.struct("node", "depth")
        ancestor = F.struct(
            F.col("ancestor").alias("node"), (F.col("depth") - 2**level).alias("depth")
        )
        path_nodes = F.when(
            F.col("depth") > 2**level, F.array(current, ancestor)
        ).otherwise(F.array(current))
        paths_df = salted_join(paths_df, jump_df, "node", "left").select(
            *_BRANCH_COLUMNS, F.inline(path_nodes)
        )
    return paths_df


def _compute_ancestors(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and ``total`` score of nodes reachable from a root, and an ``ancestor`` table per iteration.

    Only unresolved nodes are materialized again. If an iteration resolves none, the rest are in or below a cycle.
    """
    ancestors_df = links.select("node", "parent", F.lit(1).cast("long"), "score").toDF(
        "node", "ancestor", "depth", "total"
    )
    resolved_dfs = []
    jump_tables = []
    previous_count = None
    while True:
        resolved_dfs.append(ancestors_df.filter(F.isnull("ancestor")))
        unresolved_df = ancestors_df.filter(F.isnotnull("ancestor"))
        if (unresolved_count := unresolved_df.count()) in (0, previous_count):
            return reduce(DataFrame.union, resolved_dfs).drop("ancestor"), jump_tables
        jump_tables.append(unresolved_df.select("node", "ancestor"))
        lookup_df = reduce(DataFrame.union, resolved_dfs[:-1], ancestors_df).toDF(
            "ancestor", "further", "more_depth", "more_total"
        )
        next_ancestors_df = salted_join(
            unresolved_df, lookup_df, "ancestor", "left"
        ).select(
            "node",
            F.col("further").alias("ancestor"),
            (F.col("depth") + F.zeroifnull("more_depth")).alias("depth"),
            (F.col("total") + F.zeroifnull("more_total")).alias("total"),
        )
        ancestors_df = materialize(next_ancestors_df)
        previous_count = unresolved_count
