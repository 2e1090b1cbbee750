"""Build reply trees from conversations and select their top-scoring branches.

The message schema is (conv_id, message_id, parent_id, role, text, score). A message with a null or
missing parent is a root, and a message with no replies is a leaf.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    nanvl,
    nullif,
    row_number,
    shiftright,
    struct,
)

from devpulse.llm import tasks
from devpulse.operators.joins import skew_join
from devpulse.operators.ranking import min_row_per_key, top_k_per_group

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "leaf_id"]
_SLOT_KEY = ["conv_id", "slot"]
# Each slot is a range of 4,096 turn numbers. Rows with a null turn go in a final slot.
_SLOT_BITS, _LAST_SLOT = 12, 1 << 62


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert each (conv_id, turn, role, text) row to an unscored reply to the previous row.

    Duplicate rows become separate messages. Null turns sort last, with ties broken by role and
    text. Rows are sorted within ranges of the integer `turn`, spreading long conversations across
    tasks.
    """
    slot = coalesce(shiftright(col("turn").cast("long"), _SLOT_BITS), lit(_LAST_SLOT))
    turns_with_slot = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", slot.alias("slot"), "turn", "role", "text"
    )
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("slot"))
    slot_offsets = (
        turns_with_slot.groupBy(_SLOT_KEY)
        .count()
        .withColumn("n_before", running_count - col("count"))
    )
    order = (col(name).asc_nulls_last() for name in ("turn", "role", "text"))
    message_id = col("n_before") + row_number().over(
        Window.partitionBy(_SLOT_KEY).orderBy(*order)
    )
    return turns_with_slot.join(slot_offsets, _SLOT_KEY).select(
        "conv_id",
        message_id.alias("message_id"),
        nullif(message_id - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def select_top_branches(messages: DataFrame, top_k: int = 1) -> DataFrame:
    """Return the messages on the `top_k` highest-scoring root-to-leaf paths of each conversation.

    The output has conv_id, branch_rank, leaf_id, branch_score, n_turns, and each message's
    zero-based position, role and text. A branch's score is its mean message score, ignoring nulls
    and NaNs. Unscored branches rank last. Ties go to the longer branch, then to the lower leaf_id.

    Rows are deduplicated on (conv_id, message_id), keeping the minimum row, and rows with a null in
    either key are dropped. Branches that lead into a cycle have no root and are excluded. Empty
    input returns no rows.
    """
    normalized = messages.select(
        *_MESSAGE_KEY,
        col("parent_id").cast(messages.schema["message_id"].dataType),
        "role",
        "text",
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
    )
    deduplicated = tasks.checkpoint_step(
        min_row_per_key(normalized.dropna(subset=_MESSAGE_KEY), _MESSAGE_KEY, [])
    ).rows
    paths = build_root_to_leaf_paths(deduplicated)
    branches = (
        skew_join(paths, deduplicated.select(*_MESSAGE_KEY, "score"), _MESSAGE_KEY)
        .groupBy(_BRANCH_KEY)
        .agg(
            F.round(avg("score"), 9).alias("branch_score"),
            F.max("height").alias("depth"),
        )
    )
    order = [desc_nulls_last("branch_score"), desc("depth"), asc("leaf_id")]
    top_branches = top_k_per_group(branches, ["conv_id"], order, top_k, "branch_rank")
    top_paths = tasks.checkpoint_step(skew_join(paths, top_branches, _BRANCH_KEY)).rows
    return skew_join(top_paths, deduplicated, _MESSAGE_KEY).select(
        "conv_id",
        "branch_rank",
        "leaf_id",
        "branch_score",
        (col("depth") + 1).alias("n_turns"),
        (col("depth") - col("height")).alias("position"),
        "role",
        "text",
    )


def build_root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Return conv_id, leaf_id, message_id and `height` above the leaf for each message on a path.

    Uses pointer jumping: each iteration joins the current paths with the jumps from each message to
    its ancestor 2**k levels up, and self-joins those jumps. A depth of d takes log2(d) iterations,
    and no path is collected into a single row.
    """
    message_keys = messages.select(_MESSAGE_KEY)
    parent_edges = messages.select(*_MESSAGE_KEY, "parent_id").toDF(
        "conv_id", "origin", "message_id"
    )
    valid_edges = skew_join(parent_edges, message_keys, _MESSAGE_KEY, "left_semi")
    leaves = message_keys.join(
        valid_edges.select(_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "left_anti"
    )
    initial_paths = leaves.withColumns(
        {
            "origin": col("message_id"),
            "height": lit(0).cast("long"),
            "is_jump": lit(False),
        }
    )
    jumps = valid_edges.withColumns({"height": lit(1), "is_jump": lit(True)})
    is_jump = col("is_jump")
    checkpoints = [
        tasks.checkpoint_step(initial_paths.unionByName(jumps), counting=is_jump)
    ]

    def union_paths() -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (checkpoint.rows.filter(~is_jump) for checkpoint in checkpoints),
        )

    # Once the jump count stops decreasing, all remaining jumps are in a cycle or lead into one.
    while checkpoints[-1].count and (
        len(checkpoints) < 2 or checkpoints[-1].count < checkpoints[-2].count
    ):
        jumps = checkpoints[-1].rows.filter(is_jump)
        ancestors = jumps.select("conv_id", "origin", struct("message_id", "height"))
        joined = skew_join(
            union_paths().unionByName(jumps),
            ancestors.toDF(*_MESSAGE_KEY, "up"),
            _MESSAGE_KEY,
        )
        extended = joined.withColumns(
            {
                "message_id": col("up.message_id"),
                "height": col("height") + col("up.height"),
            }
        )
        checkpoints.append(tasks.checkpoint_step(extended.drop("up"), counting=is_jump))

    paths = union_paths()
    if checkpoints[-1].count:
        cyclic_origins = (
            checkpoints[-1].rows.filter(is_jump).select("conv_id", "origin")
        )
        paths = skew_join(paths, cyclic_origins, ["conv_id", "origin"], "left_anti")
    return paths.select(
        "conv_id", col("origin").alias("leaf_id"), "message_id", "height"
    )
