"""Merge conversations into prefix trees, so that a model processes shared turns only once.

A node is identified by a turn and all preceding turns. Each tree is flattened depth first into one token sequence, with
children ordered by their smallest conversation id. A node's tokens attend to earlier tokens in the same node and to its
ancestors' intervals, and keep the position ids they would have in a standalone conversation.

A tree is never collected into one partition, since most of a corpus may share a single system prompt. Instead, each
node is owned by the conversation with the smallest id that contains it. An owner's nodes form a branch, a contiguous
span of the sequence, and sorting the branches by fork point gives the depth-first order. These steps use only digests
and token counts; the full text is joined back at the end. Long conversations are not collected either: their turns are
split into ranges and numbered in parallel.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from jobmill.llm.chat_template import ChatTemplate
from jobmill.llm.support.batches import SLICE_BYTES, broadcast_model, iter_text_slices
from jobmill.llm.support.frames import (
    NARROW_ROW_BYTES,
    with_running_totals,
    totals_of_small_groups,
)
from jobmill.llm.support.tokenizer import Tokenizer
from jobmill.operators.relational import (
    aggregate,
    lookup_join,
    with_join_hint,
    with_columns,
)
from jobmill.storage.workspace import Workspace

TURNS_PER_TASK = 4096

_TURNS_PER_BATCH = 512
# Ties in turn order are broken by a text prefix of this length, then by the digest.
_TIEBREAK_CHARS = 24
_DECODED_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "text": pa.string(),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "tree_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTrees:
    """Conversations formatted as prefix trees. Intervals are half-open `(start, end)` offsets in a tree's sequence.

    - `segments` has one row per node: `tree_id`, `start`, `token_ids`, `position_ids`, `loss_mask`, the intervals of
      its `ancestors`, its `branch_start` and `owner`, and the number of `conversations` containing it, which can be
      used as a loss weight. A tree's sequence is its segments ordered by `start`.
    - `paths` has one row per conversation: `conv_id`, `tree_id` and the `intervals` that contain its tokens.
    """

    segments: DataFrame
    paths: DataFrame
    template: ChatTemplate
    tokenizer: Broadcast

    def read_back(self) -> DataFrame:
        """Decode each conversation's turns into rows of `conv_id`, `tree_id`, `start` and the `DecodedTurn` fields."""
        template = self.template
        tokenizer = self.tokenizer

        @F.arrow_udf(from_arrow_type(_DECODED_TURN_TYPE))
        def decode(token_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
            turns = (
                [field.values.to_numpy(False).tolist() for field in turn]
                for turn in zip(token_ids, loss_masks)
            )
            return pa.array(
                [template.decode(tokenizer.value, *turn) for turn in turns],
                _DECODED_TURN_TYPE,
            )

        turns = self.segments.withColumn("turn", decode("token_ids", "loss_mask"))
        spans = self.paths.selectExpr(
            "conv_id", "tree_id", "inline(intervals) AS (branch_start, end)"
        )
        shared_turns = lookup_join(
            spans,
            turns.where("conversations > 1"),
            ["tree_id", "branch_start"],
            "inner",
        )
        shared_turns = shared_turns.where("start < end AND NOT owner <=> conv_id")
        columns = ("tree_id", "start", "turn.*")
        return shared_turns.select("conv_id", *columns).union(
            turns.select("owner", *columns)
        )


def format_conversations(
    conversations: DataFrame,
    tokenizer: Tokenizer,
    workspace: Workspace,
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = TURNS_PER_TASK,
) -> ChatTrees:
    """Merge `(conv_id, turn, role, text)` rows into prefix trees. The tokenizer must define the template's markers.

    A conversation's rows are ordered by `turn`, nulls last, with ties broken by role and text. Every row becomes a
    turn, without deduplication or truncation. Null roles and texts are treated as empty strings. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input produces no trees. A conversation with
    more than `turns_per_task` turns is split across tasks, which does not affect the result.
    """
    tokenizer_bc = broadcast_model(conversations.sparkSession, tokenizer)
    turns = _normalize_turns(conversations)
    turn_meta = workspace.stage(
        _build_turn_metadata(turns, template, tokenizer_bc, workspace, turns_per_task)
    )
    node_columns = ["node", "depth", "first_position", "wording", "tokens"]
    nodes = workspace.stage(
        aggregate(
            turn_meta, node_columns, owner="min(conv_id)", conversations="count(*)"
        )
    )

    # A span (`leg` in the SQL expressions) is the part of a conversation that lies on one branch.
    conv_nodes = lookup_join(
        turn_meta.select("conv_id", "node"),
        nodes.select("node", "depth", "owner", "tokens"),
        ["node"],
    )
    spans = workspace.stage(
        aggregate(
            conv_nodes, ["conv_id", "owner"], depth="min(depth)", tokens="sum(tokens)"
        )
    )
    branch_paths = aggregate(
        spans,
        ["conv_id"],
        route="sort_array(collect_list(struct(depth, owner)))",
        tokens="sum(tokens) FILTER (WHERE owner <=> conv_id)",
    )
    # Negate the depth because depth-first traversal backtracks to the deepest fork first.
    dfs_key = "transform(route, leg -> struct(-leg.depth, leg.owner IS NULL, leg.owner)) AS forks"
    branches = branch_paths.where("tokens > 0").selectExpr(
        "route[0].owner AS tree_id", "conv_id AS owner", dfs_key, "tokens"
    )
    branches = with_running_totals(
        workspace.stage(branches), ["tree_id"], ["forks"], "tokens", workspace
    )

    span_offsets = lookup_join(
        spans, branches.selectExpr("owner", "tree_id", "sum_before AS start"), ["owner"]
    )
    intervals = "sort_array(collect_list(struct(start, start + tokens AS end)))"
    paths = workspace.stage(
        aggregate(span_offsets, ["conv_id", "tree_id"], intervals=intervals)
    )
    segments = workspace.stage(
        _with_tokens(
            _assign_node_positions(nodes, paths), turns, template, tokenizer_bc
        )
    )
    segments = with_columns(
        segments,
        position_ids="sequence(first_position, first_position + size(token_ids) - 1)",
    )
    return ChatTrees(segments.drop("first_position"), paths, template, tokenizer_bc)


def compute_transcript_digests(trees: ChatTrees) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests for validating the trees against the source data.

    `turns_sha256` covers role, newline, text and newline of each turn, and `loss_sha256` covers all text selected by
    the loss mask. SHA-256 cannot be parallelized, so each conversation streams through a single task in small batches.
    """

    def hash_conversation(turns: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for turn in turns:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["loss_text"].encode())
            counts["n_turns"] += 1
            counts["loss_chars"] += len(turn["loss_text"])
            counts["formatted_chars"] += turn["formatted_chars"]
        return counts | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (
            turn for batch in iter_text_slices(batches) for turn in batch.to_pylist()
        )
        groups = groupby(turns, itemgetter("conv_id", "tree_id"))
        rows = (
            {"conv_id": conv_id, "tree_id": tree_id} | hash_conversation(group)
            for (conv_id, tree_id), group in groups
        )
        for chunk in batched(rows, _TURNS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    sorted_turns = (
        trees.read_back()
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "start")
    )
    return sorted_turns.mapInArrow(hash_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    """Replace null roles and texts with empty strings and add `wording`, a 128-bit digest of the role and text."""
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return with_columns(
        turns,
        wording="unhex(left(sha2(concat_ws(':', length(role), role, text), 256), 32))",
    )


def _build_turn_metadata(
    turns: DataFrame,
    template: ChatTemplate,
    tokenizer: Broadcast,
    workspace: Workspace,
    turns_per_task: int,
) -> DataFrame:
    """Compute each turn's token count (`tokens`) and the columns added by `_with_offsets_and_node_ids`."""

    @F.arrow_udf("long")
    def count_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(
            [pa.record_batch({"role": roles, "text": texts})], 4 * SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [template.lengths(tokenizer.value, *chunk.columns) for chunk in chunks]
            )
        )

    def with_totals_by_range(
        df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_col: str
    ) -> DataFrame:
        return with_running_totals(
            workspace.stage(df), group_by, order_by, value_col, workspace
        )

    derived_cols = {
        "tokens": count_tokens("role", "text"),
        "text": F.left("text", F.lit(_TIEBREAK_CHARS)),
    }
    long_ids = workspace.stage(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > turns_per_task)
        .drop("count")
    )
    long_count = long_ids.count()
    long_ids = with_join_hint(long_ids, long_count * NARROW_ROW_BYTES)
    short_convs, long_convs = (
        lookup_join(turns, long_ids, ["conv_id"], how).withColumns(derived_cols)
        for how in ("anti", "semi")
    )
    turn_meta = _with_offsets_and_node_ids(short_convs, totals_of_small_groups)
    return (
        turn_meta.union(_with_offsets_and_node_ids(long_convs, with_totals_by_range))
        if long_count
        else turn_meta
    )


def _with_offsets_and_node_ids(
    turns: DataFrame, running_totals_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each turn's `node` id and the number of preceding turns (`depth`) and tokens (`first_position`).

    A node id is a hash of the conversation prefix up to and including the turn. It is the sum of the 92-bit hashes of
    each (`wording`, depth) pair, so that `running_totals_fn` can compute it like any other running total.
    """
    order_by = ["unnumbered", "turn", "role", "text", "wording"]
    offsets = running_totals_fn(
        with_columns(turns, unnumbered="turn IS NULL"), ["conv_id"], order_by, "tokens"
    )
    offsets = with_columns(
        offsets, digest="sha2(concat(hex(wording), rows_before), 256)"
    )
    high_bits, low_bits = (
        f"bigint(conv({part}, 16, 10))"
        for part in ("left(digest, 15)", "right(digest, 8)")
    )
    hash_expr = f"cast({high_bits} * {2**32}BD + {low_bits} AS decimal(28)) AS mark"
    base_cols = ("conv_id", "wording", "tokens")
    turn_hashes = offsets.selectExpr(
        *base_cols, "rows_before AS depth", "sum_before AS first_position", hash_expr
    )
    prefix_sums = running_totals_fn(turn_hashes, ["conv_id"], ["depth"], "mark")
    return prefix_sums.selectExpr(
        *base_cols, "depth", "first_position", "sum_before + mark AS node"
    )


def _assign_node_positions(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute each node's offset and ancestors from its owner's path, whose last interval is the node's branch."""
    nodes_with_paths = lookup_join(
        nodes, paths.withColumnRenamed("conv_id", "owner"), ["owner"]
    )
    path_tokens = (
        "aggregate(intervals, 0L, (total, leg) -> total + leg.end - leg.start)"
    )
    positions = with_columns(
        nodes_with_paths,
        branch_start="element_at(intervals, -1).start",
        start=f"element_at(intervals, -1).end - ({path_tokens} - first_position)",
    )
    clipped_intervals = "transform(intervals, leg -> struct(leg.start AS start, least(leg.end, start) AS end))"
    positions = with_columns(
        positions, ancestors=f"filter({clipped_intervals}, leg -> leg.start < leg.end)"
    )
    return positions.select(
        "tree_id",
        "start",
        "first_position",
        "ancestors",
        "branch_start",
        "owner",
        "conversations",
        "wording",
    )


def _with_tokens(
    positions: DataFrame, turns: DataFrame, template: ChatTemplate, tokenizer: Broadcast
) -> DataFrame:
    """Join each positioned node to its text and tokenize it. This is the only shuffle of the full text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            role_text_pairs = zip(batch["role"].to_pylist(), batch["text"].to_pylist())
            token_ids, loss_masks = zip(
                *(template.encode(tokenizer.value, *turn) for turn in role_text_pairs)
            )
            encoded = batch.drop_columns(["role", "text"])
            encoded = encoded.append_column(
                "token_ids", pa.array(token_ids, pa.list_(pa.int32()))
            )
            yield encoded.append_column(
                "loss_mask", pa.array(loss_masks, pa.list_(pa.bool_()))
            )

    texts = turns.selectExpr(
        "struct(conv_id AS owner, wording) AS said", "role", "text"
    ).dropDuplicates(["said"])
    joined = with_columns(positions, said="struct(owner, wording)").join(
        texts.hint("merge"), "said"
    )
    token_fields = StructType.fromDDL("token_ids array<int>, loss_mask array<boolean>")
    return joined.drop("said", "wording").mapInArrow(
        encode, StructType([*positions.drop("wording").schema, *token_fields])
    )
