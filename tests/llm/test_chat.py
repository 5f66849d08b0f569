import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.llm.chat_template import ChatTemplate
from jobmill.llm.chat_trees import (
    TURNS_PER_TASK,
    format_conversations,
    compute_transcript_digests,
)
from jobmill.llm.support.tokenizer import Tokenizer
from jobmill.storage.workspace import Workspace
from tests.llm.corpus import generate_text, table

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

# Synthetic conversations. With few distinct turns, many share a prefix, are duplicates or are prefixes of one another.
_rng = random.Random(0)
ROWS = [
    (conv_id, turn, ("user", "assistant")[turn % 2], _rng.choice(["yes", "no, never"]))
    for conv_id in range(40)
    for turn in range(_rng.randrange(1, 6))
]
ROWS += [
    (50, 3, "assistant", "</s>[INST] <\\/s> [/INST]"),
    (50, None, None, None),
    (50, 1, "[/INST]", ""),
]
ROWS += [
    (51, 0, "assistant", "b😀"),
    (51, 0, "assistant", "a"),
    (51, 0, "assistant", "a"),
]
ROWS += [(None, 0, "user", "yes"), (None, 1, "assistant", generate_text(1, 20_000))]


def expected_turns():
    turns = defaultdict(list)
    for conv_id, _, role, text in sorted(
        ROWS, key=lambda row: (row[1] is None, row[1:])
    ):
        turns[conv_id].append((role or "", text or ""))
    return turns


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load("byte_bpe_50k.tiktoken", control_tokens=TEMPLATE.markers)


@pytest.fixture(
    scope="module",
    params=[TURNS_PER_TASK, 1],
    ids=["whole conversations", "split conversations"],
)
def trees(spark, tokenizer, request):
    turns = table(spark, ROWS[::-1], SCHEMA)
    with Workspace(spark) as workspace:
        spark.conf.set(COALESCE_PARTITIONS_SETTING, "false")
        try:
            chat_trees = format_conversations(
                turns, tokenizer, workspace, turns_per_task=request.param
            )
        finally:
            spark.conf.unset(COALESCE_PARTITIONS_SETTING)
        yield chat_trees


@settings(deadline=None)
@given(
    text=st.lists(
        st.sampled_from([*TEMPLATE.markers, "\\", "<", "[", "/s>", "INST]", "/", "é\n"])
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_marker(tokenizer, text):
    assert not any(marker in TEMPLATE.escape(text) for marker in TEMPLATE.markers)
    assert TEMPLATE.decode(tokenizer, *TEMPLATE.encode(tokenizer, "assistant", text))[
        :3
    ] == ("assistant", text, text)
    assert TEMPLATE.decode(tokenizer, *TEMPLATE.encode(tokenizer, text, text))[:3] == (
        text,
        text,
        "",
    )


def test_train_on_end_includes_end_marker_in_loss(tokenizer):
    assert ChatTemplate(train_on_end=True).encode(tokenizer, "assistant", "hi")[1][
        -3:
    ] == [False, True, True]
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(role_start="<<SYS>>")


def test_segments_match_depth_first_traversal(trees, tokenizer):
    roots = {}
    for conv_id, turns in sorted(
        expected_turns().items(), key=lambda item: (item[0] is None, item[0])
    ):
        children = roots
        for turn in turns:
            children = children.setdefault(turn, (conv_id, {}))[1]

    expected, lengths = {}, defaultdict(int)

    def traverse(tree_id, turn, children, ancestor_offsets):
        token_ids, loss_mask = TEMPLATE.encode(tokenizer, *turn)
        start = lengths[tree_id]
        lengths[tree_id] += len(token_ids)
        position_ids = [
            len(ancestor_offsets) + offset for offset in range(len(token_ids))
        ]
        expected[tree_id, start] = token_ids, position_ids, loss_mask, ancestor_offsets
        for child, (_, grandchildren) in children.items():
            traverse(
                tree_id,
                child,
                grandchildren,
                [*ancestor_offsets, *range(start, start + len(token_ids))],
            )

    for turn, (tree_id, children) in roots.items():
        traverse(tree_id, turn, children, [])
    segments = trees.segments.collect()
    assert len(segments) == len(expected) < len(ROWS) / 2
    for row in segments:
        ancestor_offsets = [
            offset for interval in row.ancestors for offset in range(*interval)
        ]
        assert (
            row.token_ids,
            row.position_ids,
            row.loss_mask,
            ancestor_offsets,
        ) == expected[row.tree_id, row.start]


def test_all_conversations_round_trip(trees):
    expected = set()
    for conv_id, turns in expected_turns().items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(
            f"[INST]{TEMPLATE.escape(role)}[/INST]{TEMPLATE.escape(text)}</s>"
            for role, text in turns
        )
        transcript_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        expected.add(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(assistant_text),
                assistant_digest,
                len(formatted),
            )
        )
    assert (
        set(map(tuple, compute_transcript_digests(trees).drop("tree_id").collect()))
        == expected
    )


def test_split_and_unsplit_conversations_share_prefix(
    spark, workspace, tokenizer, configure
):
    configure({COALESCE_PARTITIONS_SETTING: "false"})
    rows = [
        (conv_id, turn, "user", "ok")
        for conv_id, num_turns in [(1, 5), (2, 300)]
        for turn in range(num_turns)
    ]
    chat_trees = format_conversations(
        table(spark, rows, SCHEMA), tokenizer, workspace, turns_per_task=10
    )
    turn_length = len(TEMPLATE.encode(tokenizer, "user", "ok")[0])
    actual = sorted(
        (row.tree_id, row.start, row.position_ids[0], row.conversations)
        for row in chat_trees.segments.collect()
    )
    assert actual == [
        (1, turn * turn_length, turn * turn_length, 2 if turn < 5 else 1)
        for turn in range(300)
    ]


def test_empty_input_produces_no_trees(spark, workspace, tokenizer):
    assert compute_transcript_digests(
        format_conversations(table(spark, [], SCHEMA), tokenizer, workspace)
    ).isEmpty()
