"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tillhouse.llm.chat import ChatCodec, ChatFormat, audit_chats, format_chats

CONTROL_TOKENS = [*ChatFormat().markers, *ChatFormat().other_controls]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<#/ \né😀", "turn>", "ok"])
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "", "</turn>"])
TURNS = st.lists(st.tuples(ROLES, ADVERSARIAL_TEXTS), min_size=1)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(ChatFormat(), ChatFormat().ranks())


@given(turns=TURNS)
def test_adversarial_content_round_trips_without_injecting_control_tokens(codec, turns):
    token_ids, loss_mask = codec.assembled(turns)
    assert codec.turns(token_ids) == turns
    assert codec.content(token_ids[loss_mask]) == "".join(
        text for role, text in turns if role == "assistant"
    )
    formatted = codec.encoding.decode(token_ids.tolist())
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [
        0
    ] * 4


def test_learn_end_includes_end_of_turn_token_in_loss_mask():
    codec = ChatCodec(ChatFormat(learn_end=True), ChatFormat().ranks())
    token_ids, loss_mask = codec.assembled([("user", "hi"), ("assistant", "")])
    assert list(token_ids[loss_mask]) == [codec.close_id]


def test_long_and_edge_case_conversations_round_trip_in_order(spark):
    long_turns = [
        (("user", "assistant")[i % 2], generate_text(i, 5)) for i in range(300)
    ]
    edge_case_turns = [
        ("", "z"),
        *[("assistant", "a")] * 2,
        ("user", ""),
        ("assistant", "x" * 10**5),
    ]
    rows = [
        *((1, i - 20, *turn) for i, turn in enumerate(long_turns)),
        *(
            (2, i, role or None, text or None)
            for i, (role, text) in zip([0, 0, 0, 1, None], edge_case_turns)
        ),
        *[(None, 4, "assistant", "same")] * 150,
    ]
    sequences = format_chats(
        with_conflicting_columns(table(spark, "conversations", rows[::-1]))
    )
    assert sequences.filter("conv_id = 1").count() == 6
    audits = {row.conv_id: row for row in audit_chats(sequences).collect()}
    for conv_id, turns in {
        1: long_turns,
        2: edge_case_turns,
        None: [("assistant", "same")] * 150,
    }.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert audits[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        )


def test_is_whole_is_set_only_for_single_row_conversations(spark):
    turn_indices = {
        1: [0, 1],
        2: [0, 9],
        3: [1, None],
        4: [-1, 0],
        5: [2] * 5,
        6: [8, 12],
        None: [3],
    }
    rows = [
        (conv_id, i, "assistant", str(i))
        for conv_id, indices in turn_indices.items()
        for i in indices
    ]
    sequences = format_chats(table(spark, "conversations", rows), turns_per_row=4)
    assert {row.conv_id for row in sequences.filter("is_whole").collect()} == {1, None}
    assert {
        row.conv_id: row.loss_sha256 for row in audit_chats(sequences).collect()
    } == {
        conv_id: sha256("".join(map(str, indices)).encode()).hexdigest()
        for conv_id, indices in turn_indices.items()
    }


def test_empty_table(spark):
    assert audit_chats(format_chats(table(spark, "conversations", []))).collect() == []
