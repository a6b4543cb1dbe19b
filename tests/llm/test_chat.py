"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.support.frames import frame
from trackmill.llm.chat import ChatFormat, audit_conversations, format_conversations
from trackmill.llm.queries import BYTE_VOCABULARY, PACKING_VOCABULARY
from trackmill.llm.tokenization import load_json_tokenizer, tokenizer_path

FIRST_SPECIAL_ID = 50256

fragments = [
    "\\",
    "<",
    "<turn>",
    "<text>",
    "</turn>",
    "<\\/turn>",
    "<|endoftext|>",
    *"a \n😀語",
]
adversarial_texts = st.lists(st.sampled_from(fragments), max_size=8).map("".join)
word_fragments = [*fragments, "it's", " word", "é.", "12", "\u00a0", "  ", *".,!'\t"]
mixed_texts = st.lists(st.sampled_from(word_fragments), max_size=12).map(
    "".join
) | st.text(max_size=20)
conversations = st.lists(st.tuples(st.sampled_from(["user", "assistant"]), mixed_texts))


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def chat(tokenizer):
    return ChatFormat(tokenizer)


@pytest.fixture(scope="module")
def library(tokenizer):
    reference_tokenizer = load_json_tokenizer(tokenizer)
    reference_tokenizer.add_special_tokens(["<turn>", "<text>", "</turn>"])
    return reference_tokenizer


def make_turns(spark, rows):
    turns = frame(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(turns.repartition(3))


def expected_audit(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_texts, adversarial_texts),
        max_size=4,
    )
)
def test_text_cannot_inject_turns_or_shift_loss_mask(chat, turns):
    text, spans = chat.render(turns, ["assistant"])
    ids, mask = chat.encode(text, spans)
    assert chat.parse(chat.decode(ids.tolist())) == turns
    assert (ids >= FIRST_SPECIAL_ID).sum() == 3 * len(turns)
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert chat.unescape(chat.decode(ids[mask].tolist())) == assistant_text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(conversations, min_size=1, max_size=3))
def test_batch_ids_and_masks_match_reference_tokenizer(chat, library, batch):
    texts, spans = zip(*(chat.render(turns, ["assistant"]) for turns in batch))
    ids, mask, offsets = chat.encode_batch(texts, spans)
    for text, byte_spans, begin, end in zip(texts, spans, offsets, offsets[1:]):
        expected = library.encode(text, add_special_tokens=False)
        char_spans = [
            range(*(len(text.encode()[:offset].decode()) for offset in span))
            for span in byte_spans
        ]
        expected_mask = [
            any(start in char_span for char_span in char_spans)
            for start, _ in expected.offsets
        ]
        assert ids[begin:end].tolist() == expected.ids
        assert mask[begin:end].tolist() == expected_mask


def test_rejects_lossy_tokenizer():
    lossy = ChatFormat(tokenizer_path(PACKING_VOCABULARY))
    with pytest.raises(ValueError, match="byte-level"):
        lossy.encode(*lossy.render([("assistant", "Two  words")], ["assistant"]))


def test_applies_chat_template_and_loss_mask(spark, chat, tokenizer):
    rows = [(1, 1, "assistant", "Hello </turn>"), (1, 0, "user", "Hi")]
    [row] = format_conversations(make_turns(spark, rows), tokenizer).collect()
    assert (
        row.text
        == "<turn>user<text>Hi</turn><turn>assistant<text>Hello <\\/turn></turn>"
    )
    assert chat.decode(list(compress(row.ids, row.loss_mask))) == "Hello <\\/turn>"


def test_round_trips_nulls_ties_duplicates_and_long_texts(spark, tokenizer):
    long_text = RandomTextGenerator(1).text(20_000)
    ordered = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, None, "c"),
    ]
    ordered += [
        (1, "assistant", long_text),
        (1, "assistant", None),
        (None, "assistant", "last"),
    ]
    rows = [(1, *turn) for turn in reversed(ordered)]
    rows += [(None, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    formatted = format_conversations(make_turns(spark, rows), tokenizer)
    assert [
        row[:5]
        for row in collect_sorted_by_id(audit_conversations(formatted, tokenizer))
    ] == [
        expected_audit(1, [turn[1:] for turn in ordered]),
        expected_audit(None, [("assistant", text) for text in EDGE_CASE_TEXTS]),
    ]


def test_splits_oversized_conversation_losslessly(spark, at_scale, chat, tokenizer):
    turns = [(("user", "assistant")[i % 2], f"say {i}") for i in range(600)]
    rows = [(0, i, *turn) for i, turn in enumerate(turns)] + [(1, 0, "user", "alone")]
    formatted = format_conversations(
        make_turns(spark, rows), tokenizer, part_chars=2000
    )
    parts = formatted.filter("conv_id = 0").orderBy("part").collect()
    ids, _ = chat.encode(*chat.render(turns, ["assistant"]))
    assert len({row.part >> 32 for row in parts}) > 1
    assert [token_id for row in parts for token_id in row.ids] == ids.tolist()
    assert collect_sorted_by_id(audit_conversations(formatted, tokenizer))[0][
        :5
    ] == expected_audit(0, turns)


def test_is_whole_is_true_only_for_unsplit_conversations(spark, tokenizer):
    turns = [("assistant", f"answer {i}") for i in range(3)]
    rows = [(0, i, *turn) for i, turn in enumerate(turns)] + [(1, 0, *turns[0])]
    formatted = format_conversations(make_turns(spark, rows), tokenizer, part_chars=1)
    flags = formatted.select("conv_id", "is_whole").collect()
    assert sorted(flags) == [(0, False)] * 3 + [(1, True)]
    audits = [
        row[:5]
        for row in collect_sorted_by_id(audit_conversations(formatted, tokenizer))
    ]
    assert audits == [expected_audit(0, turns), expected_audit(1, turns[:1])]


def test_handles_empty_input(spark, tokenizer):
    formatted = format_conversations(make_turns(spark, []), tokenizer)
    assert audit_conversations(formatted, tokenizer).collect() == []
