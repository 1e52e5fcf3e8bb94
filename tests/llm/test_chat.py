"""Round-trip tests for chat formatting. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmpanel.llm.chat import audit_formatting, format_conversations
from firmpanel.llm.chat_grammar import INSTRUCT_TEMPLATE, ChatSyntaxError, ChatTemplate
from tests.comparing import assert_rows_equal
from tests.llm.corpus import table
from tests.settings import sql_settings

# This template's markers can overlap each other and the end of a turn's text.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"user": ("<<", ">>"), "assistant": ("<>", "##")}, escape="\\"
)
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[TEXT]",
    *"␛\\<>#[/s\n😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS


def make_turns_df(spark, rows):
    turns_df = table(spark, rows, "conv_id long, turn long, role string, text string")
    return turns_df.withColumns({"loss": F.lit(1), "part": F.lit(1)}).repartition(3)


def expected_digest_row(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from([INSTRUCT_TEMPLATE, OVERLAPPING_TEMPLATE]),
    st.lists(st.tuples(ROLES, TEXTS)),
)
def test_render_and_parse_round_trip(template, turns):
    rendered = "".join(template.render(role, text)[0] for role, text in turns)
    assert [(turn.role, turn.text) for turn in template.parse(rendered)] == turns


def test_escapes_only_conflicting_content_and_loss_mask_covers_assistant_turns(spark):
    rows = [
        (1, 1, "assistant", "😀</s>"),
        (1, 0, "user", r"a\b <b> [x]"),
        (1, 2, "tool", "[INST]"),
    ]
    text = r"[INST]a\b <b> [x][/INST]<s>😀<␛/s></s>[ROLE]tool[TEXT][␛INST][/ROLE]"
    loss_spans = [{"start": 27, "end": 33}]
    assert_rows_equal(
        format_conversations(make_turns_df(spark, rows)), [(1, 0, 0, text, loss_spans)]
    )


def test_edge_case_rows_round_trip(spark):
    long_text = "[INST] é" * 200_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
        ],
        *[(None, 0, "assistant", "twice")] * 2,
        *[(2, n, "assistant", long_text) for n in range(3)],
        (3, 0, "assistant", ""),
    ]
    assert_rows_equal(
        audit_formatting(make_turns_df(spark, rows)).drop("formatted_chars"),
        [
            expected_digest_row(
                1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
            ),
            expected_digest_row(None, [("assistant", "twice")] * 2),
            expected_digest_row(2, [("assistant", long_text)] * 3),
            expected_digest_row(3, [("assistant", "")]),
        ],
    )


def test_long_conversation_is_split_across_partitions_at_turn_boundaries(spark):
    rows = [(1, n, "assistant", f"answer {n}") for n in range(500)]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), section_turns=50, part_chars=200
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = sorted(
            formatted_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert len({part.task for part in parts}) > 3
    assert max(len(part.text) for part in parts) < 220
    loss_texts = [
        part.text[span.start : span.end] for part in parts for span in part.loss
    ]
    assert loss_texts == [row[3] for row in rows]


def test_part_numbers_stay_consecutive_after_oversized_turn(spark):
    texts = ["a", "b" * 500, "c", "d"]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)]
    parts = format_conversations(make_turns_df(spark, rows), part_chars=100).collect()
    loss_texts = {
        part.part: [part.text[span.start : span.end] for span in part.loss]
        for part in parts
    }
    assert loss_texts == {0: texts[:2], 1: texts[2:]}


@pytest.mark.parametrize("section_turns", [50, None])
def test_plan_has_one_shuffle_and_one_map_in_arrow(spark, capsys, section_turns):
    turns_df = table(
        spark,
        [(1, 0, "user", "a")],
        "conv_id long, turn long, role string, text string",
    )
    format_conversations(turns_df, section_turns=section_turns).explain("formatted")
    plan = capsys.readouterr().out
    assert (plan.count(") Exchange"), plan.count(") MapInArrow")) == (1, 1)


def test_empty_table(spark):
    assert audit_formatting(make_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "text", ["x<s></s>", "<s>open", "<s>a[/INST]", "</s>", "<s></s>x"]
)
def test_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        list(INSTRUCT_TEMPLATE.parse(text))


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="contain another"):
        ChatTemplate({"user": ("<u>", "<u>>")})
