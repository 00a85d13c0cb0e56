"""Test that conversations round-trip through formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordermart.llm import chat
from ordermart.llm.queries import conversation_digests
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    make_text,
    read_stored_rows,
    normalize_rows,
    with_conflicting_columns,
)


def make_turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        results.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return results


def test_applies_minimal_escaping_per_turn(spark):
    texts = ["a < b &#1;", "</s> &#1;", "&#60;"]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (row,) = chat.format_conversations(make_turns(spark, rows)).collect()
    assert row.formatted == (
        "[INST]user[/INST]a < b &#1;</s>"
        "[INST]assistant[/INST]&#60;/s> &#1;</s>"
        "[INST]user[/INST]&#38;#60;</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "&#60;/s> &#1;"
    ]
    assert row.n_escaped == 2


@pytest.mark.parametrize("template", [chat.INSTRUCTION_TEMPLATE, chat.HEADER_TEMPLATE])
def test_escaping_prevents_control_token_injection(spark, template):
    rng = random.Random(0)
    partial_tokens = [
        part for token in template.controls for part in (token[:2], token[2:])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        *"&#\\𝒜",
        "&#60;",
        "&#38;",
        "&#91;",
        "38;",
        "$1",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [(make_fuzz_text(), make_fuzz_text()), ("assistant", make_fuzz_text())]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(make_turns(spark, rows), template)
    loss_col = chat.extract_loss_text(F.col("formatted"), F.col("loss_spans"), template)
    parsed_df = formatted_df.select(
        "conv_id", "formatted", template.parse(F.col("formatted")), loss_col
    )
    for conv_id, text, parsed, loss_text in parsed_df.collect():
        assert [tuple(turn) for turn in parsed] == conversations[
            conv_id
        ] and loss_text == conversations[conv_id][1][1]
        assert [text.count(token) for token in template.controls] == [2, 2, 2, 0]


def test_malformed_text_parses_to_null(spark):
    malformed_texts = [
        "x",
        "[INST]a[/INST]b",
        "[INST]a</s>b[/INST]",
        "[INST]a[/INST]<s></s>",
        "</s>",
    ]
    df = spark.createDataFrame([(text,) for text in malformed_texts], "text string")
    assert (
        df.where(chat.INSTRUCTION_TEMPLATE.parse(F.col("text")).isNotNull()).collect()
        == []
    )


def test_sample_and_edge_case_digests_match_reference_without_python_udfs(
    spark, sample
):
    rows = read_stored_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    rows += [
        (-1, None, "assistant", "last"),
        (-1, 0, None, None),
        (-1, 1, "assistant", ""),
    ]
    rows += [(-2, 0, "assistant", text) for text in ("b", "\ufeffa", "b", "&#6", "0;")]
    rows += [(None, 0, "assistant", make_text(50_000, "long"))]
    rows += [(-3, turn, "assistant", f"é{turn}") for turn in range(5_000)]
    result_df = conversation_digests(make_turns(spark, rows))
    assert normalize_rows(row[:5] for row in result_df.collect()) == normalize_rows(
        expected_digests(rows)
    )
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(result_df))


def test_segments_are_bounded_and_concatenate_to_full_conversation(spark):
    turn_numbers = [*range(-3, 1_000), 7, None]
    roles = ("user", "assistant")
    rows = [(1, turn, roles[i % 2], f"</s>{i}") for i, turn in enumerate(turn_numbers)]
    (conversation,) = chat.format_conversations(make_turns(spark, rows)).collect()
    segments_df = chat.format_conversations(make_turns(spark, rows), segment_turns=50)
    segments = segments_df.orderBy(F.asc_nulls_last("segment")).collect()
    assert "".join(segment.formatted for segment in segments) == conversation.formatted
    assert max(segment.n_escaped for segment in segments) == 51

    def get_loss_texts(*formatted_rows) -> list[str]:
        return [
            row.formatted[start:end]
            for row in formatted_rows
            for start, end in row.loss_spans
        ]

    assert get_loss_texts(*segments) == get_loss_texts(conversation)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(make_turns(spark, [])).collect() == []
