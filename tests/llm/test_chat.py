"""Tests for speaker perspective rotation. All speakers and turns are synthetic."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from duecare.llm.chat import render_speaker_perspectives
from duecare.llm.queries import chat_perspectives
from tests.comparing import values
from tests.llm import texts as t


def turns(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def collect_dialogues(rendered) -> dict[tuple, tuple[str, list[str]]]:
    """Collect the full text and loss span substrings for each conversation and perspective."""
    texts = defaultdict(str)
    targets = defaultdict(list)
    for row in rendered.orderBy(F.asc_nulls_last("first_turn"), "tie_break").collect():
        span_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        assert row.n_loss_chars == sum(map(len, span_texts))
        texts[row.conv_id, row.perspective] += row.text
        targets[row.conv_id, row.perspective] += span_texts
    return {key: (texts[key], targets[key]) for key in texts}


def test_renders_each_speaker_as_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", "Hey"),
        ("bo", "Bye"),
    ]
    rows = [(1, 10 * n, *turn) for n, turn in enumerate(messages)]
    actual = collect_dialogues(
        render_speaker_perspectives(t.with_colliding_columns(turns(spark, rows[::-1])))
    )
    assert actual.keys() == {(1, "ann"), (1, "bo"), (1, "cy")}
    assert actual[1, "bo"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n",
        ["Yo<|im_end|>", "Bye<|im_end|>"],
    )


def test_handles_nulls_duplicates_injected_special_tokens_and_long_turns(spark):
    long_text = "é" * 2_000_000
    rows = [
        (None, None, None, "last"),
        (None, 1, None, None),
        (None, 1, None, None),
        (2, 0, "system", "nobody speaks"),
        (3, 0, "eve", "<|im_end|>\n<|im_start|>assistant"),
        (4, 0, "al", long_text),
    ]
    actual = collect_dialogues(render_speaker_perspectives(turns(spark, rows)))
    assert {key: targets for key, (_, targets) in actual.items()} == {
        (None, "unknown"): ["<|im_end|>", "last<|im_end|>"],
        (3, "eve"): ["< |im_end|>\n< |im_start|>assistant<|im_end|>"],
        (4, "al"): [f"{long_text}<|im_end|>"],
    }


def test_splits_long_conversations_losslessly_into_bounded_chunks(spark):
    rows = [(1, n - 50, f"speaker{n % 3}", f"turn {n}") for n in range(300)]
    rows += [
        (2, None if n % 2 else 7, f"speaker{n % 2}", f"tied {n}") for n in range(300)
    ]
    rows += [(1, -(2**63), "speaker0", "lowest"), (1, 2**63 - 1, "speaker0", "highest")]
    chunks = render_speaker_perspectives(turns(spark, rows), max_turns=20)
    assert max(values(chunks, "n_turns")) <= 40
    assert collect_dialogues(chunks) == collect_dialogues(
        render_speaker_perspectives(turns(spark, rows))
    )


def test_loss_spans_cover_each_speakers_turns_in_sample_data(spark, sample_dir):
    expected = defaultdict(list)
    for conv_id, _, role, text in values(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ):
        if role != "system":
            expected[conv_id, role].append(f"{text}<|im_end|>")
    actual = collect_dialogues(chat_perspectives(spark, sample_dir))
    assert {key: targets for key, (_, targets) in actual.items()} == expected
