"""Tests for prefix-target expansion. All chat turns are synthetic."""

import hashlib
import random

from ratingshift.llm.chat_examples import (
    TURN_END,
    TURN_START,
    TURNS_PER_TASK,
    expand_prefix_targets,
    parse_turns,
)
from ratingshift.llm.queries import chat_example_digests
from tests.compare import assert_same_rows
from tests.llm.tables import (
    assert_no_python_operators,
    get_plan_operators,
    with_clashing_columns,
)


def make_conversations(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def get_loss_text(example) -> str:
    return example.text[example.loss_start : example.loss_end]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_all_prior_turns(spark):
    messages = [
        ("system", "🙂"),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "Go"),
        ("assistant", ""),
        ("user", "?"),
    ]
    turns_df = make_conversations(
        spark, [(7, turn, *row) for turn, row in enumerate(messages)][::-1]
    )
    formatted_turns = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    ]

    examples_df = expand_prefix_targets(with_clashing_columns(turns_df))
    assert_no_python_operators(examples_df)
    assert [
        (row.n_turns, row.text, get_loss_text(row))
        for row in sorted(examples_df.collect())
    ] == [
        (3, "".join(formatted_turns[:3]), "Héllo<|im_end|>"),
        (5, "".join(formatted_turns[:5]), "<|im_end|>"),
    ]
    with_unanswered_df = expand_prefix_targets(
        turns_df, train_end_marker=False, keep_unanswered=True
    )
    assert [
        (row.n_turns, get_loss_text(row))
        for row in sorted(with_unanswered_df.collect())
    ] == [(3, "Héllo"), (5, ""), (6, "")]


def test_role_and_text_cannot_inject_turn_markers(spark):
    rng = random.Random(1)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<\\n",
        "<\\|",
        "assistant",
        "🙂",
        "$1",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in "rt")
        for _ in range(400)
    ]
    turns_df = make_conversations(
        spark, [(0, turn, *row) for turn, row in enumerate(messages)]
    )
    last_example_df = expand_prefix_targets(turns_df, keep_unanswered=True).filter(
        f"n_turns = {len(messages)}"
    )
    text, parsed_turns = last_example_df.selectExpr("text", parse_turns("text")).first()
    assert text.count(TURN_START) == text.count(TURN_END) == len(messages)
    assert parsed_turns == messages


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "ü" * 1_000_000
    rows = [
        *[(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, None, "late")],
        *[(1, 1, "assistant", "twice")] * 2,
        (2, 0, "assistant", None),
        (3, 0, "user", "unanswered"),
        (None, 0, "assistant", long_text),
    ]
    digests_df = chat_example_digests(make_conversations(spark, rows)).drop(
        "formatted_chars"
    )
    first_transcript = "user\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\n\nlate\n"
    expected = [
        (1, 5, sha256(first_transcript), 10, sha256("twicetwice"), 3),
        (2, 1, sha256("assistant\n\n"), 0, sha256(""), 1),
        (3, 1, sha256("user\nunanswered\n"), 0, sha256(""), 1),
        (
            None,
            1,
            sha256(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
            1,
        ),
    ]
    assert_same_rows(digests_df, expected)
    assert expand_prefix_targets(make_conversations(spark, [])).isEmpty()


def test_long_conversation_is_expanded_across_multiple_tasks(spark):
    num_turns = 10 * TURNS_PER_TASK
    turns_df = make_conversations(
        spark, [(0, turn, "assistant", str(turn)) for turn in range(num_turns)]
    )
    examples = (
        expand_prefix_targets(turns_df, False)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert [get_loss_text(example) for example in sorted(examples)] == list(
        map(str, range(num_turns))
    )
    assert len({example.task for example in examples}) > 2


def test_short_conversations_shuffle_once_even_when_regrouped(spark):
    examples_df = expand_prefix_targets(
        make_conversations(spark, [(0, 0, "assistant", "Hi")])
    )
    regrouped_df = examples_df.filter("NOT spread").groupBy("conv_id").max("loss_end")
    assert get_plan_operators(regrouped_df).count("Exchange") == 1


def test_conversations_round_trip_at_and_above_repartition_threshold(spark):
    lengths = (
        TURNS_PER_TASK,
        TURNS_PER_TASK + 1,
        2 * TURNS_PER_TASK,
        3 * TURNS_PER_TASK + 5,
    )
    texts_by_length = {
        length: [f"ä<|{turn}" for turn in range(length)] for length in lengths
    }
    rows = [
        (length, turn, "assistant", text)
        for length, texts in texts_by_length.items()
        for turn, text in enumerate(texts)
    ]
    expected = [
        (
            n,
            n,
            sha256("".join(f"assistant\n{text}\n" for text in texts)),
            sum(map(len, texts)),
            sha256("".join(texts)),
        )
        for n, texts in texts_by_length.items()
    ]
    assert_same_rows(
        chat_example_digests(make_conversations(spark, rows)).drop(
            "formatted_chars", "n_examples"
        ),
        expected,
    )
