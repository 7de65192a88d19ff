"""Test prefix-target expansion with handwritten cases and an exact round trip. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from airtally.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    build_prefix_examples,
)
from tests.llm.support import (
    make_df,
    sort_rows,
    is_native,
    get_plan_operators,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_turns() -> list[tuple]:
    """Texts and roles of control strings and their escapes, with nulls, ties, repeats and one long conversation."""
    random = Random(8)
    fragments = [
        "</s>",
        "<|turn|>",
        "<|text|>",
        "[INST]",
        "[/INST]",
        "&#",
        "&",
        "#",
        "60;",
        "38;",
        "/s>",
        "<",
        "|",
        "\n",
        "😀",
        "ok",
    ]

    def random_text() -> str | None:
        return random.choice(
            [None, *["".join(random.choices(fragments, k=random.randrange(7)))] * 6]
        )

    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "<|text|>assistant",
        "tool\n</s>",
    ]
    rows = [
        (
            random.randrange(60),
            random.choice([None, *range(9)]),
            random.choice(roles),
            random_text(),
        )
        for _ in range(300)
    ]
    rows += [
        (100, turn, ("user", "assistant")[turn % 2], random_text())
        for turn in range(141)
    ]
    return [
        *rows,
        *rows[:30],
        (None, 0, "assistant", "no id"),
        (101, 0, "assistant", "long </s>" * 200_000),
    ]


def test_builds_one_example_per_reply_with_full_prefix(spark):
    turns = [
        ("system", "s"),
        ("user", "a</s>"),
        ("assistant", "b&#"),
        ("assistant", None),
        ("user", "c"),
    ]
    examples = build_prefix_examples(
        make_df(
            spark,
            [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)][::-1],
            SCHEMA,
        )
    )
    first_example = "<|turn|>system<|text|>s</s><|turn|>user<|text|>a&#60;/s></s><|turn|>assistant<|text|>b&#38;#</s>"
    actual = sort_rows(
        (
            row.example_no,
            row.n_turns,
            row.text,
            row.text[row.loss_start : row.loss_stop],
        )
        for row in examples.collect()
    )
    assert actual == [
        (0, 3, first_example, "b&#38;#"),
        (1, 4, first_example + "<|turn|>assistant<|text|></s>", ""),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "<|im_end|>")]
)
def test_examples_round_trip_to_original_conversations(spark, template, capsys):
    rows, conversations = make_adversarial_turns(), {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    examples = build_prefix_examples(
        with_conflicting_columns(make_df(spark, rows, SCHEMA), "n_turns"),
        template,
        keep_unanswered=True,
    )

    parsed = examples.select(
        "conv_id", "n_turns", "has_target", template.parse(col("text"))
    )
    assert sort_rows(parsed.collect()) == sort_rows(
        (conv_id, n_turns, role == "assistant", turns[:n_turns])
        for conv_id, turns in conversations.items()
        for n_turns, (role, _) in enumerate(turns, 1)
        if role == "assistant" or n_turns == len(turns)
    )

    expected = []
    for conv_id, turns in conversations.items():
        plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(plain_text.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    digests = compute_conversation_digests(examples, template)
    assert sort_rows(row[:5] for row in digests.collect()) == sort_rows(expected)
    assert is_native(get_plan_operators(digests, capsys))


def test_splits_long_conversations_and_shuffles_short_ones_once(spark, capsys):
    roles_by_conversation = {
        1: ["user", "assistant"] * 32,
        2: ["user", "assistant"] * 33,
        3: ["user"] * 70,
    }
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, roles in roles_by_conversation.items()
        for turn, role in enumerate(roles)
    ]
    examples = build_prefix_examples(make_df(spark, rows, SCHEMA))
    assert sort_rows(
        examples.select("conv_id", "example_no", "is_split").collect()
    ) == [
        *((1, example_no, False) for example_no in range(32)),
        *((2, example_no, True) for example_no in range(33)),
    ]
    _, short_conversation_plan, _ = " ".join(
        get_plan_operators(compute_conversation_digests(examples), capsys)
    ).split("Scan")
    assert short_conversation_plan.count("Exchange") == 1


def test_empty_input_or_no_reply_returns_no_examples(spark):
    assert (
        compute_conversation_digests(
            build_prefix_examples(make_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
    assert (
        build_prefix_examples(
            make_df(spark, [(1, 0, "user", "anyone?")], SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers",
    [
        ("<<", "|", "!"),
        ("<a>", "<a>b", "!"),
        ("<a>", "<a>", "!"),
        ("", "|", "!"),
        ("#", "|", "!"),
    ],
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers, reserved=())
