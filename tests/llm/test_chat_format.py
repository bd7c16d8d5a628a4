"""Chat formatting tests. All turns are synthetic, and some deliberately inject template markers."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderstar.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from tests.builders import make_dataframe
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TURN_SCHEMA,
    make_long_text,
    with_conflicting_columns,
)

INJECTION_STRINGS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|im_sep|>",
    "<\\|",
    *"<|\\\n",
    "$1",
]


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "Yes 🌶"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "<|im_end|>?"),
    ]
    turns += [(1, 3, "assistant", "ok")]
    [(_, _, text, mask)] = collect_rows(
        format_conversations(make_dataframe(spark, TURN_SCHEMA, turns))
    )
    assert text == (
        "<|im_start|>user\nHi<|im_sep|><\\|im_end|>?<|im_end|>\n"
        "<|im_start|>assistant\nYes 🌶<|im_sep|>ok<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in mask] == ["Yes 🌶", "ok"]


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_turns_and_masked_text_round_trip(spark, turns_per_part):
    rng = random.Random(turns_per_part)
    roles = ["user", "assistant", "assistant", None, "tool +%\n<|im_end|>"]

    def make_turn(conv_id: int | None, turn_number: int | None) -> tuple:
        text = rng.choice(
            [
                *EDGE_CASE_TEXTS,
                *("".join(rng.choices(INJECTION_STRINGS, k=4)) for _ in range(9)),
            ]
        )
        return conv_id, turn_number, rng.choice(roles), text

    conv_ids = [None, *range(30)]
    turn_numbers = [None, *range(-2, 9)]
    turns = [
        make_turn(rng.choice(conv_ids), rng.choice(turn_numbers)) for _ in range(600)
    ]
    turns += [
        *turns[:20],
        *(make_turn(99, k) for k in range(300)),
        (98, 0, "assistant", make_long_text()),
    ]
    expected = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        ((c, n is None, n or 0, role or "", text or "") for c, n, role, text in turns),
        key=lambda row: row[1:],
    ):
        expected[conv_id].append({"role": role, "text": text})

    turns_df = with_conflicting_columns(make_dataframe(spark, TURN_SCHEMA, turns))
    parts = format_conversations(turns_df, turns_per_part=turns_per_part)
    parsed_df = parts.orderBy(F.asc_nulls_last("part")).select(
        "conv_id",
        parse_turns("formatted"),
        extract_masked_texts(parts.formatted, parts.loss_mask),
    )
    actual = defaultdict(list)
    for conv_id, part_turns, masked_texts in collect_rows(parsed_df):
        assert masked_texts == [
            turn["text"] for turn in part_turns if turn["role"] == "assistant"
        ]
        assert conv_id != 99 or len(part_turns) <= turns_per_part
        actual[conv_id] += part_turns
    assert actual == expected


def test_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    formatted = format_conversations(
        make_dataframe(spark, TURN_SCHEMA, [(1, 0, "user", "Hi")])
    )
    formatted.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert format_conversations(make_dataframe(spark, TURN_SCHEMA, [])).count() == 0
