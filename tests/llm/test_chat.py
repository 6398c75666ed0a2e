"""Test chat layout normalization and the chat template. All conversations are synthetic."""

import json
import random
import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, get_sample_dir
from tillwatch.llm import chat_layouts, chat_template, jobs
from tillwatch.llm.chat_layouts import TURNS_SCHEMA, TurnSpec, canonical_turns

SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]


def make_messages(
    role_key: str, text_key: str, turns: list[tuple] = SAMPLE_TURNS
) -> list[dict]:
    return [{role_key: role, text_key: text} for role, text in turns]


def test_normalizes_all_layouts_to_canonical_turns(spark):
    content_parts = [{"type": "text", "text": "q"}, {"text": "!"}]
    cases = [
        ({"turns": make_messages("role", "text")}, "turns", SAMPLE_TURNS),
        (
            {"messages": make_messages("role", "content"), "meta": {"prompt": 1.5}},
            "messages",
            SAMPLE_TURNS,
        ),
        (
            {
                "messages": make_messages(
                    "role", "content", [(None, "q"), ("tool", None)]
                ),
                "system": "",
            },
            "messages",
            [("system", ""), ("", "q"), ("tool", "")],
        ),
        (
            {"messages": [{"role": "user", "content": content_parts}]},
            "message_parts",
            [("user", "q!")],
        ),
        (
            {
                "conversations": make_messages(
                    "from", "value", [("human", "q"), ("gpt", "a")]
                )
            },
            "conversations",
            SAMPLE_TURNS,
        ),
        ({"instruction": "q", "input": "", "output": "a"}, "instruction", SAMPLE_TURNS),
        (
            {"output": 4, "input": "2+2", "instruction": "Add", "system": None},
            "instruction",
            [("user", "Add\n\n2+2"), ("assistant", "4")],
        ),
        (
            {"prompt": "q", "completion": "a", "a: <b>, `c`": []},
            "prompt_completion",
            SAMPLE_TURNS,
        ),
        ({"prompt": "q", "response": "a"}, "prompt_response", SAMPLE_TURNS),
        (
            {"question": {"text": "q"}, "answer": {"text": "a"}},
            "question_answer",
            SAMPLE_TURNS,
        ),
        ({"prompt": "q"}, None, None),
        ({"wrapped": {"prompt": "q", "response": "a"}}, None, None),
    ]
    records = [
        *(json.dumps(record) for record, *_ in cases),
        None,
        "",
        "{broken",
        "[1]",
    ]
    records_df = spark.createDataFrame(
        list(enumerate(records)), "parsed int, record string"
    )
    result = canonical_turns(
        records_df.withColumns({"turns": F.lit(0), "layout": F.lit(0)})
    )
    expected = [case[1:] for case in cases] + [(None, None)] * 4
    assert [
        row[1:] for row in collect_rows(result, "parsed", "layout", "turns")
    ] == expected


def test_extracts_nested_field_paths_and_rejects_ambiguous_layouts(spark):
    record = F.parse_json(
        F.lit('{"b": [{"c": [[1.5]]}, {"d e": null}], "a": {"x": {}, "y": "z"}}')
    )
    (paths,) = spark.range(1).select(chat_layouts.extract_field_paths(record)).first()
    assert paths == ["a.y", "b[].c[][]", "b[].d e"]
    with pytest.raises(ValueError, match="same fields"):
        canonical_turns(
            None,
            layouts={"one": [TurnSpec("user", "a")], "two": [TurnSpec("bot", "a")]},
        )


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(1)
    fragments = [*chat_template.CONTROL_STRINGS, *"\\<|>/s$1\n\r\u2028😀", "assistant"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "</s>é" * 50_000)], SAMPLE_TURNS * 5000]
    chats_df = spark.createDataFrame(
        list(enumerate([*chats, None])), f"n int, turns {TURNS_SCHEMA}"
    )
    formatted_col = F.col("formatted")
    mask_col = F.col("loss_mask")
    parsed_cols = chat_template.parse_turns(
        formatted_col
    ), chat_template.extract_loss_text(formatted_col, mask_col)
    *actual_rows, null_row = collect_rows(
        chat_template.format_chats(chats_df), "n", formatted_col, mask_col, *parsed_cols
    )
    assert null_row[1:] == (None,) * 4
    for turns, (_, formatted, mask, parsed_turns, loss_text) in zip(
        chats, actual_rows, strict=True
    ):
        assert (
            parsed_turns == turns
            and formatted.count("</s>") == len(turns)
            and "[INST]" not in formatted
        )
        selected_text = "".join(
            c for c, bit in zip(formatted, mask, strict=True) if bit == "1"
        )
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert loss_text == re.sub(r"(?s)\\(.)", r"\1", selected_text) == assistant_text


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [(1, None, "user", "last"), (1, 2, "user", None), (1, 2, "assistant", "b")]
    rows += [(1, 1, None, "a"), (1, 1, None, "a"), (None, 0, "user", "no id")]
    turns_df = spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string"
    )
    assert collect_rows(
        chat_layouts.collect_turns(turns_df.withColumn("turns", F.lit(0)))
    ) == [
        (None, [("user", "no id")]),
        (1, [("", "a"), ("", "a"), ("assistant", "b"), ("user", ""), ("user", "last")]),
    ]
    assert chat_template.format_chats(
        chat_layouts.collect_turns(turns_df.limit(0))
    ).isEmpty()


def test_sample_round_trips_without_python_udfs(spark, all_plans):
    data_dir = get_sample_dir("sf0.01")
    rows = sorted(
        zip(*pq.read_table(f"{data_dir}/conversations.parquet").to_pydict().values())
    )
    expected = [
        (conv_id, [row[2:] for row in group])
        for conv_id, group in groupby(rows, lambda row: row[0])
    ]
    chats_df = jobs.formatted_conversations(spark, data_dir)
    assert (
        collect_rows(
            chats_df.select("conv_id", chat_template.parse_turns(chats_df.formatted))
        )
        == expected
    )
    assert not re.search(
        "Python|Arrow", all_plans(canonical_turns, chats_df, "formatted")
    )
