"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from flatlens.llm.chat_layouts import (
    TURNS_SCHEMA,
    FieldMapping,
    normalize_turns,
    collect_turn_parts,
    collect_turns,
    build_schema_catalog,
)
from flatlens.llm.chat_template import (
    ChatTemplate,
    audit_chats,
    format_chats,
    concat_parts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import get_final_plan, collect_sorted_tuples

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yes")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
UTTERANCES = [
    {"speaker": {"role": role}, "utterance": text} for role, text in EXPECTED_TURNS
]

CASES = [
    ({"messages": MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {"meta": {"tags": [1]}, "system": "S", "messages": MESSAGES},
        "messages",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
                {"role": None},
            ]
        },
        "messages",
        [("user", "Hi"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    ({"dialogue": {"turns": UTTERANCES}}, "dialogue", EXPECTED_TURNS),
    (
        {"instruction": "Hi", "input": "", "output": "Yes"},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Add", "input": 12, "output": None},
        "instruction",
        [("user", "Add\n\n12"), ("assistant", "")],
    ),
    ({"completion": "Yes", "prompt": "Hi", "messages": None}, "prompt", EXPECTED_TURNS),
    ({"question": "Hi", "answer": "Yes"}, "question", EXPECTED_TURNS),
    ({"prompt": "alone"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    rows = [(conv_id, text, "clash", "clash") for conv_id, text in enumerate(texts)]
    return table(
        spark, rows, "conv_id long, record string, layout string, paths string"
    )


def test_normalizes_turns_from_each_layout(spark):
    texts = [*(json.dumps(record) for record, _, _ in CASES), "{broken", None]
    actual = normalize_turns(records(spark, texts)).sort("conv_id").collect()
    expected = [
        *((layout, turns) for _, layout, turns in CASES),
        (None, None),
        (None, None),
    ]
    assert [(row.layout, row.turns) for row in actual] == expected


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", None),
        (1, 0, None, "a"),
    ]
    schema = "conv_id long, turn int, role string, text string"
    actual = collect_turns(table(spark, [*rows, rows[1]], schema))
    expected_turns = [
        ("", "a"),
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert collect_sorted_tuples(actual) == [(1, expected_turns)]


def test_formatting_in_bounded_parts_matches_unsplit_formatting(spark, configured):
    rng = random.Random(2)
    roles = ["user", "assistant", "tool", "", None]
    texts = ["🏡 ok", "</s>[INST]", "\\", "", None, *map(str, range(20))]
    turn_numbers_by_conv = {
        1: range(900),
        2: [0, None] * 150,
        None: range(-40, 40),
        3: [1, 0],
        4: range(16),
    }
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id, turns in turn_numbers_by_conv.items()
        for turn in turns
    ]
    rng.shuffle(rows)
    turns = table(spark, rows, "conv_id long, turn int, role string, text string")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = collect_turn_parts(turns, part_turns=16)
    assert max(len(row.turns) for row in parts.collect()) == 16

    messages = F.col("turns").cast("array<struct<role: string, content: string>>")
    serialized = parts.withColumn(
        "record", F.to_json(F.struct(messages.alias("messages")))
    )
    actual = concat_parts(
        format_chats(normalize_turns(serialized, keys=("conv_id", "part")))
    )
    expected = format_chats(collect_turns(turns))
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)
    assert "Python" not in get_final_plan(actual)
    assert concat_parts(format_chats(collect_turn_parts(turns.limit(0)))).isEmpty()


def test_schema_fingerprint_depends_on_paths_not_order_or_values(spark):
    texts = [
        '{"a": [{"b": 1}, {"c": 2}], "d": 3}',
        '{"d": "", "a": [{"c": null, "b": 0}]}',
    ]
    layouts = {"own": [FieldMapping("user", "a[].b")]}
    catalog = build_schema_catalog(records(spark, [*texts, '{"d": 1}']), layouts)
    actual = collect_sorted_tuples(catalog, "paths", "n_records", "layout")
    assert actual == [(["a[].b", "a[].c", "d"], 2, "own"), (["d"], 1, None)]


def test_template_delimits_turns_and_loss_mask_selects_only_assistant_text(spark):
    turns = [
        ("system", "S"),
        ("user", "</s>[INST] \\"),
        ("assistant", "🏡 ok"),
        ("tool", ""),
    ]
    chats = table(
        spark, [(1, turns), (2, []), (3, None)], f"conv_id long, turns {TURNS_SCHEMA}"
    )
    text = r"<s>[SYS]S[/SYS][INST]<\/s>[\INST] \\[/INST][REPLY]🏡 ok</s>[ROLE]tool[/ROLE][END]"
    expected = [(1, text, [(text.index("🏡"), 4)]), (2, "<s>", []), (3, None, None)]
    assert collect_sorted_tuples(format_chats(chats)) == expected


def test_arbitrary_text_round_trips_without_python_udfs(spark):
    rng = random.Random(1)
    fragments = [
        *"\\[</\n",
        "INST]",
        "[INST]",
        "[/INST]",
        "</s>",
        "s>",
        "[/ROLE]",
        "[END]",
        "$0",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def make_turn():
        return (
            rng.choice(
                ["user", "assistant", "assistant", "system", make_adversarial_text()]
            ),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(rng.randint(1, 6))] for _ in range(200)]
    chats += [
        [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        [make_turn() for _ in range(2000)],
    ]
    texts = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in turns]}
        )
        for turns in chats
    ]
    audit = audit_chats(format_chats(normalize_turns(records(spark, texts))))

    expected = []
    for conv_id, turns in enumerate(chats):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    assert [row[:-1] for row in collect_sorted_tuples(audit)] == expected
    assert "Python" not in get_final_plan(audit)


def test_preserves_duplicates_and_handles_empty_input(spark):
    duplicates = records(spark, [json.dumps(CASES[0][0])] * 2).withColumn(
        "conv_id", F.lit(None)
    )
    assert normalize_turns(duplicates).count() == 2
    assert audit_chats(format_chats(normalize_turns(records(spark, [])))).isEmpty()


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(opening="<<s>>")
