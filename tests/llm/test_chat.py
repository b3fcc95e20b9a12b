"""Round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random

import pytest

from gatebook.llm.chat import (
    CONTROL_STRINGS,
    compute_chat_digests,
    format_chats,
    parse_turns,
    unescape_text,
)
from tests.llm.support import collect_by_key, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é",
    "😀",
    "word",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_template_delimits_turns_and_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Sí</s>"),
        (1, 1, "user", "¿[INST]?"),
        (1, 0, "system", "Be brief"),
    ]
    (row,) = format_chats(
        table(spark, [*rows, (1, 3, "tool", "a\\b")], TURNS_SCHEMA)
    ).collect()
    assert row.text == (
        "<<SYS>>\nBe brief\n<</SYS>><s>[INST] ¿[\\INST]? [/INST] Sí<\\/s></s>"
        "[ROLE] tool [/ROLE] a\\\\b</s>"
    )
    assert [row.text[start:stop] for start, stop in row.loss] == ["Sí<\\/s>"]


def test_edge_case_turns_round_trip_across_parts_and_batches(spark, tiny_batches):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", "tool", None, "x [/ROLE] y"]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 40)]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice(roles),
            rng.choice([None, "", *["".join(rng.choices(FRAGMENTS, k=6))] * 6]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], *[(7, 1, "assistant", "again")] * 13]
    rows.append((8, 0, "assistant", "é<s>" * 500_000))
    df = table(spark, rows, TURNS_SCHEMA, ["section", "part", "opens", "loss"])
    formatted = format_chats(df, turns_per_part=5)
    parts = formatted.orderBy(formatted.section.asc_nulls_last(), "part").collect()
    digests = collect_by_key(compute_chat_digests(formatted), "conv_id")
    assert max(len(list(parse_turns(part.text))) for part in parts) == 5
    assert set(digests) == {row[0] for row in rows}
    for conv_id, digest in digests.items():
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        ]
        turns = [turn[2:] for turn in sorted(turns)]
        answers = [text for role, text in turns if role == "assistant"]
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        full_text = "".join(part.text for part in conv_parts)
        assert list(parse_turns(full_text)) == turns
        assert [
            unescape_text(part.text[a:b]) for part in conv_parts for a, b in part.loss
        ] == answers
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(answers)
        assert digest[1:] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(full_text),
        )


def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    turn_numbers = {
        1: [0, 1, 2],
        2: [0, 3],
        3: [0, None],
        4: [-1, 0],
        5: [1, 1, 1, 1],
        None: [2],
    }
    rows = [
        (conv_id, turn, None, None)
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted = format_chats(
        table(spark, rows, TURNS_SCHEMA, ["whole", "digest"]), turns_per_part=3
    )
    assert set(collect_by_key(formatted.filter("whole"), "conv_id")) == {1, None}
    turn_counts = {
        row.conv_id: row.n_turns for row in compute_chat_digests(formatted).collect()
    }
    assert turn_counts == {
        conv_id: len(turns) for conv_id, turns in turn_numbers.items()
    }


def test_multi_megabyte_batch_round_trips_in_slices(spark):
    roles = ["tool", "assistant"]
    texts = {n: f"{n:03} " * 5000 for n in range(300)}
    rows = [
        (n, turn, role, text)
        for n, text in texts.items()
        for turn, role in enumerate(roles)
    ]
    digests = collect_by_key(
        compute_chat_digests(format_chats(table(spark, rows, TURNS_SCHEMA))), "conv_id"
    )
    assert {n: (row.turns_sha256, row.loss_sha256) for n, row in digests.items()} == {
        n: (sha256(f"tool\n{text}\nassistant\n{text}\n"), sha256(text))
        for n, text in texts.items()
    }


def test_invalid_utf8_bytes_are_replaced(spark):
    turns = spark.sql(
        "SELECT 1 conv_id, 0 turn, 'assistant' role, string(X'436166E9') text"
    )
    assert format_chats(turns).first().text == " Caf\ufffd</s>"


def test_empty_table(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, [], TURNS_SCHEMA))).count() == 0
    )
