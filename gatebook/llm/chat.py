"""Format conversations as training text with a loss mask, using columnar byte assembly.

A batch of turns is represented as five columns of byte segments: opening marker, role, separator,
text and closing marker. Their lengths are summed into offsets, and each column is scattered into
one preallocated Arrow buffer. This avoids creating a Python string per turn.

Texts and role names are escaped by doubling backslashes and inserting a backslash after the first
character of every control string. Escaping is reversible and leaves no control string intact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gatebook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    offsets_to_row_indices,
    to_lists,
)
from gatebook.llm.tasks import Batches, map_partitions, map_slices, slice_batches

# Opening and closing markers per role. Turns with any other role include the role name explicitly.
ROLE_MARKERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
OTHER_OPENING = "[ROLE] "
OTHER_SEPARATOR = " [/ROLE] "
OTHER_CLOSING = "</s>"
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[/ROLE]",
)
TRAINED_ROLE = "assistant"

FORMATTED_SCHEMA = """
    conv_id long, section long, part long, whole boolean, text string,
    loss array<struct<start: long, stop: long>>
"""
POSITION_COLUMNS = ("conv_id", "section", "part", "whole")
DIGEST_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_BATCH_SIZE = 4096


def _escape_texts(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROL_STRINGS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts


def unescape_text(text: str) -> str:
    """Restore an escaped text or role name to its original value."""
    return re.sub(r"\\(.)", r"\1", text)


def _build_segments(turns: pa.RecordBatch) -> list[pa.Array]:
    role_indices = pc.index_in(turns["role"], pa.array(list(ROLE_MARKERS))).fill_null(
        len(ROLE_MARKERS)
    )
    is_other_role = pc.equal(role_indices, len(ROLE_MARKERS))
    openings, closings = zip(*ROLE_MARKERS.values(), (OTHER_OPENING, OTHER_CLOSING))
    return [
        pa.array(openings).take(role_indices),
        _escape_texts(pc.if_else(is_other_role, turns["role"], "")),
        pc.if_else(is_other_role, OTHER_SEPARATOR, ""),
        _escape_texts(turns["text"]),
        pa.array(closings).take(role_indices),
    ]


def _assemble_parts(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Assemble turns into one row per part, with its formatted text and loss spans."""
    segments = _build_segments(turns)
    n_segments, text_index = len(segments), 3
    part_starts = np.flatnonzero(turns["opens"])
    part_offsets = np.append(part_starts, len(turns))

    columns = [from_binary(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in columns])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    data_buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(data_buffer, np.uint8)
    for index, (content, _) in enumerate(columns):
        output[concat_ranges(byte_offsets[index:-1:n_segments], lengths[:, index])] = (
            content
        )
    offsets_buffer = pa.array(
        byte_offsets[part_offsets * n_segments], pa.int32()
    ).buffers()[1]

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turns = np.flatnonzero(pc.equal(turns["role"], TRAINED_ROLE))
    base_offsets = char_offsets[
        part_starts[offsets_to_row_indices(part_offsets)[loss_turns]] * n_segments
    ]
    spans = {
        "start": char_offsets[loss_turns * n_segments + text_index] - base_offsets,
        "stop": char_offsets[loss_turns * n_segments + text_index + 1] - base_offsets,
    }
    spans = pa.record_batch(spans).to_struct_array()
    return pa.record_batch(
        {
            **{key: turns[key].take(part_starts) for key in POSITION_COLUMNS},
            "text": pa.Array.from_buffers(
                pa.string(), len(part_starts), [None, offsets_buffer, data_buffer]
            ),
            "loss": to_lists(spans, np.searchsorted(loss_turns, part_offsets)),
        }
    )


def _assemble_complete_parts(batches: Batches) -> Batches:
    pending = []
    for turns in slice_batches(batches, "text"):
        part_starts = np.flatnonzero(turns["opens"])
        if len(part_starts) and (pending or part_starts[-1]):
            yield _assemble_parts(
                pa.concat_batches([*pending, turns[: part_starts[-1]]])
            )
            pending, turns = [], turns[part_starts[-1] :]
        pending.append(turns)
    if pending:
        yield _assemble_parts(pa.concat_batches(pending))


def format_chats(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Apply the chat template to each conversation, returning its ``text`` and ``loss`` spans.

    Expects ``conv_id, turn, role, text``; other columns are ignored. Spans are in code points and
    cover exactly the assistant's texts. A typical conversation produces one row, flagged ``whole``.
    A longer one is formatted across several tasks; concatenate its rows in ``section`` and ``part``
    order to reconstruct it.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as an empty string, and text is never truncated. Rows with
    a null ``conv_id`` form one conversation. Invalid UTF-8 bytes are replaced. Empty input produces
    empty output.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / turns_per_part).cast("long").alias("section"),
        "turn",
        *(
            F.ifnull(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # A sentinel row with a null role in section 0 flags a conversation that has other sections.
    is_first_section = F.col("section").eqNullSafe(0)
    sentinels = (
        turns.where(~is_first_section)
        .select("conv_id", F.lit(0).alias("section"))
        .distinct()
    )
    sort_keys = F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "text"
    section_window = Window.partitionBy("conv_id", "section").orderBy(*sort_keys)
    full_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_index = F.row_number().over(section_window) - 1
    has_no_sentinel = F.last("role").over(full_window).isNotNull()
    chunked = turns.unionByName(sentinels, allowMissingColumns=True).withColumns(
        {
            "part": F.floor(row_index / turns_per_part),
            "opens": row_index % turns_per_part == 0,
            "whole": is_first_section
            & has_no_sentinel
            & (F.count("*").over(full_window) <= turns_per_part),
        }
    )
    sorted_turns = chunked.where("role IS NOT NULL").sortWithinPartitions(
        "conv_id", "section", *sort_keys
    )
    return map_partitions(sorted_turns, _assemble_complete_parts, FORMATTED_SCHEMA)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text, yielding the role and unescaped text of each turn."""
    pos = 0
    while pos < len(text):
        for role, (opening, closing) in ROLE_MARKERS.items():
            if text.startswith(opening, pos):
                start = pos + len(opening)
                break
        else:
            role_end = text.index(OTHER_SEPARATOR, pos + len(OTHER_OPENING))
            role = unescape_text(text[pos + len(OTHER_OPENING) : role_end])
            closing = OTHER_CLOSING
            start = role_end + len(OTHER_SEPARATOR)
        stop = text.index(closing, start)
        yield role, unescape_text(text[start:stop])
        pos = stop + len(closing)


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss"]:
            text = unescape_text(part["text"][span["start"] : span["stop"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
    )


def _digest_complete_conversations(parts: pa.RecordBatch) -> dict:
    """Replace ``text`` and ``loss`` with a ``digest`` in ``whole`` rows; pass others through."""
    rows = parts.to_pylist()
    digests = [
        _compute_digest(row["conv_id"], [row]) if row["whole"] else None for row in rows
    ]
    partial_indices = pa.array(
        np.arange(len(parts)), mask=parts["whole"].to_numpy(zero_copy_only=False)
    )
    return {
        **{name: parts[name] for name in POSITION_COLUMNS},
        **{name: parts[name].take(partial_indices) for name in ("text", "loss")},
        "digest": pa.array(digests, DIGEST_TYPE),
    }


def _iter_digests(parts: Iterable[dict]) -> Iterator[tuple]:
    for (conv_id, digest), group in groupby(parts, itemgetter("conv_id", "digest")):
        yield tuple(digest.values()) if digest else _compute_digest(conv_id, group)


def _digest_partition(batches: Batches) -> Batches:
    digests = _iter_digests(
        part for batch in slice_batches(batches, "text") for part in batch.to_pylist()
    )
    while rows := list(islice(digests, DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, DIGEST_TYPE))


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of formatted conversations to validate them against the source.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` over each turn's newline-terminated role
    and text, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and
    ``formatted_chars``. Conversations flagged ``whole`` are hashed before the shuffle. SHA-256 is
    sequential, so the parts of a longer conversation are shuffled and streamed through one task.
    """
    digest_schema = from_arrow_type(DIGEST_TYPE).toDDL()
    parts = map_slices(
        formatted,
        _digest_complete_conversations,
        f"{FORMATTED_SCHEMA}, digest struct<{digest_schema}>",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    digest_input = sorted_parts.select("conv_id", "text", "loss", "digest")
    hex_columns = {
        name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")
    }
    return map_partitions(digest_input, _digest_partition, digest_schema).withColumns(
        hex_columns
    )
