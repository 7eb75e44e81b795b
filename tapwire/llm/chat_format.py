"""Format conversations for training, with a mask of what the model should learn.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Texts are escaped so that
they hold no control string: every ``<`` and ``|`` with only backslashes between
them get one backslash more. Line breaks in roles are written as a control
string of their own. The mask lists the byte ranges of the assistant's texts.

The columns of a batch are assembled at once: from the lengths of all segments
follow their offsets, and headers and contents are copied into one buffer that
becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
LEARNED_ROLE = "assistant"
SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _contents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the length of each text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations, whose turns stand together and in order."""
    turns = turns.combine_chunks()
    column = lambda name: turns[name].chunk(0)
    roles, role_lengths = _contents(pc.replace_substring(escape(column("role")), "\n", BREAK))
    texts, text_lengths = _contents(escape(column("text")))
    constants = [np.frombuffer(s.encode(), np.uint8) for s in (START, "\n", END)]
    n = len(turns)
    lengths = np.stack([np.full(n, len(constants[0])), role_lengths, np.full(n, len(constants[1])), text_lengths, np.full(n, len(constants[2]))], axis=1)
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    places = offsets[:-1].reshape(n, 5)
    buffer = np.empty(offsets[-1], np.uint8)
    for k, constant in zip((0, 2, 4), constants):
        buffer[places[:, k, None] + np.arange(len(constant))] = constant
    for k, content, each in ((1, roles, role_lengths), (3, texts, text_lengths)):
        buffer[np.repeat(places[:, k] - (np.cumsum(each) - each), each) + np.arange(len(content))] = content

    ids = column("conv_id")
    keys = np.asarray(pc.fill_null(ids, -(1 << 63)))
    first = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    begins = places[first, 0]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(begins, len(buffer)).astype(np.int32)), pa.py_buffer(buffer))
    conversation = np.searchsorted(first, np.arange(n), "right") - 1
    learned = np.asarray(pc.fill_null(pc.equal(column("role"), LEARNED_ROLE), False))
    start = (places[:, 3] - begins[conversation])[learned].astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(start + text_lengths[learned].astype(np.int32))], fields=list(SPAN))
    bounds = np.concatenate(([0], np.cumsum(np.bincount(conversation[learned], minlength=len(first))))).astype(np.int32)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), formatted, pa.ListArray.from_arrays(pa.array(bounds), spans)], names=["conv_id", "formatted", "loss_mask"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hold back the last conversation of each batch until its turns are complete."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        others = np.flatnonzero(np.asarray(pc.fill_null(pc.not_equal(batch["conv_id"], batch["conv_id"][-1]), True))) if batch["conv_id"][-1].is_valid else np.flatnonzero(np.asarray(batch["conv_id"].is_valid()))
        last = int(others[-1]) + 1 if len(others) else 0
        if last or (waiting and not waiting[-1]["conv_id"][-1].equals(batch["conv_id"][0])):
            done = pa.Table.from_batches([*waiting, batch.slice(0, last)])
            if len(done):
                yield assemble(done)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask (byte ranges of the assistant's texts).

    Uses conv_id, turn, role and text. Turns are ordered by turn, and equal
    turns by role and text; nulls come first. Null roles and texts count as
    empty. Rows without a conv_id form one conversation without an id.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, "conv_id long, formatted string, loss_mask array<struct<start: int, stop: int>>")


def parse(formatted: str) -> list[tuple[str, str]]:
    """Read the roles and texts back from a formatted conversation."""
    turns = [t.removesuffix(END).split("\n", 1) for t in formatted.split(START)[1:]]
    return [(unescape(role.replace(BREAK, "\n")), unescape(text)) for role, text in turns]


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from them.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    of every turn), loss_chars and loss_sha256 (the text under the mask), and
    formatted_chars.
    """

    @F.arrow_udf("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>")
    def describe(formatted: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(formatted.to_pylist(), masks.to_pylist()):
            turns, data = parse(text), text.encode()
            learned = "".join(unescape(data[s["start"] : s["stop"]].decode()) for s in spans)
            rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                         "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(text)})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return format_conversations(turns).select("conv_id", describe("formatted", "loss_mask").alias("d")).select("conv_id", "d.*")
