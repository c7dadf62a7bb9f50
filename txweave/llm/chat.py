"""Format conversations for training, with a mask of the text to learn from.

All turns of a batch are written into one buffer: the lengths of a turn's
parts give their offsets, and headers and contents are copied there with numpy
index arithmetic. No string is built a turn.

A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Every ``<|`` inside a text or role gets a second bar, so no text can
close or open a turn, and taking that bar away gives the text back.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, whole_runs

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def escape(column: pa.Array, line_breaks: bool = False) -> pa.Array:
    """Null counts as empty. ``line_breaks``: for roles, which end at a line break."""
    column = pc.replace_substring(column.fill_null(""), "<|", "<||")
    return pc.replace_substring(column, "\n", "<|n") if line_breaks else column


def unescape(text: str, line_breaks: bool = False) -> str:
    return (text.replace("<|n", "\n") if line_breaks else text).replace("<||", "<|")


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value starts and ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds[:-1] - bounds[0], bounds[1:] - bounds[0]


def assemble(roles: pa.Array, contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with all turns; where each turn ends, and the start and end of its text."""
    n = len(roles)
    fixed = {0: START, 2: "\n", 4: END}
    given = {1: _content(escape(roles, line_breaks=True)), 3: _content(escape(contents))}
    lengths = np.empty((n, 5), np.int64)
    for part, text in fixed.items():
        lengths[:, part] = len(text)
    for part, (_, starts, ends) in given.items():
        lengths[:, part] = ends - starts
    ends = np.cumsum(lengths).reshape(n, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for part, text in fixed.items():
        out[starts[:, part, None] + np.arange(len(text))] = np.frombuffer(text.encode(), np.uint8)
    for part, (data, begin, _) in given.items():
        out[np.repeat(starts[:, part] - begin, lengths[:, part]) + np.arange(len(data))] = data
    return out, ends[:, -1], np.stack([starts[:, 3], ends[:, 3]], axis=1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, learnt`` of every conversation in ``turns`` (``conv_id, turn, role, text``).

    ``learnt`` lists the ``start, end`` bytes of each assistant text. Turns go by
    ``turn``, nulls first; equal ones by role and text, so a repeated row is a
    repeated turn. Null roles and texts count as empty; rows without ``conv_id``
    make up one conversation without id; other columns are ignored. Conversations are spread by id; each one is a single value, so it
    has to fit into a task's memory.
    """

    def run(batches):
        for table in whole_runs(batches, ["conv_id"]):
            ids = table["conv_id"].combine_chunks()
            conv, known = ids.fill_null(0).to_numpy(), np.asarray(ids.is_valid())
            roles, contents = (table[c].combine_chunks() for c in ("role", "text"))
            out, turn_ends, spans = assemble(roles, contents)
            last = np.flatnonzero(np.append((conv[1:] != conv[:-1]) | (known[1:] != known[:-1]), True))
            bounds = np.concatenate(([0], turn_ends[last]))
            learnt = np.flatnonzero(np.asarray(pc.equal(roles, LEARNT_ROLE).fill_null(False)))
            of = np.searchsorted(last, learnt)
            spans = spans[learnt] - bounds[of][:, None]
            formatted = pa.Array.from_buffers(
                pa.large_string(), len(last), [None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.string())
            items = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
            offsets = np.searchsorted(of, np.arange(len(last) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(last)), formatted, pa.ListArray.from_arrays(pa.array(offsets), items)],
                ["conv_id", "formatted", "learnt"])

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn"),
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id bigint, formatted string, learnt array<struct<start bigint, end bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``role, text`` of every turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        turns.append((unescape(role, line_breaks=True), unescape(text)))
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading formatted conversations gives back, as lengths and SHA-256 digests.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for row in batch.to_pylist():
                raw, turns = row["formatted"].encode(), read_turns(row["formatted"])
                learnt = "".join(unescape(raw[s["start"]:s["end"]].decode()) for s in row["learnt"])
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(),
                             len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(row["formatted"])))
            ids, *rest = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, rest)], names)

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
