"""Format chat turns as training text with a loss mask, column by column.

A turn becomes ``### role: text</turn>`` and a line break. A backslash goes
before every ``###``, ``</turn>`` and backslash in a text (and before colons in a
role), so that no text can pass for a turn and every text can be read back.

Whole batches are assembled at once: the lengths of all segments give their
places in the output, and each column's bytes are copied there in one step.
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

from ticktape.llm.words import pieces, text_bytes


ESCAPE = "\\"
OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"
IN_TEXT, IN_ROLE = ("\\", "###", "</turn>"), ("\\", ":")
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.S)
TRAINED = "assistant"


def _escaped(data: np.ndarray, starts: np.ndarray, marks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The same with a backslash before each of ``marks``."""
    before = np.zeros(len(data) + 1, np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))
    for mark in marks:
        m = np.frombuffer(mark.encode(), np.uint8)
        if len(data) >= len(m):
            found = np.flatnonzero(data[: len(data) - len(m) + 1] == m[0])
            for k in range(1, len(m)):
                found = found[data[found + k] == m[k]]
            before[found[found + len(m) <= ends[found]]] = 1
    shift = np.cumsum(before)
    out = np.full(len(data) + shift[-1], ord(ESCAPE), np.uint8)
    out[np.arange(len(data)) + shift[:-1]] = data
    return out, starts + np.concatenate([[0], shift])[starts]


def _assembled(rows: int, segments: list[str | tuple[np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """Rows of all segments in order, and each segment's start within its row."""
    lengths = np.stack([np.full(rows, len(s.encode())) if isinstance(s, str) else np.diff(s[1]) for s in segments], axis=1)
    places = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(places[-1], np.uint8)
    for k, s in enumerate(segments):
        to = places[k : -1 : len(segments)]
        if isinstance(s, str):
            out[(to[:, None] + np.arange(len(s.encode()))).ravel()] = np.tile(np.frombuffer(s.encode(), np.uint8), rows)
        else:
            out[np.arange(len(s[0])) + np.repeat(to - s[1][:-1], lengths[:, k])] = s[0]
    begins = places[:: len(segments)]
    column = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(out))
    return column, np.cumsum(lengths, axis=1) - lengths


def format_batch(roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """``formatted`` and the bytes under its loss mask: ``loss_start, loss_bytes``."""
    role, text = _escaped(*text_bytes(roles), IN_ROLE), _escaped(*text_bytes(texts), IN_TEXT)
    formatted, starts = _assembled(len(roles), [OPEN, role, MIDDLE, text, CLOSE])
    trained = pc.fill_null(pc.equal(roles, TRAINED), False).to_numpy(zero_copy_only=False)
    return pa.record_batch({"formatted": formatted.cast(pa.string()), "loss_start": starts[:, 3],
                            "loss_bytes": np.where(trained, np.diff(text[1]), 0)})


def format_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id, turn, role, text``) with its part of the training text.

    Returns ``conv_id, turn, formatted, loss_start, loss_bytes``. A conversation's
    text is its rows' ``formatted`` by ``turn``; what the assistant says is under the
    loss mask. Turns are formatted where they are, so that a very long
    conversation is spread over many tasks. A null role or text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                made = format_batch(part.column("role"), part.column("text"))
                yield pa.record_batch([part.column("conv_id"), part.column("turn"), *made.columns],
                                      ["conv_id", "turn", *made.schema.names])

    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(
        run, "conv_id long, turn long, formatted string, loss_start long, loss_bytes long")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted turns.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, line break, text, line
    break of each turn), ``loss_chars, loss_sha256`` (all text under the loss mask)
    and ``formatted_chars``. Turns with equal numbers are taken in the order of
    their formatted text, turns without a number last. Digests are carried from batch to batch, so that a
    conversation of any length takes little memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, done = None, []

        def flushed() -> pa.RecordBatch:
            out = [[i, n, turns.hexdigest(), chars, loss.hexdigest(), total] for i, n, turns, chars, loss, total in done]
            done.clear()
            return pa.record_batch([pa.array(c, pa.string() if "sha" in k else pa.int64())
                                    for k, c in zip(names, zip(*out))], names)

        for batch in batches:
            for conv, text, start, size in zip(*(batch.column(c).to_pylist() for c in
                                                 ("conv_id", "formatted", "loss_start", "loss_bytes"))):
                if current is None or current[0] != conv:
                    if current:
                        done.append(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                loss = unescape(text.encode()[start : start + size].decode()) if size else ""
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += len(text)
            if done:
                yield flushed()
        if current:
            done.append(current)
            yield flushed()

    return formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
