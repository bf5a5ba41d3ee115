"""Conversations as training text: every turn between marks, with a mask of what the model learns to say.

A turn is written ``<s>role\\ntext</s>``.  The texts of people and models may
hold such marks themselves, so a backslash goes behind the first character of
each (and of ``[INST]`` and ``[/INST]``, which many tokenizers know); marks that
already have backslashes get one more, so that everything can be read back.

Texts are put together a batch at a time: the lengths of all pieces give their
places in one new buffer, and a single indexed copy fills it.  No task holds
more than a few megabytes, so a conversation of any length comes out, in parts.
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

from tessera.llm.word_arrays import slices

BEGIN, AFTER_ROLE, END = "<s>", "\n", "</s>"
#: The role whose texts are learned.
LEARNED = "assistant"
#: First character, backslashes and rest of the strings that must not occur in a text.
MARK = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = re.compile(MARK.replace(r"(\\*)", r"\\(\\*)"))
#: A conversation beyond this size is written in several parts.
PART_BYTES = 8_000_000


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, MARK, r"\1\\\2\3")


def _unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Roles on one line each, whatever they hold."""
    return _escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role)) if "\\" in role else role


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without NULLs, and each text's place in them."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Conversations whose turns start at ``first``, and the character spans of their learned texts."""
    learned = pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False)
    roles, texts = _escape_roles(roles), _escape(texts)
    marks = np.frombuffer((BEGIN + AFTER_ROLE + END).encode(), np.uint8)
    role_bytes, role_at = _bytes_of(roles)
    text_bytes, text_at = _bytes_of(texts)
    source = np.concatenate([marks, role_bytes, text_bytes])
    n, a, b = len(roles), len(BEGIN), len(BEGIN + AFTER_ROLE)
    # five pieces a turn: mark, role, mark, text, mark
    taken = np.stack([np.zeros(n, np.int64), len(marks) + role_at[:-1], np.full(n, a),
                      len(marks) + len(role_bytes) + text_at[:-1], np.full(n, b)], axis=1).ravel()
    sizes = np.stack([np.full(n, a), np.diff(role_at), np.full(n, b - a), np.diff(text_at),
                      np.full(n, len(END))], axis=1).ravel()
    put = np.concatenate([[0], np.cumsum(sizes)])
    buffer = pa.allocate_buffer(int(put[-1]))
    np.take(source, np.repeat(taken - put[:-1], sizes) + np.arange(put[-1]), out=np.frombuffer(buffer, np.uint8))
    offsets = pa.py_buffer(put[::5][first].astype(np.int32))
    formatted = pa.StringArray.from_buffers(len(first) - 1, offsets, buffer)

    before, within = b + pc.utf8_length(roles).to_numpy(), pc.utf8_length(texts).to_numpy()
    turn_at = np.concatenate([[0], np.cumsum(before + within + len(END), dtype=np.int64)])
    start = turn_at[:-1] + before - np.repeat(turn_at[first[:-1]], np.diff(first))
    spans = pa.StructArray.from_arrays([pa.array(start[learned], pa.int64()), pa.array((start + within)[learned], pa.int64())],
                                       names=["start", "end"])
    return formatted, pa.ListArray.from_arrays(np.searchsorted(np.flatnonzero(learned), first).astype(np.int32), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns`` (conv_id, turn, role, text) as text: ``(conv_id, whole, n_turns, formatted, loss)``.

    Turns follow each other by ``turn`` (NULL first), then role and text;
    repeated rows each count.  A NULL role or text is written as an empty one, and
    turns with a NULL ``conv_id`` form one conversation.  ``loss`` lists the character
    spans of ``formatted`` that hold assistant texts.  Rows are in order of ``conv_id`` over all
    partitions.  ``whole`` tells that a row surely holds a whole
    conversation; very long ones, and those at the edge of a task, may go on in the next row.
    """
    columns = ["conv_id", "turn", "role", "text"]

    def format_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, goes_on = None, True

        def rows(batch: pa.RecordBatch, first: np.ndarray, ended: bool) -> pa.RecordBatch:
            whole = np.ones(len(first) - 1, bool)
            whole[0] = not goes_on
            whole[-1] &= ended
            batch = batch.slice(0, int(first[-1]))
            formatted, loss = _assemble(batch["role"].fill_null(""), batch["text"].fill_null(""), first)
            return pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(first[:-1])), pa.array(whole), pa.array(np.diff(first), pa.int64()), formatted, loss],
                names=["conv_id", "whole", "n_turns", "formatted", "loss"])

        for batch in slices(batches, max_bytes=PART_BYTES // 2):
            batch = pa.concat_batches([rest, batch]) if rest is not None else batch
            ids = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]])
            rest = batch.slice(int(first[-2]))
            if rest.nbytes > PART_BYTES:
                yield rows(batch, first, ended=False)
                rest, goes_on = None, True
            elif len(first) > 2:
                yield rows(batch, first[:-1], ended=True)
                goes_on = False
        if rest is not None:
            yield rows(rest, np.array([0, rest.num_rows]), ended=False)

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select(*columns).repartitionByRange("conv_id", "turn").sortWithinPartitions(*columns)
            .mapInArrow(format_, f"conv_id {conv_id}, whole boolean, n_turns long, formatted string, "
                                 "loss array<struct<start: long, end: long>>"))


class _Digest:
    """Digests of one conversation, fed with its parts in order."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss: list[dict]) -> _Digest:
        for turn in formatted[len(BEGIN):-len(END)].split(END + BEGIN):
            role, _, text = turn.partition(AFTER_ROLE)
            self.turns.update(f"{_unescape_role(role)}\n{_unescape(text)}\n".encode())
            self.n_turns += 1
        for span in loss:
            text = _unescape(formatted[span["start"]:span["end"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)
        return self

    def row(self, conv_id) -> tuple:
        return (conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: turns, SHA-256 of roles and texts, and size and SHA-256 of the learned texts.

    Whole conversations are read where they lie.  Only those in several parts
    move, and they stream through a task part by part, as a digest needs its text in order.
    """
    conv_id = formatted.schema["conv_id"].dataType.simpleString()
    summary = f"conv_id {conv_id}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    part = "part long, formatted string, loss array<struct<start: long, end: long>>"

    def table(rows: list[tuple], names: list[str], types: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types.field(n).type) for n, c in zip(names, zip(*rows))], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "formatted"):
            rows = [_Digest().add(r["formatted"], r["loss"]).row(r["conv_id"]) + (r["part"], None, None) if r["whole"]
                    else (r["conv_id"], *[None] * 5, r["part"], r["formatted"], r["loss"]) for r in batch.to_pylist()]
            types = batch.schema
            for name in ("n_turns", "loss_chars", "formatted_chars"):
                types = types.append(pa.field(name, pa.int64())) if name not in types.names else types
            types = types.append(pa.field("turns_sha256", pa.string())).append(pa.field("loss_sha256", pa.string()))
            yield table(rows, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                               "part", "formatted", "loss"], types)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        digest = current = types = None
        for batch in slices(batches, "formatted"):
            types, done = batch.schema, []
            for r in batch.to_pylist():
                if digest is not None and (r["formatted"] is None or r["conv_id"] != current):
                    done.append(digest.row(current))
                    digest = None
                if r["formatted"] is None:
                    done.append(tuple(r[n] for n in names))
                else:
                    digest, current = (digest or _Digest()).add(r["formatted"], r["loss"]), r["conv_id"]
            if done:
                yield table(done, names, types)
        if digest is not None:
            yield table([digest.row(current)], names, types)

    return (formatted.withColumn("part", F.monotonically_increasing_id()).mapInArrow(read, f"{summary}, {part}")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(join, summary))
