"""Chat formatting by columnar byte assembly.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles
and texts a backslash goes after each ``<`` or ``[`` that could begin a
control string of this or other common templates (``<|``, ``</s>``,
``<s>``, ``[INST]``, ``[/INST]``), and after one that a backslash already
follows, so that taking one out there gives the text back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.textbuf import slices

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
CHUNK_BYTES = 4 << 20


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All of a column's bytes and offsets."""
    return next(((data, offsets) for _, _, data, offsets in slices(column, 1 << 62)), (np.empty(0, np.uint8), np.zeros(1, np.int64)))


def escaped(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a backslash inside everything that could begin a control string."""
    after = np.zeros(len(data), bool)
    after[:-1] = np.isin(data[:-1], [*b"<["]) & np.isin(data[1:], [*b"|/sI\\"])
    after[offsets[1:][np.diff(offsets) > 0] - 1] = False
    added = np.concatenate([[0], np.cumsum(after)])
    out = np.full(len(data) + added[-1], ord("\\"), np.uint8)
    out[np.arange(len(data)) + added[:-1]] = data
    return out, offsets + added[offsets]


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations that begin at the rows ``firsts``, and their spans (start, length in code points) under the loss."""
    role, text = escaped(*_bytes(roles)), escaped(*_bytes(texts))
    parts = [START, role, MIDDLE, text, END]
    sizes = np.stack([np.diff(p[1]) if isinstance(p, tuple) else np.full(len(roles), len(p)) for p in parts], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    begins = ends - sizes
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, tuple):
            data, offsets = part
            out[np.arange(len(data)) + np.repeat(begins[:, k] - offsets[:-1], sizes[:, k])] = data
        else:
            out[begins[:, k, None] + np.arange(len(part))] = np.frombuffer(part.encode(), np.uint8)
    bounds = np.append(begins[firsts, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())

    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])  # code points before each byte
    trained = np.flatnonzero(pc.fill_null(pc.equal(roles, TRAINED_ROLE), False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(firsts, trained, "right") - 1
    start, stop = points[begins[trained, 3]], points[ends[trained, 3]]
    spans = pa.StructArray.from_arrays([pa.array(start - points[bounds[owner]]), pa.array(stop - start)], ["start", "length"])
    return formatted, pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(firsts) + 1)), pa.int32()), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns stand in order of ``turn``, ties by role and text; repeated rows
    stay.  A null role or text is empty; rows without conv_id make one
    conversation.  Returns conv_id, formatted, and loss: the spans of the
    assistant's texts as array<struct<start,length>> in code points.
    """
    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            rows = table.to_batches()[0] if len(table) else batch
            if not len(rows):
                continue
            key = rows.column("key")
            firsts = np.flatnonzero(np.concatenate([[True], pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)]))
            yield from chunks(rows.slice(0, firsts[-1]), firsts[:-1])
            rest = rows.slice(firsts[-1])
        if rest is not None:
            yield from chunks(rest, np.zeros(1, int))

    def chunks(rows, firsts):
        if not len(firsts):
            return
        size = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
        group = size[firsts] // CHUNK_BYTES
        cuts = [*np.flatnonzero(np.diff(group, prepend=-1)), len(firsts)]
        for low, high in zip(cuts, cuts[1:]):
            begin, end = firsts[low], firsts[high] if high < len(firsts) else len(rows)
            part = rows.slice(begin, end - begin)
            own = firsts[low:high] - begin
            formatted, loss = assemble(part.column("role"), part.column("text"), own)
            yield pa.RecordBatch.from_arrays([part.column("conv_id").take(pa.array(own)), formatted, loss], ["conv_id", "formatted", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "role", "text", F.to_json(F.struct("conv_id")).alias("key")).repartition("key").sortWithinPartitions(
        "key", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, formatted string, loss array<struct<start:bigint,length:bigint>>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda turn: F.struct(
        unescaped(F.substring_index(F.substr(turn, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
        unescaped(F.substring_index(turn, MIDDLE, -1)).alias("text")))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss, in order."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
