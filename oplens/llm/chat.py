"""Conversations as token ids with a loss mask over what the assistant says.

Every turn is assembled from ids: a reserved id, the role, a reserved id, the
text, a reserved id. Roles and texts are encoded on their own, so no text can
produce a reserved id. Control strings occurring in a text are escaped as
well, so that the ids rendered as text can be parsed back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oplens.llm.frames import stored

#: Control strings, in the order of their reserved ids, which follow the tokenizer's own.
START, BODY, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: Ids after which a long conversation goes on in another row.
ROW_IDS = 1 << 16
FORMATTED = "conv_id long, part long, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Put one more backslash into every ``<|`` or ``<\\...\\|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@cache
def tokenizer(path: str) -> Tokenizer:
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True  # the tokenizer's own special strings are ordinary text here
    return loaded


def encode_turns(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return conv_id, turn, role, text, ids and loss for every row of (conv_id, turn, role, text).

    ``loss`` is true for the ids of an assistant's text. It is the running sum
    of +1 where such a text begins and -1 where it ends. Nulls count as empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(tokenizer_file)
        start, body, end = range(tok.get_vocab_size(), tok.get_vocab_size() + len(CONTROLS))
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            roles, texts = (batch[c].to_pylist() for c in ("role", "text"))
            encoded = [e.ids for e in tok.encode_batch_fast([escape(x) for x in roles + texts], add_special_tokens=False)]
            ids, loss = [], []
            for role, role_ids, text_ids in zip(roles, encoded, encoded[len(roles):]):
                ids.append([start, *role_ids, body, *text_ids, end])
                steps = np.zeros(len(ids[-1]), np.int8)
                if role == "assistant":
                    steps[len(role_ids) + 2] += 1
                    steps[-1] -= 1
                loss.append(np.cumsum(steps) > 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))],
                [*batch.schema.names, "ids", "loss"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(encode, "conv_id long, turn long, role string, text string, ids array<int>, loss array<boolean>")


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation one after the other in one task, which reads them as a stream."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for b in batches for i in range(0, b.num_rows, 64) for row in b.slice(i, 64).to_pylist())


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return conv_id, part, ids and loss: each conversation's turns put together, in rows of about ROW_IDS ids.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows
    are kept. A row holds whole turns. Null conversation ids are one conversation.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, own in groupby(_rows(batches), lambda r: r["conv_id"]):
            part, ids, loss = 0, [], []
            for row in own:
                if ids and len(ids) + len(row["ids"]) > ROW_IDS:
                    yield _formatted(conv_id, part, ids, loss)
                    part, ids, loss = part + 1, [], []
                ids += row["ids"]
                loss += row["loss"]
            yield _formatted(conv_id, part, ids, loss)

    encoded = encode_turns(turns, tokenizer_file)
    return _in_order(encoded, "turn", "role", "text").select("conv_id", "ids", "loss").mapInArrow(assemble, FORMATTED)


def _formatted(conv_id: int | None, part: int, ids: list[int], loss: list[bool]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([conv_id], pa.int64()), pa.array([part], pa.int64()), pa.array([ids], pa.list_(pa.int32())),
         pa.array([loss], pa.list_(pa.bool_()))], ["conv_id", "part", "ids", "loss"])


def parse(ids: list[int], loss: list[bool], tok: Tokenizer) -> Iterator[tuple[str, str, str, int]]:
    """Yield role, text, the text under the loss mask and the rendered length of each turn."""
    ids, loss = np.array(ids), np.array(loss, bool)
    start, body, end = range(tok.get_vocab_size(), tok.get_vocab_size() + len(CONTROLS))
    bounds = zip(*(np.flatnonzero(ids == x).tolist() for x in (start, body, end)), strict=True)
    spans = [(ids[a + 1:b], ids[b + 1:c], ids[a:c + 1][loss[a:c + 1]]) for a, b, c in bounds]
    texts = tok.decode_batch([x.tolist() for span in spans for x in span], skip_special_tokens=False)
    for role, text, learnt in zip(texts[::3], texts[1::3], texts[2::3]):
        yield unescape(role), unescape(text), unescape(learnt), len(role) + len(text) + sum(map(len, CONTROLS))


def digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read formatted conversations back and return digests of their turns and of the text under the loss mask."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(tokenizer_file)
        out = []
        for conv_id, own in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns, learnt, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in own:
                for role, text, under, length in parse(row["ids"], row["loss"], tok):
                    turns.update(f"{role}\n{text}\n".encode())
                    learnt.update(under.encode())
                    n, loss_chars, chars = n + 1, loss_chars + len(under), chars + length
            out.append((conv_id, n, turns.hexdigest(), loss_chars, learnt.hexdigest(), chars))
            if len(out) == 1000:
                yield _columns(out)
                out = []
        if out:
            yield _columns(out)

    return _in_order(formatted, "part").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], [
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations, store them, and return the digests read back from what was stored."""
    return digests(stored(format_conversations(turns, tokenizer_file), "chats"), tokenizer_file)
