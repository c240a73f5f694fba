"""Packing of tokenised examples into training sequences by vector bin packing.

A sequence has limits on tokens, segments and tokens that bear loss. One sequence is open
at a time; of a pool of waiting pieces it takes the one whose demands point most in the
direction of the room that is left (largest dot product), until none fits whole. A piece is
then cut to fill the rest. Every task packs the rows of its own partition as they stream
by, so packing needs no shuffle and its memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridgeline.llm.tokens import load_ranks

#: Pieces that wait for a place at a time.
POOL = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """Part of an example: its row, where it starts there, its ids and which of them bear loss."""

    row: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.row, self.start, self.ids[:at], self.loss[:at]),
            Piece(self.row, self.start + at, self.ids[at:], self.loss[at:]),
        )


class Packer:
    """Packs pieces into sequences; ``add`` and ``finish`` yield those that are done.

    A sequence that cannot be filled is cut back to a power of two, a length that needs no
    padding, and what is cut off waits for the next one.
    """

    def __init__(self, limits: Limits, pool: int = POOL):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.pieces: list[Piece | None] = [None] * (pool + limits.segments + 1)
        self.demands = np.full((len(self.pieces), 3), np.inf)
        self.free = list(range(len(self.pieces)))
        self.pool = pool

    def wait(self, piece: Piece) -> None:
        slot = self.free.pop()
        self.pieces[slot] = piece
        self.demands[slot] = len(piece.ids), 1, np.count_nonzero(piece.loss)

    def take(self, slot: int) -> Piece:
        piece, self.pieces[slot] = self.pieces[slot], None
        self.demands[slot] = np.inf
        self.free.append(slot)
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        tokens = int(self.limits[0])
        while len(piece.ids) > tokens and self.limits[2] >= tokens:
            whole, piece = piece.cut(tokens)
            yield [whole]
        self.wait(piece)
        while len(self.pieces) - len(self.free) >= self.pool:
            yield self.fill()

    def finish(self) -> Iterator[list[Piece]]:
        while len(self.free) < len(self.pieces):
            yield self.fill()

    def fill(self) -> list[Piece]:
        """The next sequence, from the pieces that wait."""
        room, sequence = self.limits.copy(), []
        while room[0] and room[1]:
            fits = (self.demands <= room).all(1)
            if not fits.any():
                break
            gain = np.where(fits[:, None], self.demands, 0) @ (room / self.limits**2)
            slot = int(np.where(fits, gain, -1).argmax())
            room -= self.demands[slot]
            sequence.append(self.take(slot))
        if room[0] and room[1] and len(self.free) < len(self.pieces):
            slot = int(np.where(np.isinf(self.demands[:, 0]), -1, self.demands[:, 0]).argmax())
            piece = self.pieces[slot]
            # as many ids as there is room for, and as many that bear loss
            fitting = int(np.searchsorted(np.cumsum(piece.loss), room[2], "right"))
            size = min(int(room[0]), fitting, len(piece.ids))
            if size:
                part, rest = self.take(slot).cut(size)
                sequence.append(part)
                room[0] -= size
                if len(rest.ids):
                    self.wait(rest)
        if room[0]:
            self.cut_back(sequence, int(self.limits[0] - room[0]))
        return sequence

    def cut_back(self, sequence: list[Piece], tokens: int) -> None:
        extra = tokens - (1 << (tokens.bit_length() - 1))
        while extra:
            piece = sequence.pop()
            keep = max(len(piece.ids) - extra, 0)
            extra -= len(piece.ids) - keep
            kept, rest = piece.cut(keep)
            if keep:
                sequence.append(kept)
            self.wait(rest)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end: int = 1,
    limits: Limits = Limits(),
) -> DataFrame:
    """Token ids of all documents, packed into sequences: one row per piece.

    ``tokenizer`` is a tiktoken file of byte-pair ranks that every executor can open. An
    example is the ids of ``prompt`` (if given; they bear no loss), those of ``text`` and the
    id ``end``. Null texts are empty, so every row has at least one id; a text may be of any
    length, also one that is all blanks. Repeated rows are packed each on its own; other columns are left out. Rows are packed with others of their
    partition: shuffle the input first if neighbours should not meet in a sequence.

    Returns ``id``, ``start`` (ids of the example before the piece), ``ids`` (little-endian
    32-bit integers), ``loss_tokens``, ``doc_tokens``, ``sequence_id`` and ``offset`` (ids of
    the sequence before the piece).
    """
    if limits.loss_tokens < 1 or limits.segments < 1 or limits.tokens < 1:
        raise ValueError("every limit must be at least 1")
    columns = [id, text] + ([prompt] if prompt else [])
    schema = T.StructType(
        [
            documents.schema[id],
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("loss_tokens", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    return documents.select(columns).mapInArrow(_pack(tokenizer, prompt is not None, end, limits), schema)


def _pack(tokenizer: str, prompted: bool, end: int, limits: Limits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_ranks(tokenizer)
        packer = Packer(limits)
        keys: dict[int, tuple] = {}
        done: list[tuple] = []
        row, sequence_id, type_ = 0, TaskContext.get().partitionId() << 33, None

        def place(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    key, size, left = keys.pop(piece.row)
                    loss = int(np.count_nonzero(piece.loss))
                    done.append((key, piece.start, piece.ids.tobytes(), loss, size, sequence_id, offset))
                    offset += len(piece.ids)
                    if left > len(piece.ids):
                        keys[piece.row] = key, size, left - len(piece.ids)
                sequence_id += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [type_, pa.int64(), pa.binary(), *[pa.int64()] * 4]
            names = ["key", "start", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            type_ = batch.column(0).type
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                prompts = part.column(2).to_pylist() if prompted else [None] * len(part)
                for key, text, prompt in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), prompts):
                    before = encode(prompt) if prompt else []
                    ids = np.array([*before, *(encode(text) if text else ()), end], "<u4")
                    loss = np.ones(len(ids), bool)
                    loss[: len(before)] = False
                    keys[row] = key, len(ids), len(ids)
                    place(packer.add(Piece(row, 0, ids, loss)))
                    row += 1
                if len(done) >= 512:
                    yield batch_of(done)
                    done.clear()
        place(packer.finish())
        if done:
            yield batch_of(done)

    return run
