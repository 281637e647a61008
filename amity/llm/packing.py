"""Pack tokenised examples into fixed-length training sequences.

Vector bin packing: an example has three sizes, its tokens, one segment and its
loss-bearing tokens, and a sequence has a limit for each.  A sequence is filled by
taking, again and again, the waiting example that fits and whose sizes have the
largest dot product with the room left, both measured in shares of the limits.

When nothing fits whole and ``cut`` is set, the best example is cut to fill the
sequence.  Examples over a limit are always cut, as no sequence could hold them.
Each task packs the rows it reads, so nothing is shuffled, and it holds only
``waiting`` examples at a time.  The last rows of a task fill sequences whose
lengths are powers of two, which need no padding.

Null or empty text still yields the closing id; repeated rows are packed each on
their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tokenizing import WORDS, encoder
from amity.workspace import read_table

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")
#: A task hands over its pieces in portions of this many.
PORTION = 2000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Fills sequences from waiting examples; ``pieces`` collects the placed parts."""

    def __init__(self, limits: Limits, cut: bool, waiting: int, first_sequence: int):
        self.limits, self.cut, self.sequence = limits, cut, first_sequence
        self.examples: list = [None] * waiting
        self.start, self.tokens, self.loss = (np.zeros(waiting, dtype=np.int64) for _ in range(3))
        self.free = list(range(waiting))
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: bytes, prompt: int) -> None:
        """Queues an example whose first ``prompt`` ids bear no loss; over-long ones are cut first."""
        start, total = 0, len(ids) // 4
        while total - start > self.limits.tokens or total - max(start, prompt) > self.limits.loss_tokens:
            length = min(self.limits.tokens, max(prompt - start, 0) + self.limits.loss_tokens)
            self._queue(doc_id, ids, prompt, start, start + length)
            start += length
        self._queue(doc_id, ids, prompt, start, total)

    def _queue(self, doc_id: int, ids: bytes, prompt: int, start: int, end: int) -> None:
        if end - start == self.limits.tokens:
            self._place((doc_id, ids, prompt), start, end - start, 0)
            self.sequence += 1
            return
        if not self.free:
            self.fill(self.limits.tokens)
        slot = self.free.pop()
        self.examples[slot] = (doc_id, ids, prompt)
        self.start[slot], self.tokens[slot], self.loss[slot] = start, end - start, end - max(start, min(prompt, end))

    def _place(self, example: tuple, start: int, length: int, offset: int) -> None:
        doc_id, ids, prompt = example
        loss = start + length - max(start, min(prompt, start + length))
        self.pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                            self.sequence, offset, loss))

    def fill(self, capacity: int) -> None:
        """Packs one sequence of at most ``capacity`` tokens."""
        most = self.limits
        tokens, segments, loss = capacity, most.segments, most.loss_tokens
        while tokens and segments and len(self.free) < len(self.examples):
            waits = self.tokens > 0
            score = (self.tokens * (tokens / most.tokens**2) + segments / most.segments**2
                     + self.loss * (loss / most.loss_tokens**2))
            fits = waits & (self.tokens <= tokens) & (self.loss <= loss)
            whole = fits.any()
            if not whole and not self.cut:
                break
            slot = int(np.where(fits if whole else waits, score, -1.0).argmax())
            start, length, prompt = int(self.start[slot]), int(self.tokens[slot]), self.examples[slot][2]
            if not whole:
                length = min(length, tokens, max(prompt - start, 0) + loss)
                if not length:
                    break
            self._place(self.examples[slot], start, length, capacity - tokens)
            tokens, segments, loss = tokens - length, segments - 1, loss - self.pieces[-1][-1]
            self.start[slot] += length
            self.tokens[slot] -= length
            self.loss[slot] -= self.pieces[-1][-1]
            if not self.tokens[slot]:
                self.examples[slot] = None
                self.free.append(slot)
        self.sequence += 1

    def finish(self) -> None:
        """Packs all that waits; the last tokens fill sequences of power-of-two lengths."""
        while left := int(self.tokens.sum()):
            self.fill(self.limits.tokens if left >= self.limits.tokens or not self.cut else 1 << left.bit_length() - 1)


def pack_examples(examples: DataFrame, tokenizer_file: str, end_id: int = 1, limits: Limits = Limits(),
                  cut: bool = True, prompt_col: str | None = None, waiting: int = 1024,
                  remembered: int = WORDS) -> DataFrame:
    """One row per placed piece of the ``text`` of every row, with its ids and its place.

    ``ids`` are little-endian unsigned 32-bit numbers.  A document's ids end with
    ``end_id``.  ``prompt_col`` names text that precedes ``text`` in the example
    and bears no loss.  ``sequence_id`` is unique over all tasks.
    A Python worker remembers the ids of up to ``remembered`` words.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    closing = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file, remembered).ids
        packer = Packer(limits, cut, waiting, TaskContext.get().partitionId() << 40)
        names = [c.split()[0] for c in PIECES.split(", ")]

        def portion() -> pd.DataFrame:
            pieces, packer.pieces = packer.pieces, []
            return pd.DataFrame(pieces, columns=names)

        for batch in batches:
            for doc_id, before, text in zip(batch["doc_id"], batch["prompt"], batch["text"]):
                lead = encode(before)
                packer.add(doc_id, lead + encode(text) + closing, len(lead) // 4)
                if len(packer.pieces) >= PORTION:
                    yield portion()
        packer.finish()
        yield portion()

    return examples.select("doc_id", prompt.alias("prompt"), "text").mapInPandas(pack, PIECES)


def default_tokenizer() -> str:
    """The word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_examples(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")
