"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are first cut into full windows. What remains is packed by
best-fit decreasing: from the longest piece to the shortest, each goes to the open sequence
with the least room that still holds it. A segment tree over the remaining room finds that
sequence. Pieces are packed in even groups of some thousand, so any number of tasks can work
at once and only each group's last sequences are padded.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
GROUP_PIECES = 4096
#: Words kept with their ids before a task starts anew.
CACHED_WORDS = 200_000
#: Pieces that a task hands on at a time.
BATCH_PIECES = 512


class WordEncoder:
    """Token ids of texts by a word-level BPE vocabulary file, the same as its tokenizer's.

    White space always separates tokens there, so each chunk between blanks is encoded once
    and remembered. Chunks of common letters and punctuation take a short cut: the split
    into words is done here and the merges by a faster encoder. In it the letter ``A``, which
    lower-cased text never has, marks the end of a word. All others go to the tokenizer.
    """

    PLAIN = regex.compile(r"[!-~À-ɏΆ-ώЀ-џ]+")
    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = self.tokenizer.get_added_tokens_decoder()
        ranks = {
            bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"A" * token.endswith("</w>"): i
            for token, i in self.tokenizer.get_vocab().items()
            if i not in special
        }
        self.fast = tiktoken.Encoding("words", pat_str="[^A]+A", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {"": b""}

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            ids = self.fast.encode_ordinary(chunk.lower() + "A")
        elif self.PLAIN.fullmatch(chunk) and "<|" not in chunk:
            words = self.WORDS.findall(chunk.replace("Σ", "σ").lower())
            ids = self.fast.encode_ordinary("A".join(words) + "A")
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; none for null."""
        chunks = (text or "").replace("\n", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known = self.known
        for chunk in set(chunks).difference(known):
            known[chunk] = self._chunk(chunk)
        return b"".join(map(known.__getitem__, chunks))


def cut_documents(
    documents: DataFrame, tokenizer_dir: str, length: int = 2048, key: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Documents as token pieces of at most ``length``: full windows and a rest.

    Returns ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked for,
    ``ids``. A document is its tokens and one end token; null texts count as empty.
    """
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    end = np.array([END_ID], dtype="<u4").tobytes()
    columns = [key, "start", "length", "ids_crc32", "doc_tokens", "ids"][: 6 if with_ids else 5]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(path)
        rows: list[tuple] = []
        for batch in batches:
            for document, text in zip(batch[key], batch["_text"]):
                if len(rows) >= BATCH_PIECES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    row = (document, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, dtype="<i4")) if with_ids else row)
        yield pd.DataFrame(rows, columns=columns)

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return documents.select(key, F.col(text_col).alias("_text")).mapInPandas(cut, schema)


class OpenSequences:
    """Open sequences by the room they have left."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def add(self, sequence: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The sequence with the least room that is enough, and its room."""
        node = self.leaves + needed
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of every piece."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    ready, made = OpenSequences(length), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = ready.take(size)
        if found is None:
            found, made = (made, length), made + 1
        sequences[i], offsets[i] = found[0], length - found[1]
        if found[1] > size:
            ready.add(found[0], found[1] - size)
    return sequences, offsets


def pack_pieces(pieces: DataFrame, groups: int, length: int = 2048, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``key``, ``start`` and ``length``.

    Pieces are dealt into ``groups`` by a hash; each group has sequences of its own. Within a
    sequence the offsets have no gaps. The same pieces in the same partitions give the same result.
    """

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values([key, "start"], kind="stable")
        sequences, offsets = best_fit_decreasing(batch["length"].to_numpy(), length)
        return batch.assign(sequence_id=batch["_group"] * 2**24 + sequences, offset=offsets).drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    # The row's own number keeps pieces that repeat exactly from meeting in one group.
    group = F.pmod(F.xxhash64(key, "start", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(pack, schema)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str, length: int = 2048, key: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """All documents as pieces with their place in sequences of ``length`` tokens.

    Returns the columns of :func:`cut_documents` with ``sequence_id`` and ``offset``. Each
    token lies in exactly one piece. Rows that repeat are packed as often as they occur.
    """
    # About four bytes a token: enough to know how many groups there should be.
    expected = documents.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)) / (4 * length)).first()[0]
    pieces = cut_documents(documents, tokenizer_dir, length, key, text_col, with_ids)
    return pack_pieces(pieces, max(1, round(expected / GROUP_PIECES)), length, key)
