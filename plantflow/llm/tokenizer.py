"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

A text is cut before every run of spaces; no piece reaches across such a cut,
so equal parts of a batch are encoded once. In each round every part merges
its best-ranked neighbouring pair, the leftmost occurrence first; equal pairs
merge together where no merge could come between them. Symbols lie in flat
arrays that are compacted after each round, until no pair is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from plantflow.llm.flat import flatten, ragged, slice_ids, small_batches, texts_of

_SPACE = "▁"
_NONE = np.int32(2**31 - 1)


@dataclass
class PieceTable:
    """What encoding and decoding need of a model; the same size for every corpus."""

    symbol: np.ndarray  # of each code point; past the pieces where it is no piece itself
    pairs: np.ndarray  # sorted keys left * width + right
    rank: np.ndarray  # of each pair, lower merges first
    merged: np.ndarray  # piece made from each pair
    alone: np.ndarray  # pieces whose own later merges could come between equal merges
    byte_ids: np.ndarray
    end_id: int
    size: int
    bytes: np.ndarray  # of all pieces, as decoded
    starts: np.ndarray

    @property
    def width(self) -> int:
        return self.size + 0x110000

    @staticmethod
    def load(path: str) -> "PieceTable":
        """Read a BPE model with byte fallback that leaves texts as they are but for a leading space."""
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        n = sp.get_piece_size()
        pieces = {sp.id_to_piece(i): i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if any(sp.is_unused(i) for i in pieces.values()) or any(_SPACE in p.lstrip(_SPACE) for p in pieces) or not sp.is_byte(sp.piece_to_id("<0x00>")):
            raise ValueError("the model has unused pieces, pieces across spaces or no byte pieces")
        symbol = np.arange(n, n + 0x110000, dtype=np.int32)
        for p, i in pieces.items():
            if len(p) == 1:
                symbol[ord(p)] = i
        symbol[32] = symbol[ord(_SPACE)]
        of = lambda s: int(symbol[ord(s)]) if len(s) == 1 else pieces.get(s)
        order = {s: k for k, s in enumerate(sorted({sp.get_score(i) for i in pieces.values()}, reverse=True))}
        rank = {i: order[sp.get_score(i)] for i in pieces.values()}
        rows, alone = [], np.zeros(n, bool)
        for p, i in pieces.items():
            for cut in range(1, len(p)):
                left, right = of(p[:cut]), of(p[cut:])
                if left is not None and right is not None:
                    rows.append((left * (n + 0x110000) + right, rank[i], i))
                    for part in (left, right):
                        if part < n and rank[part] >= rank[i]:
                            alone[part] = True
        pairs, ranks, merged = (np.array(x) for x in zip(*sorted(rows)))
        texts = [b""] * n
        for p, i in pieces.items():
            texts[i] = p.replace(_SPACE, " ").encode()
        byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        for b, i in enumerate(byte_ids):
            texts[i] = bytes([b])
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        return PieceTable(symbol, pairs, ranks.astype(np.int32), merged.astype(np.int32), alone, byte_ids, sp.eos_id(), n, np.frombuffer(b"".join(texts), np.uint8), starts)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbouring symbols; the highest rank where they do not merge."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.rank[at], _NONE), self.merged[at]


def merge(table: PieceTable, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each part (equal numbers in ``part``, in order) until no pair is left."""
    done_symbols, done_parts = [], []
    rank, piece = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int32)
    fresh = np.arange(len(symbols) - 1)
    while len(symbols):
        fresh = fresh[part[fresh] == part[fresh + 1]]
        rank[fresh], piece[fresh] = table.look_up(symbols[fresh], symbols[fresh + 1])
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        lengths = np.diff(np.r_[first, len(part)])
        best = np.minimum.reduceat(rank, first)
        over = np.repeat(best == _NONE, lengths)
        if over.any():
            done_symbols.append(symbols[over])
            done_parts.append(part[over])
            stay = ~over
            symbols, part, rank, piece = symbols[stay], part[stay], rank[stay], piece[stay]
            lengths, best = lengths[best != _NONE], best[best != _NONE]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(best, lengths))
        leading = np.r_[True, part[hits[1:]] != part[hits[:-1]]]
        hits = hits[leading | ~table.alone[piece[hits]]]
        run = np.r_[True, np.diff(hits) != 1]  # of overlapping pairs such as "aaa", every other one merges
        place = np.arange(len(hits))
        hits = hits[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
        symbols[hits] = piece[hits]
        rank[hits] = _NONE
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        at = hits - np.arange(len(hits))  # the merged symbols' places after compaction
        symbols, part, rank, piece = symbols[keep], part[keep], rank[keep], piece[keep]
        touched = np.zeros(len(symbols), bool)
        touched[at] = True
        touched[at[at > 0] - 1] = True
        fresh = np.flatnonzero(touched)
        rank[fresh] = _NONE
        fresh = fresh[fresh < len(symbols) - 1]
    if not done_parts:
        return symbols, part
    symbols, part = np.concatenate(done_symbols), np.concatenate(done_parts)
    order = np.argsort(part, kind="stable")
    return symbols[order], part[order]


def encode(table: PieceTable, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each with the end id last, and where each text's ids start."""
    data, starts = flatten([" " + t.replace(_SPACE, " ") if t else "" for t in texts])
    space = data == 32
    cut = space & ~np.r_[False, space[:-1]]
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    begins = np.flatnonzero(cut)
    ends = np.r_[begins[1:], len(data)][: len(begins)]
    same, different = slice_ids(data, begins, ends)
    different = different.to_pylist()
    lengths = np.array([len(d) for d in different], np.int64)
    raw = np.frombuffer(b"".join(different), np.uint8)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    part = np.repeat(np.arange(len(different), dtype=np.int32), lengths)[(raw & 0xC0) != 0x80]
    symbols, part = merge(table, table.symbol[points], part)
    strange = symbols >= table.size
    if strange.any():  # characters without a piece become their bytes
        chars = [chr(c).encode() for c in (symbols[strange] - table.size).tolist()]
        count = np.ones(len(symbols), np.int64)
        count[strange] = [len(c) for c in chars]
        symbols, part, of_strange = np.repeat(symbols, count), np.repeat(part, count), np.repeat(strange, count)
        symbols[of_strange] = table.byte_ids[np.frombuffer(b"".join(chars), np.uint8)]
    first = np.searchsorted(part, np.arange(len(different) + 1))
    size = np.diff(first)
    before = np.r_[0, np.cumsum(size[same])]
    text_ends = before[np.searchsorted(begins, starts[1:])]
    ids = np.insert(symbols[ragged(first[same], size[same])], text_ends, table.end_id)
    return ids.astype(np.int32), np.r_[0, text_ends + np.arange(1, len(texts) + 1)]


def decode(table: PieceTable, ids: np.ndarray, starts: np.ndarray) -> list[str]:
    """The texts of ids as ``encode`` returns them; invalid bytes become U+FFFD."""
    first, size = table.starts[ids], table.starts[ids + 1] - table.starts[ids]
    raw = table.bytes[ragged(first, size)].tobytes()
    ends = np.r_[0, np.cumsum(size)][starts].tolist()
    return [raw[a + (raw[a : a + 1] == b" ") : b].decode("utf-8", "replace") if b > a else "" for a, b in zip(ends, ends[1:])]


def tokenise(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ids (with the end id last) and decoded (the text made from the ids).

    ``model_path`` is read where the session runs; executors get the finished
    tables. A NULL text counts as empty and has the end id only. Other columns
    are neither read nor returned.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            ids, starts = encode(table.value, texts_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids)), pa.array(decode(table.value, ids, starts), pa.string())],
                names=[key, "ids", "decoded"],
            )

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded string")
