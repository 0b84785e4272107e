"""Token ids in compact binary files that can be read in part.

A file holds the ids of whole documents, one after another, each id in the
fewest bits that the vocabulary needs. It consists of, in little-endian order:

    4 bytes    "IDS1"
    3 uint32   bits per id, ids per block, number of blocks
    2 uint64   number of documents, number of ids
    int64      key of each document
    uint64     number of ids before each document, then that of all
    uint64     byte at which each block of packed ids starts, then the end
    uint32     the packed ids

The ids of a block fill whole words, lowest bits first, so any id can be found
from the tables and blocks are unpacked at once. A line feed ends the file.
Files are named so that their order is that of the keys.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from plantflow.llm.common import cut_lineage, running_total
from plantflow.llm.flat import NOT_SPACE, flatten, groups, ragged, slice_ids, texts_of, words

MAGIC = b"IDS1"
BLOCK = 4096
FILE_IDS = 2_000_000  # a longer document has a file of its own
NULL_KEY = -(2**63)
_AT_ONCE = 1 << 20  # ids packed together
_GROUP = 32  # ids that fill whole words whatever their width
_PLAIN = np.zeros(256, bool)  # ASCII letters and digits
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_ASCII = re.compile(rb"[A-Za-z]++")
_LATIN = re.compile(rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")  # also the letters from U+00C0 to U+00FF
_SECOND = np.zeros(256, bool)  # second bytes of those
_SECOND[[*range(0x80, 0x97), *range(0x98, 0xB7), *range(0xB8, 0xC0)]] = True
_LEARNED = 10_000  # parts encoded at once, as the library takes some 100 bytes a token besides its id
_KNOWN = 300_000  # parts kept with their ids, which takes some 60 MB


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` (at most 32) of every id as 32-bit words; the last group is filled up with zeros."""
    rows = np.zeros((-(-len(ids) // _GROUP), _GROUP), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits + 1), np.uint64)
    for k in range(_GROUP):
        word, shift = divmod(k * bits, 32)
        moved = rows[:, k] << np.uint64(shift)
        out[:, word] |= moved & np.uint64(0xFFFFFFFF)
        out[:, word + 1] |= moved >> np.uint64(32)
    return out[:, :bits].astype("<u4").reshape(-1)


def unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    """The ids of packed words, with those that filled up the last group."""
    rows = np.zeros((len(packed) // bits, bits + 1), np.uint64)
    rows[:, :bits] = packed.reshape(-1, bits)
    out = np.empty((len(rows), _GROUP), np.uint32)
    for k in range(_GROUP):
        word, shift = divmod(k * bits, 32)
        both = rows[:, word] | rows[:, word + 1] << np.uint64(32)
        out[:, k] = both >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)


def file_bytes(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """A file of documents with the given keys and numbers of ids."""
    firsts = np.zeros(len(keys) + 1, "<u8")
    np.cumsum(sizes, out=firsts[1:])
    blocks = -(-len(ids) // BLOCK)
    packed = [pack(ids[a : a + _AT_ONCE], bits).tobytes() for a in range(0, len(ids), _AT_ONCE)]
    head = 32 + 8 * (len(keys) + len(firsts) + blocks + 1)
    offsets = head + np.minimum(np.arange(blocks + 1) * (BLOCK // 8 * bits), sum(map(len, packed)))
    counts = np.array([bits, BLOCK, blocks], "<u4").tobytes() + np.array([len(keys), len(ids)], "<u8").tobytes()
    return b"".join([MAGIC, counts, keys.astype("<i8").tobytes(), firsts.tobytes(), offsets.astype("<u8").tobytes(), *packed])


class TokenFile:
    """Reads a file's bytes (also a memory map) without unpacking more than asked for."""

    def __init__(self, content: bytes | memoryview):
        if bytes(content[:4]) != MAGIC:
            raise ValueError("not a file of token ids")
        self.content = content
        self.bits, self.block, blocks = (int(x) for x in np.frombuffer(content, "<u4", 3, 4))
        documents, self.n_ids = (int(x) for x in np.frombuffer(content, "<u8", 2, 16))
        self.keys = np.frombuffer(content, "<i8", documents, 32)
        self.firsts = np.frombuffer(content, "<u8", documents + 1, 32 + 8 * documents).astype(np.int64)
        self.offsets = np.frombuffer(content, "<u8", blocks + 1, 40 + 16 * documents).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids numbered ``start`` to ``stop`` (exclusive) in this file."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, -(-stop // self.block)
        begin, end = self.offsets[first], self.offsets[last]
        found = unpack(np.frombuffer(self.content, "<u4", (end - begin) // 4, begin), self.bits)
        return found[start - first * self.block : stop - first * self.block]

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, by its place in the file."""
        return self.ids(self.firsts[number], self.firsts[number + 1])


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words with marks, each different part once.

    Parts stay known for later texts, also of other tasks in the same process;
    when there are too many, the quarter used most is kept.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.plain = Tokenizer(self.tokenizer.model)  # enough for words of letters, once spelt as the model has them
        self.spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, int] = {}  # in the order of their numbers
        self.ids, self.starts, self.used = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)
        probe = 'He said: "no, (never) 10.5!" (été).'
        parts = re.findall(r"\w+|[^\w\s]+", probe)
        encode = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        if encode(probe) != [i for p in parts for i in encode(p)] or encode("Never") != self.plain.encode("never").ids:
            raise ValueError("the tokenizer keeps white space or capitals, or joins words with marks")
        accented = [bytes([0xC3, b]).decode() for b in np.flatnonzero(_SECOND)]
        same = all(encode(c) == self.plain.encode(self._spelt([c.encode()])[0]).ids for c in accented)
        self.letters = _LATIN if same else _ASCII
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.last[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in string.punctuation if c != "'" and c not in special]] = True

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.used, kind="stable")[: _KNOWN // 4])
        parts, sizes = list(self.known), np.diff(self.starts)[kept]
        self.known = {parts[i]: n for n, i in enumerate(kept.tolist())}
        self.ids, self.starts, self.used = self.ids[ragged(self.starts[kept], sizes)], np.r_[0, np.cumsum(sizes)], self.used[kept] // 2

    def _spelt(self, words: list[bytes]) -> list[str]:
        return self.spelling.pre_tokenize_str(b" ".join(words).decode().lower())[0][0].split("Ġ") if words else []

    def _encoded(self, tokenizer: Tokenizer, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts and how many each has."""
        if tokenizer is self.plain:  # each part is one word, so its last id tells where it ends
            ids = np.array(tokenizer.encode_batch_fast([parts], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.last[ids])
            if len(ends) == len(parts):
                return ids, np.diff(ends, prepend=-1)
        made = tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        return np.array(made.ids, np.uint32), np.bincount(np.array(made.word_ids, np.int64), minlength=len(parts))

    def _learn(self, parts: list[bytes]) -> np.ndarray:
        """Encode new parts and return their numbers."""
        alpha = np.fromiter((m is not None for m in map(self.letters.fullmatch, parts)), bool, len(parts))
        letters, others = list(compress(parts, alpha)), list(compress(parts, ~alpha))
        for tokenizer, new in ((self.plain, self._spelt(letters)), (self.tokenizer, [p.decode() for p in others])):
            for some in (new[at : at + _LEARNED] for at in range(0, len(new), _LEARNED)):
                ids, sizes = self._encoded(tokenizer, some)
                self.ids = np.concatenate([self.ids, ids])
                self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.used = np.concatenate([self.used, np.zeros(len(parts), np.int64)])
        numbers = np.empty(len(parts), np.int64)
        numbers[np.r_[np.flatnonzero(alpha), np.flatnonzero(~alpha)]] = np.arange(len(self.known), len(self.known) + len(parts))
        self.known.update(zip(letters + others, range(len(self.known), len(self.known) + len(parts))))
        return numbers

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and how many each has."""
        data, starts = flatten(texts)
        begins, ends, _ = words(data, starts, NOT_SPACE)
        mark, plain = self.marks[data], _PLAIN[data]
        if self.letters is _LATIN:
            accented = np.flatnonzero(data[:-1] == 0xC3)
            accented = accented[_SECOND[data[accented + 1]]]
            plain[accented] = plain[accented + 1] = True
        cut = np.zeros(len(data), bool)
        cut[1:] = mark[1:] & plain[:-1] | plain[1:] & mark[:-1]
        cut[begins] = True
        parts = np.flatnonzero(cut)
        stops = np.minimum(np.r_[parts[1:], len(data)][: len(parts)], ends[np.searchsorted(begins, parts, "right") - 1])
        letter = np.r_[0, np.cumsum(_LETTER[data])]
        other = letter[stops] - letter[parts] < stops - parts
        folded = np.frombuffer(bytearray(data.tobytes().lower()), np.uint8)  # small letters, in parts of ASCII letters only
        kept = ragged(parts[other], (stops - parts)[other])
        folded[kept] = data[kept]
        which, different = slice_ids(folded, parts, stops)
        # Parts hold no white space, so one text split at spaces gives them faster than the array does one by one.
        different = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(different)], pa.int32()), different), b" ")[0].as_py().split()
        if len(self.known) > _KNOWN:
            self._forget()
        place = np.fromiter(map(self.known.get, different, repeat(-1)), np.int64, len(different))
        if len(new := np.flatnonzero(place < 0)):
            place[new] = self._learn([different[i] for i in new.tolist()])
        self.used[place] += 1
        place = place[which]
        own, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        before = np.r_[0, np.cumsum(size)][np.searchsorted(parts, starts)]
        return np.insert(self.ids[ragged(own, size)], before[1:], end_id), np.diff(before) + 1


@lru_cache(1)
def word_encoder(content: str) -> WordEncoder:
    """The encoder of a tokenizer file's content."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(content)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write all ids, in the order of ``key``, as files below the new folder ``path``.

    ``key`` is an integer; documents without one come first and repeated keys
    stand side by side. A NULL text counts as empty and has the end id only.
    Special tokens are recognised in texts as the tokenizer does by default.
    """
    content = open(tokenizer_path, encoding="utf-8").read()
    shared = docs.sparkSession.sparkContext.broadcast(content)  # one vocabulary, whatever the corpus
    bits = max(1, (max(end_id + 1, Tokenizer.from_str(content).get_vocab_size()) - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        keys, sizes, ids, total = [], [], [], 0

        def finished() -> pa.RecordBatch:
            made = file_bytes(np.concatenate(keys), np.concatenate(sizes), np.concatenate(ids), bits)
            return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], names=["content"])

        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):  # few texts are Python objects at once
            texts, own = texts_of(batch.column(1)), batch.column(0).fill_null(NULL_KEY).to_numpy()
            for a, b in groups(texts):
                new, size = encoder.encode(texts[a:b], end_id)
                if total and total + len(new) > FILE_IDS:
                    yield finished()
                    keys, sizes, ids, total = [], [], [], 0
                keys.append(own[a:b])
                sizes.append(size)
                ids.append(new.astype(np.uint16 if bits <= 16 else np.uint32))
                total += len(new)
        if total:
            yield finished()
        pa.default_memory_pool().release_unused()  # the process lives on for other tasks

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t")).repartitionByRange("k").sortWithinPartitions("k")
    # Spark's text files hold any bytes, so files appear whole, also when a task is repeated.
    rows.mapInArrow(run, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document below ``path``: ``key``, start (ids of all documents before it) and ids (the end id last)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = TokenFile(content.as_buffer())
                for a in range(0, len(found.keys), 1000):
                    keys, firsts = found.keys[a : a + 1000], found.firsts[a : a + 1001]
                    ids = pa.array(found.ids(firsts[0], firsts[-1]).view(np.int32))
                    lists = pa.ListArray.from_arrays(pa.array(firsts - firsts[0], pa.int32()), ids)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, mask=keys == NULL_KEY), pa.array(before + firsts[:-1]), lists], names=["k", "start", "ids"])

    name = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").load(path).select(name.alias("file"), "content")
    # part-<task>-<run>-c<number>: both numbers are padded, but may outgrow their places
    task = F.regexp_extract("file", r"^part-(\d+)", 1).cast("bigint")
    number = F.regexp_extract("file", r"-c(\d+)", 1).cast("bigint")
    n_ids = F.concat(*(F.substring("content", at, 1) for at in range(32, 24, -1)))  # the last number of the head, highest byte first
    totals = files.select("file", F.conv(F.hex(n_ids), 16, 10).cast("bigint").alias("n"), F.shiftleft(task, 24).bitwiseOR(number).alias("place"))
    # One small row per file, stored so that files are counted once and Spark knows the size when it plans the join.
    before = cut_lineage(running_total(cut_lineage(totals), [], "place", "n", 1 << 32).select("file", "before"))
    return files.join(before, "file").select("before", "content").mapInArrow(run, "k bigint, start bigint, ids array<int>").withColumnRenamed("k", key)
