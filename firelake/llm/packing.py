"""Pack tokenised documents into as few training sequences as possible.

Documents are tokenised and end with the separator id. Only documents longer than a
sequence are cut. Pieces are dealt at random into groups of bounded size, and each group is
packed on its own: best-fit decreasing first, then a local search that moves pieces and swaps
one for one or two for one between underfull sequences so that the sum of squared fills rises.
Sequences run empty that way, until no exchange helps or the fewest possible is reached.

Tokens are found word by word: no token spans white space, so each different word of a run
of texts is tokenised once. Texts that hold a special token of the tokenizer, such as an
end mark, are tokenised whole. Null text counts as empty: the separator alone.
Repeated rows are each packed.
"""

from __future__ import annotations

import os
import random
import zlib
from array import array
from functools import lru_cache
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firelake.llm.textscan import map_texts, utf8, words
from firelake.settings import materialize

LENGTH = 2048
SEPARATOR = 0
GROUP_PIECES = 50_000
CACHED_WORDS = 1_000_000
PAIRED_PIECES = 12
RESTARTS = 5
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = True
_SYMBOL = ~_PLAIN
_SYMBOL[:33] = _SYMBOL[127:] = False


class WordIds(dict):
    """Hash of a word to its ids, as bytes of unsigned 32-bit numbers; remembers up to CACHED_WORDS words."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def of(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in self]
        raw = data.tobytes()
        texts = [raw[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist())]
        for i, encoded in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self[keys[i]] = array("I", encoded.ids).tobytes()
        return [self[h] for h in keys]

    def with_special(self, data: np.ndarray, bounds: np.ndarray) -> list[int]:
        """Numbers of the texts in which a special token begins."""
        raw, found = data.tobytes(), set()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(bounds, at, "right")) - 1
                found.add(text)
                at = raw.find(token, int(bounds[text + 1]))
        return sorted(found)


# Kept by a Python worker from task to task, since words repeat between them
_word_ids = lru_cache(maxsize=1)(WordIds)


class _Tokenize:
    """Cuts texts into pieces of at most ``length`` ids."""

    def __init__(self, definition: str, length: int):
        self.definition, self.length = definition, length

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the separator, and where each text begins."""
        data, bounds = utf8(texts, lower=False)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        # A symbol after a plain letter or digit always begins a token, so words are cut there
        marks = np.flatnonzero(_PLAIN[data[:-1]] & _SYMBOL[data[1:]]) + 1
        moved = np.insert(data, marks, 32)
        bounds_moved = bounds + np.searchsorted(marks, bounds)
        found = words(moved, bounds_moved)
        _, place, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
        known = _word_ids(self.definition)
        each = known.of(moved, found.hashes[place], found.starts[place], found.ends[place])
        size = np.fromiter(map(len, each), dtype=np.int64, count=len(each)) // 4
        flat = np.frombuffer(b"".join(each), dtype=np.uint32)
        own = size[inverse]
        before = np.concatenate([[0], np.cumsum(own)])
        offset = (np.cumsum(size) - size)[inverse] - before[:-1]
        ids = flat[np.arange(before[-1]) + np.repeat(offset, own)]
        ends = before[found.first[1:]]
        special = known.with_special(data, bounds)
        if special:
            runs = np.split(ids, ends[:-1])
            for i in special:
                runs[i] = np.array(known.tokenizer.encode(texts[i].as_py() or "", add_special_tokens=False).ids, dtype=np.uint32)
            ids, ends = np.concatenate(runs), np.cumsum([len(r) for r in runs])
        return np.insert(ids, ends, SEPARATOR), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = self.ids(batch.column("text"))
        raw = memoryview(ids.astype("<u4").tobytes())
        total = np.diff(bounds)
        pieces = -(-total // self.length)
        owner = np.repeat(np.arange(len(total)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * self.length
        length = np.minimum(total[owner] - start, self.length)
        at = bounds[owner] + start
        sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
        return pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length),
            "ids_crc32": pa.array(sums, pa.int64())})


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin that can take it."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set if a bin has r free
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            bin_ = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(i)
        room -= lengths[i]
        if room:
            open_bins[room].append(bin_)
            rooms |= 1 << room
    return bins


def _offers(pieces: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """Sizes that one or two pieces of a bin add up to, and the pieces for each; pairs are made of the bin's longest."""
    single = {lengths[i]: (i,) for i in pieces}
    some = pieces if len(pieces) <= PAIRED_PIECES else [single[s][0] for s in sorted(single)[-PAIRED_PIECES:]]
    return {lengths[i] + lengths[j]: (i, j) for i, j in combinations(some, 2)} | single


def _swap(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move or swap pieces between underfull bins as long as that raises the sum of squared fills; leave out emptied bins."""
    fewest, left = -(-sum(lengths) // capacity), len(bins)
    fill = [sum(lengths[i] for i in b) for b in bins]
    changes = [0] * len(bins)
    offers: list[list[tuple]] = [[] for _ in range(capacity + 1)]  # by size, the least filled bin first
    sizes = 0  # bit s is set if pieces of size s may be on offer

    def offer(b: int) -> None:
        nonlocal sizes
        for size, pieces in _offers(bins[b], lengths).items():
            heappush(offers[size], (fill[b], b, changes[b], pieces))
            sizes |= 1 << size

    def find(target: int) -> tuple[int, int, tuple[int, ...], tuple[int, ...]] | None:
        """The exchange that fills the target most: its gain, the other bin, the pieces to take and those to give."""
        nonlocal sizes
        best = None
        for given, give in [(0, ()), *{lengths[i]: (i,) for i in bins[target]}.items()]:
            fitting = sizes & ((2 << (capacity - fill[target] + given)) - 1)
            while fitting and (size := fitting.bit_length() - 1) - given > (best[0] if best else 0):
                there, own = offers[size], None
                while there and (there[0][2] != changes[there[0][1]] or there[0][1] == target):
                    old = heappop(there)
                    own = old if old[1] == target and old[2] == changes[target] else own
                if there and size - given > there[0][0] - fill[target]:
                    best = size - given, there[0][1], there[0][3], give
                if own:
                    heappush(there, own)
                if not there:
                    sizes ^= 1 << size
                fitting ^= 1 << size
        return best

    underfull = [b for b in range(len(bins)) if fill[b] < capacity]
    for b in underfull:
        offer(b)
    moved = True
    while moved and left > fewest:
        moved = False
        for target in sorted(underfull, key=lambda b: (-fill[b], b)):
            while bins[target] and fill[target] < capacity and left > fewest and (found := find(target)):
                gain, source, take, give = found
                bins[source] = [i for i in bins[source] if i not in take] + list(give)
                bins[target] = [i for i in bins[target] if i not in give] + list(take)
                fill[source], fill[target], moved = fill[source] - gain, fill[target] + gain, True
                left -= not bins[source]
                for b in (source, target):
                    changes[b] += 1
                    if bins[b] and fill[b] < capacity:
                        offer(b)
    return [b for b in bins if b]


def _next_fit(pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins filled one after the other, in the order given."""
    bins, room = [], 0
    for i in pieces:
        if lengths[i] > room:
            bins.append([])
            room = capacity
        bins[-1].append(i)
        room -= lengths[i]
    return bins


def pack(lengths: list[int], capacity: int = LENGTH, restarts: int = RESTARTS) -> list[list[int]]:
    """Piece numbers of each sequence, in order.

    Where swaps get stuck, the underfull bins are mixed with as many full ones, dealt anew at
    random and searched again, as long as that saves bins.
    """
    bins, rng = _swap(_best_fit(lengths, capacity), lengths, capacity), random.Random(7)
    for _ in range(restarts):
        full, underfull = [], []
        for b in bins:
            (underfull if sum(lengths[i] for i in b) < capacity else full).append(b)
        if len(bins) * capacity - sum(lengths) < capacity:
            break  # no fewer bins can hold the pieces
        rng.shuffle(full)
        mixed, rest = underfull + full[: len(underfull)], full[len(underfull) :]
        pieces = [i for b in mixed for i in b]
        rng.shuffle(pieces)
        own = [lengths[i] for i in pieces]
        found = _swap(_next_fit(range(len(own)), own, capacity), own, capacity)
        if len(found) >= len(mixed):
            break
        bins = rest + [[pieces[k] for k in b] for b in found]
    return bins


def _pack_group(capacity: int, table: pa.Table) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    lengths = table["length"].to_pylist()
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    first = table["group"][0].as_py() << 32
    for number, pieces in enumerate(pack(lengths, capacity)):
        at = 0
        for i in pieces:
            sequence[i], offset[i] = first + number, at
            at += lengths[i]
    return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer`` is the content of a tokenizer definition file.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _Tokenize(tokenizer, length), fields), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def packed(table: pa.Table) -> pa.Table:
        return _pack_group(length, table)

    return dealt.groupBy("group").applyInArrow(packed, fields + ", sequence_id long, offset long")
