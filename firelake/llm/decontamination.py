"""Find documents that hold benchmark passages, verbatim or paraphrased.

Verbatim passages of any length are found by hashes of word runs; both measures are 1 for
them. Items under five words match in no other way. Such an item, a bare "yes" for example, is
common in clean text, so its rows are marked in ``short_item``: they tell nothing by themselves.

For the others, benchmark passages become TF-IDF vectors over their own words, with document
frequencies counted over all documents. A randomised singular value decomposition, computed
by Spark over up to ``SPACE_PASSAGES`` passages, gives their latent space. It has half as many
dimensions as passages, so words that passages use alike fall together, and a passage is also
found where such words have replaced its own. Passages that these dimensions hardly show add
one each. Cosines are divided by the passage's own, which is below 1 in fewer dimensions; so they
don't shrink as the benchmark grows. Each document is read in overlapping windows about as long as
the passages they are compared with; windows whose cosine to a passage in that space reaches
``min_cosine`` are candidates. A candidate counts if the longest common subsequence holds
``min_share`` of the passage's words and at least half of its answer, the passage's last
sentence.

Windows that share too little weight with the passages' words are skipped first; their
cosine is provably lower. The benchmark is handled in blocks of ``BLOCK_ITEMS`` items, so it
may have any size. Null and empty documents and items match nothing. Repeated documents are
each reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.llm.textscan import Words, map_texts, run_hashes, run_sums, slices, utf8, words

LEAST_WINDOW = 8
SPACE_PASSAGES = 256
LEAST_SHOWN = 0.25  # of a passage's squared length that its space has to hold
BLOCK_ITEMS = 4000
MIN_ITEM_WORDS = 5


class Vocabulary(NamedTuple):
    """Hashes of the benchmark's words, ascending, with a bit table that rules out most others."""

    hashes: np.ndarray
    present: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash, or -1."""
        out = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.present[hashes & np.uint64(len(self.present) - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        out[maybe[same]] = at[same]
        return out


class Part(NamedTuple):
    """Passages of similar length, compared with windows of ``window`` words."""

    window: int
    rows: np.ndarray  # row in ``pull`` of each word of the vocabulary; -1, the last row, if the passages lack it
    pull: np.ndarray  # what each word adds to the product with each passage; zeros in the last row
    reach: float  # most that a window of unit length can have as its product with a passage
    items: np.ndarray


class Runs(NamedTuple):
    """Items by the hash of all their words, and the hashes of their first words."""

    begins: dict[int, np.ndarray]  # by number of words, up to MIN_ITEM_WORDS
    whole: dict[int, np.ndarray]  # by number of words: ascending hashes
    items: dict[int, np.ndarray]  # the item of each of these hashes


class Index(NamedTuple):
    vocabulary: Vocabulary
    idf: np.ndarray
    rare: float  # weight of a word that the benchmark lacks
    parts: list[Part]
    runs: Runs
    items: list[tuple[object, np.ndarray, int]]  # id, word hashes, first word of the answer


def _vocabulary(hashes: np.ndarray) -> Vocabulary:
    hashes = np.unique(hashes)
    present = np.zeros(1 << max(20, int(len(hashes)).bit_length() + 4), dtype=bool)
    present[hashes & np.uint64(len(present) - 1)] = True
    return Vocabulary(hashes, present)


def _frequency_rows(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vocabulary.hashes), dtype=np.int64)
    for batch in batches:
        for part in slices(batch):
            found = words(*utf8(part.column("text")))
            place = vocabulary.places(found.hashes)
            has = place >= 0
            total += np.bincount(np.unique(found.owner()[has] * len(total) + place[has]) % len(total), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch({"word": pa.array(seen), "n": pa.array(total[seen])})


def _weights(place: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vector of one passage over the whole vocabulary."""
    row = np.bincount(place, minlength=len(idf)) * idf
    return row / max(np.linalg.norm(row), 1e-12)


def _sketch_rows(vocabulary: Vocabulary, idf: np.ndarray, basis: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One factor of the decomposition: the sum of x (x . basis) over this task's passages x."""
    total = np.zeros_like(basis)
    for batch in batches:
        found = words(*utf8(batch.column("text")))
        place = vocabulary.places(found.hashes)
        for start, stop in zip(found.first[:-1], found.first[1:]):
            row = _weights(place[start:stop][place[start:stop] >= 0], idf)
            used = np.flatnonzero(row)
            total[used] += np.outer(row[used], row[used] @ basis[used])
    yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})


def _latent_space(passages: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, dimensions: int, rounds: int = 3) -> np.ndarray:
    """Orthonormal basis of the passages' main directions, by randomised subspace iteration."""
    basis = np.random.default_rng(11).standard_normal((len(idf), min(dimensions, len(idf)))).astype(np.float32)
    for _ in range(rounds):
        parts = passages.mapInArrow(partial(_sketch_rows, vocabulary, idf, basis), "part binary").toLocalIterator()
        total = reduce(np.add, (np.frombuffer(r["part"], dtype=np.float32).reshape(basis.shape) for r in parts), np.zeros_like(basis))
        basis = np.linalg.qr(total)[0].astype(np.float32)
    return basis


def _answer_start(text: str) -> int:
    """First word of the last sentence."""
    parts = text.split()
    ends = [i + 1 for i, w in enumerate(parts[:-1]) if w[-1] in ".?!:"]
    return ends[-1] if ends else 0


def _part(passages: DataFrame, window: int, numbers: list[int], hashes: list[np.ndarray], vocabulary: Vocabulary, idf: np.ndarray) -> Part:
    own = _vocabulary(np.concatenate(hashes))
    places = vocabulary.places(own.hashes)
    weights = idf[places]
    full = np.array([_weights(own.places(h), weights) for h in hashes], dtype=np.float32)
    space = _latent_space(passages, own, weights, -(-len(numbers) // 2))
    hidden = ((full @ space) ** 2).sum(axis=1) < LEAST_SHOWN
    space = np.linalg.qr(np.hstack([space, full[hidden].T]))[0]
    vectors = full @ space
    vectors /= (vectors**2).sum(axis=1, keepdims=True)
    rows = np.full(len(idf) + 1, -1)
    rows[places] = np.arange(len(places))
    pull = np.vstack([(space * weights[:, None]) @ vectors.T, np.zeros((1, len(numbers)))]).astype(np.float32)
    return Part(window, rows, pull, float(np.linalg.norm(vectors, axis=1).max()), np.array(numbers))


def _runs(hashes: list[np.ndarray]) -> Runs:
    sizes = np.array([len(h) for h in hashes])
    first = np.cumsum(sizes) - sizes
    sums = run_sums(np.concatenate(hashes))
    begin, whole = run_hashes(sums, first, first + np.minimum(sizes, MIN_ITEM_WORDS)), run_hashes(sums, first, first + sizes)
    order = {int(n): (at := np.flatnonzero(sizes == n))[np.argsort(whole[at], kind="stable")] for n in np.unique(sizes)}
    begins = {n: np.unique(begin[np.minimum(sizes, MIN_ITEM_WORDS) == n]) for n in range(1, MIN_ITEM_WORDS + 1)}
    return Runs(begins, {n: whole[at] for n, at in order.items()}, order)


def build_index(docs: DataFrame, block: DataFrame) -> Index | None:
    """Index of the benchmark items in ``block`` (item_id, text); None if there are none."""
    rows = sorted(block.collect(), key=lambda r: (str(r["item_id"]), r["text"]))
    found = words(*utf8(pa.array([r["text"] for r in rows], pa.string())))
    filled = [(r, found.hashes[a:b]) for r, a, b in zip(rows, found.first[:-1], found.first[1:]) if b > a]
    if not filled:
        return None
    hashes = [h for _, h in filled]
    vocabulary = _vocabulary(found.hashes)
    counts = docs.select("text").mapInArrow(partial(_frequency_rows, vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(vocabulary.hashes))
    for r in counts:
        frequency[r["word"]] = r["n"]
    total = docs.count()
    idf = np.log((total + 1) / (frequency + 1)).clip(0.05).astype(np.float32)
    by_window: dict[int, list[int]] = {}
    for i, h in enumerate(hashes):
        if len(h) >= MIN_ITEM_WORDS:
            by_window.setdefault(max(LEAST_WINDOW, 1 << (len(h) - 1).bit_length()), []).append(i)
    parts = []
    for window, numbers in sorted(by_window.items()):
        for some in (numbers[i : i + SPACE_PASSAGES] for i in range(0, len(numbers), SPACE_PASSAGES)):
            passages = docs.sparkSession.createDataFrame([(filled[i][0]["text"],) for i in some], "text string").coalesce(4)
            parts.append(_part(passages, window, some, [hashes[i] for i in some], vocabulary, idf))
    items = [(r["item_id"], h, _answer_start(r["text"])) for r, h in filled]
    return Index(vocabulary, idf, max(math.log(total + 1), 0.05), parts, _runs(hashes), items)


def common_words(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence; a bit stands for a word of the passage."""
    places: dict[int, int] = {}
    for i, h in enumerate(passage.tolist()):
        places[h] = places.get(h, 0) | 1 << i
    full = (1 << len(passage)) - 1
    free = full
    for h in text.tolist():
        at = places.get(h)
        if at:
            both = free & at
            free = ((free + both) | (free - both)) & full
    return len(passage) - free.bit_count()


def _verbatim(runs: Runs, found: Words) -> set[tuple[int, int]]:
    """Pairs of a text and an item whose words stand in it in one run."""
    sums, end = run_sums(found.hashes), found.first[found.owner() + 1]
    pairs: set[tuple[int, int]] = set()
    starts = {}
    for size, begins in runs.begins.items():
        at = np.flatnonzero(np.arange(len(end)) + size <= end)
        starts[size] = at[np.isin(run_hashes(sums, at, at + size), begins)] if len(begins) else at[:0]
    for size, whole in runs.whole.items():
        at = starts[min(size, MIN_ITEM_WORDS)]
        at = at[at + size <= end[at]]
        hashes = run_hashes(sums, at, at + size)
        low, high = np.searchsorted(whole, hashes), np.searchsorted(whole, hashes, "right")
        owner = np.searchsorted(found.first, at, "right") - 1
        for doc, i, j in set(zip(owner[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist())):
            pairs.update((doc, item) for item in runs.items[size][i:j].tolist())
    return pairs


def _near_windows(part: Part, found: Words, place: np.ndarray, energy: np.ndarray, min_cosine: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Text, first word, end, item and cosine of the windows that are close to an item."""
    step = part.window // 2
    rows = part.rows[place]
    total, shared = (np.concatenate([[0.0], np.cumsum(e)]) for e in (energy, energy * (rows >= 0)))
    count = np.diff(found.first)
    number = np.where(count > 0, np.maximum(1, -(-count // step) - 1), 0)
    owner = np.repeat(np.arange(len(count)), number)
    start = found.first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)) * step
    stop = np.minimum(start + part.window, found.first[owner + 1])
    norm = total[stop] - total[start]
    keep = np.flatnonzero((shared[stop] - shared[start]) >= (min_cosine / part.reach) ** 2 * norm)
    owner, start, stop, norm = owner[keep], start[keep], stop[keep], norm[keep]
    for a in range(0, len(start), 1024):
        b = min(a + 1024, len(start))
        halves, half = np.unique(np.concatenate([start[a:b], start[a:b] + step]), return_inverse=True)
        ends = np.empty(len(halves), dtype=np.int64)
        ends[half] = np.concatenate([np.minimum(start[a:b] + step, stop[a:b]), stop[a:b]])
        sums = np.zeros((len(halves), part.pull.shape[1]), dtype=np.float32)
        for k in range(step):
            at = halves + k
            sums += part.pull[np.where(at < ends, rows[np.minimum(at, len(rows) - 1)], -1)]
        cosine = (sums[half[: b - a]] + sums[half[b - a :]]) / np.sqrt(norm[a:b, None])
        for w, item in np.argwhere(cosine >= min_cosine).tolist():
            yield int(owner[a + w]), int(start[a + w]), int(stop[a + w]), int(part.items[item]), min(float(cosine[w, item]), 1.0)


def _match_rows(index: Index, min_cosine: float, min_share: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    found = words(*utf8(batch.column("text")))
    best = dict.fromkeys(_verbatim(index.runs, found), (1.0, 1.0))
    place = index.vocabulary.places(found.hashes)
    energy = np.where(place >= 0, index.idf[place] ** 2, index.rare**2)
    for part in index.parts:
        for doc, start, stop, item, cosine in _near_windows(part, found, place, energy, min_cosine):
            if best.get((doc, item), (0.0,))[0] >= 1.0:
                continue
            _, passage, answer = index.items[item]
            near = found.hashes[max(found.first[doc], start - len(passage)) : min(found.first[doc + 1], stop + len(passage))]
            share = common_words(passage, near) / len(passage)
            if share >= min_share and 2 * common_words(passage[answer:], near) >= len(passage) - answer:
                best[doc, item] = max(best.get((doc, item), (0.0, 0.0)), (share, cosine))
    hits = sorted(best)
    return pa.record_batch({
        "doc_id": batch.column("doc_id").take(pa.array([d for d, _ in hits], pa.int64())), "item_id": pa.array([str(index.items[i][0]) for _, i in hits], pa.string()),
        "common_share": pa.array([best[h][0] for h in hits], pa.float64()), "cosine": pa.array([best[h][1] for h in hits], pa.float64()),
        "short_item": pa.array([len(index.items[i][1]) < MIN_ITEM_WORDS for _, i in hits], pa.bool_())})


def find_passages(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.2, min_share: float = 0.7) -> DataFrame:
    """Pairs of a document (doc_id) and a benchmark item (item_id) that it holds, with both measures and ``short_item``."""
    schema = "doc_id long, item_id string, common_share double, cosine double, short_item boolean"
    texts, items = docs.select(F.col("doc_id").cast("long"), "text"), benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = items.count() // BLOCK_ITEMS + 1
    found = None
    for k in range(blocks):
        index = build_index(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k))
        if index:
            part = map_texts(texts, partial(_match_rows, index, min_cosine, min_share), schema)
            found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found
