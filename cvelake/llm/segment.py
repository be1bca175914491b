"""SentencePiece encoding as the library does it, the N best segmentations, and decoding.

A model that was made by merging pieces encodes by the order of its merges, which need not
give the best sum of scores. So a text's ids are the library's own; its best segmentations
stand beside them, for training on varied ones.

The pieces that match a chunk of text form a lattice. A forward Viterbi pass gives the
best score from the start to every place. A backward A* search then builds
segmentations from the end, and those scores tell exactly how good each can still
become, so complete ones come out best first. Chunks are independent, so the best
segmentations of a text follow from those of its chunks.
"""

from __future__ import annotations

from heapq import heappop, heappush, nsmallest
from itertools import chain, groupby, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table
from cvelake.llm.pieces import SPACE, chunk_keys, load_processor, read_model

N_BEST = 2
KNOWN_CHUNKS = 250_000  # in a worker's memory, which takes some 60 MB
CHUNKS_AT_ONCE = 10_000  # searched together
ROWS_AT_ONCE = 256  # documents whose ids are held before they are passed on
# A character without a piece is spelt in bytes, each scored this much below the worst piece.
BYTE_PENALTY = 10.0


class Segmenter:
    """N-best segmentation by the pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes, n_best: int = N_BEST):
        self.processor = processor = load_processor(model)
        self.n_best = n_best
        # Ids and score of each piece, and None for what is only the beginning of one.
        self.pieces: dict[str, tuple[tuple[int, ...], float] | None] = {}
        self.text: list[bytes] = []
        self.bytes: dict[int, int] = {}
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.text.append(bytes([int(piece[3:-1], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.text.append(b"")
            else:
                self.pieces[piece] = ((i,), processor.get_score(i))
                self.text.append(piece.replace(SPACE, " ").encode())
        # Runs of spaces have scores far below all others.
        self.byte_score = min(p[1] for p in self.pieces.values() if p[1] > -1e8) - BYTE_PENALTY
        for piece in list(self.pieces):
            for k in range(1, len(piece)):
                self.pieces.setdefault(piece[:k])
        self._forget()
        # The same as a prefix tree in arrays: steps[i] is a parent and a character, and
        # leads to node i + 1. Shorter ones come first, so the steps are in order.
        self.longest = max(map(len, self.pieces))
        number, steps = {"": 0}, []
        by_size = sorted(self.pieces, key=len)
        for _, names in groupby(by_size, len):
            for step, name in sorted((number[p[:-1]] << 21 | ord(p[-1]), p) for p in names):
                steps.append(step)
                number[name] = len(steps)
        self.steps = np.array(steps)
        values = [self.pieces[p] or ((0,), float("-inf")) for p in list(number)[1:]]
        self.node_ids = np.array([0] + [ids[0] for ids, _ in values])
        self.node_scores = np.array([float("-inf")] + [score for _, score in values])
        self.byte_ids = np.array([self.bytes[b] for b in range(256)])

    def best_of_chunk(self, chunk: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` best (score, ids) of one chunk, best first."""
        look_up, n = self.pieces.get, len(chunk)
        ending: list[list] = [[] for _ in range(n + 1)]  # pieces by the place they end at
        forward = [0.0] + [float("-inf")] * n
        best_end: list = [None] * (n + 1)  # the last piece of the best way to each place
        for i in range(n):
            so_far, piece = forward[i], look_up(chunk[i])
            if not piece:
                spelt = tuple(self.bytes[b] for b in chunk[i].encode())
                edge = (i, spelt, self.byte_score * len(spelt))
                ending[i + 1].append(edge)
                if so_far + edge[2] > forward[i + 1]:
                    forward[i + 1], best_end[i + 1] = so_far + edge[2], edge
            for j in range(i + 1, n + 1):
                piece = look_up(chunk[i:j], 0)
                if piece:
                    edge = (i, *piece)
                    ending[j].append(edge)
                    if so_far + piece[1] > forward[j]:
                        forward[j], best_end[j] = so_far + piece[1], edge
                elif piece == 0:
                    break  # nothing longer can match
        found, pushed = [], 0
        heap = [(-forward[n], 0, n, 0.0, None)]
        while heap and len(found) < self.n_best:
            loss, _, at, behind, rest = heappop(heap)
            more = len(found) + 1 < self.n_best
            # The forward scores are exact, so the best way on from here is known; the
            # others branch off from it and wait in the queue.
            while at:
                best = best_end[at]
                if more:
                    for edge in ending[at]:
                        if edge is not best:
                            start, ids, score = edge
                            pushed += 1
                            heappush(heap, (-(forward[start] + score + behind), pushed, start, behind + score, (ids, rest)))
                at, ids, score = best
                behind, rest = behind + score, (ids, rest)
            ids = []
            while rest:
                ids.extend(rest[0])
                rest = rest[1]
            found.append((-loss, tuple(ids)))
        return found

    def search_forward(self, chunks: list[str]) -> tuple[np.ndarray, ...]:
        """The best segmentations of ``chunks``, which come longest first: all their ids in
        a row, the number of ids of each, its score, and how much worse its second best
        one is. One forward pass serves all chunks: place by place,
        each takes the best of the pieces that end there. The second best segmentation
        leaves the best one where that costs least, by the same scores."""
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        chars = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        base = first + np.arange(len(chunks))  # each chunk has a place more than characters
        # The prefix tree's node of each piece by its last character, longest pieces first.
        nodes = np.zeros((len(chars), self.longest), np.int32)
        left = np.repeat(first + sizes, sizes) - np.arange(len(chars))
        start, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        for size in range(self.longest):
            inside = left[start] > size
            start, node = start[inside], node[inside]
            step = node << 21 | chars[start + size]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            start, node = start[known], at[known] + 1
            nodes[start + size, -1 - size] = node
        n_bytes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        spelt = np.isneginf(self.node_scores[nodes[:, -1]])

        score = np.zeros(len(chars) + len(chunks))
        loss, back = np.zeros(len(score)), np.zeros(len(score), np.int64)
        before = np.arange(self.longest, 0, -1)
        for i in range(sizes[0]):
            here = np.arange(np.searchsorted(-sizes, -i))
            char, place = first[here] + i, base[here] + i + 1
            reach = min(i + 1, self.longest)  # no piece starts before its chunk
            ways = self.node_scores[nodes[char, -reach:]]
            ways[:, -1] = np.where(spelt[char], self.byte_score * n_bytes[char], ways[:, -1])
            ways += score[place[:, None] - before[-reach:]]
            best = ways.argmax(axis=1)
            score[place], back[place] = ways[here, best], reach - best
            ways[here, best] = -np.inf
            loss[place] = score[place] - ways.max(axis=1)

        used, least = np.zeros(len(score), bool), np.full(len(chunks), np.inf)
        place, chunk = base + sizes, np.arange(len(chunks))
        while len(chunk):
            used[place] = True
            least[chunk] = np.minimum(least[chunk], loss[place])
            place = place - back[place]
            more = place > base[chunk]
            place, chunk = place[more], chunk[more]
        place = np.flatnonzero(used)
        chunk = np.searchsorted(base, place, side="right") - 1
        char = place - chunk - 1
        by_bytes = spelt[char] & (back[place] == 1)
        n_ids = np.where(by_bytes, n_bytes[char], 1)
        ids = np.repeat(np.where(by_bytes, -1, self.node_ids[nodes[char, -back[place]]]), n_ids).astype(np.int32)
        spelling = chars[char[by_bytes]].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.byte_ids[np.frombuffer(spelling, np.uint8)]
        return ids, np.bincount(chunk, n_ids, len(chunks)).astype(np.int64), score[base + sizes], least

    def _learn(self, keys: set[str]) -> None:
        """Have the best segmentations of the chunks ``keys`` in memory. When that is
        full, all others are forgotten."""
        if len(self.rows) + len(keys - self.rows.keys()) > KNOWN_CHUNKS:
            self._forget()
        new = sorted(((_as_encoded(k), k) for k in keys - self.rows.keys()), key=lambda c: -len(c[0]))
        found = [(self.ids, self.n_ids, self.scores, self.losses)]
        for i in range(0, len(new), CHUNKS_AT_ONCE):
            found.append(self.search_forward([c for c, _ in new[i:i + CHUNKS_AT_ONCE]]))
        if new:
            self.rows.update(zip((k for _, k in new), range(len(self.rows), len(self.rows) + len(new))))
            self.ids, self.n_ids, self.scores, self.losses = map(np.concatenate, zip(*found))
            self.starts = np.cumsum(self.n_ids) - self.n_ids
            ids, sizes = self._own([k for _, k in new])
            self.own_ids, self.own_sizes = np.concatenate([self.own_ids, ids]), np.concatenate([self.own_sizes, sizes])
            self.own_starts = np.cumsum(self.own_sizes) - self.own_sizes

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}  # where the arrays have a chunk
        self.ids, self.n_ids, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)
        self.own_ids, self.own_sizes, self.own_starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def known(self, texts: list[str | None]) -> list[np.ndarray]:
        """Where the arrays have the chunks of each text, after learning the new ones."""
        keys = [chunk_keys(t or "") for t in texts]
        self._learn(set(chain.from_iterable(keys)))
        self.chunks = keys
        return [np.fromiter(map(self.rows.__getitem__, k), np.int64, len(k)) for k in keys]

    def library_ids(self, rows: np.ndarray) -> np.ndarray:
        """The ids that the library gives a text, without special tokens."""
        n_ids = self.own_sizes[rows]
        starts = np.cumsum(n_ids) - n_ids
        return self.own_ids[np.repeat(self.own_starts[rows] - starts, n_ids) + np.arange(n_ids.sum())]

    def encode(self, texts: list[str | None]) -> list[list[tuple[float, np.ndarray]]]:
        """The ``n_best`` best (score, ids) of each text, best first."""
        return [self.joined(rows, keys) for rows, keys in zip(self.known(texts), self.chunks)]

    def _own(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of chunks, one after the other, and their numbers."""
        # A chunk that starts with a line end is encoded with a space in front that isn't
        # there; an empty one is a space alone.
        space = [self.processor.piece_to_id(SPACE)]
        found = [ids[1:] if k[:1] == "\n" else ids if k else space
                 for k, ids in zip(keys, self.processor.encode(keys, num_threads=1))]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def joined(self, rows: np.ndarray, keys: list[str]) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a text from those of its chunks."""
        if not keys:
            return [(0.0, np.zeros(0, np.int32))]
        n_ids = self.n_ids[rows]
        starts = np.cumsum(n_ids) - n_ids
        best = self.ids[np.repeat(self.starts[rows] - starts, n_ids) + np.arange(n_ids.sum())]
        score = float(self.scores[rows].sum())
        found = [(score, best)]
        if self.n_best > 1:
            # Only the chunks that lose least by their second choice can change.
            weak = sorted(np.argsort(self.losses[rows], kind="stable")[:self.n_best - 1].tolist())
            choices = [self.best_of_chunk(_as_encoded(keys[i])) for i in weak]
            options = []
            for choice in product(*(range(len(c)) for c in choices)):
                options.append((sum(c[0][0] - c[k][0] for c, k in zip(choices, choice)), choice))
            for less, choice in nsmallest(self.n_best, options)[1:]:
                parts, done = [], 0
                for i, c, k in zip(weak, choices, choice):
                    parts += [best[done:starts[i]], c[k][1]]
                    done = starts[i] + n_ids[i]
                found.append((score - less, np.concatenate([*parts, best[done:]]).astype(np.int32)))
        return found

    def decode(self, ids) -> str:
        """The text of ``ids``, without the space that encoding puts in front. Bytes
        that form no character become the replacement character."""
        text = b"".join(map(self.text.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


def _as_encoded(key: str) -> str:
    """The text of a chunk that ``chunk_keys`` gives as ``key``, as pieces write it."""
    return key if key[:1] == "\n" else SPACE + key.replace(" ", SPACE)


_worker: dict = {}


def _segmenter(model: bytes, n_best: int) -> Segmenter:
    """The worker's segmenter, kept between tasks with the chunks it knows."""
    if _worker.get("for") != (model, n_best):
        _worker.update({"for": (model, n_best), "segmenter": Segmenter(model, n_best)})
    return _worker["segmenter"]


def decoded(ids: Column, spark: SparkSession, model: bytes) -> Column:
    """The texts of an array column of ids; null gives null."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        segmenter = _segmenter(shared.value, N_BEST)
        return pd.Series([None if ids is None else segmenter.decode(ids) for ids in column], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, model: bytes, n_best: int = N_BEST) -> DataFrame:
    """(doc_id, n_ids, ids, restored, segmentations) for every row of ``docs``: the ids that
    the library gives its text, whether they decode to the text again, and the ``n_best``
    best segmentations with their scores, best first. Null and empty texts have no ids
    and one empty segmentation."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        segmenter = _segmenter(shared.value, n_best)
        for batch in chain.from_iterable(_slices(b) for b in batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = segmenter.known(texts)
            own = [segmenter.library_ids(r) for r in rows]
            found = [segmenter.joined(r, k) for r, k in zip(rows, segmenter.chunks)]
            every = list(chain.from_iterable(found))
            segmentations = pa.StructArray.from_arrays(
                [_lists([ids for _, ids in every]), pa.array([score for score, _ in every], pa.float64())], ["ids", "score"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, own), pa.int64()), _lists(own),
                pa.array([segmenter.decode(i.tolist()) == t for i, t in zip(own, texts)], pa.bool_()),
                pa.ListArray.from_arrays(_offsets(found), segmentations),
            ], names=["doc_id", "n_ids", "ids", "restored", "segmentations"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, n_ids long, ids array<int>, restored boolean, "
                "segmentations array<struct<ids: array<int>, score: double>>")


def _offsets(parts: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of arrays of ids."""
    ids = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(_offsets(parts), pa.array(ids.astype(np.int32)))


def _slices(batch: pa.RecordBatch):
    return (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE))


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """The best segmentations of every document."""
    return encode_documents(corpus_table(spark, root, "documents"), read_model())
