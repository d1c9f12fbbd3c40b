"""SentencePiece encoding and decoding over a lattice of known pieces.

All spans of a word that the vocabulary knows are the edges of its lattice.  Encoding
starts from single characters and joins, again and again, the two neighbours whose
joint span is the best edge, as a byte-pair model demands.  Distinct words are worked
out many at a time, and a task remembers the latest.  A word longer than ``LONG_WORD``
characters is cut where no edge crosses, which changes no id, and joined with a heap.
Characters outside the vocabulary become their UTF-8 bytes.

Decoding gives the text back exactly.  NULL and empty texts have no pieces.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import map_values
from panelcast.llm.words import mix, powers

LONG_WORD = 64

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_WORD_START = re.compile(f"(?<!{_SPACE}){_SPACE}")
# Characters of a text whose words a task lists at a time.
_PART = 1 << 20
# Words a task remembers, and words it works out together.
_REMEMBERED = 1 << 17
_TOGETHER = 1 << 14
# Characters of a long word that are searched for a cut at a time.
_WINDOW = 1 << 16
_NO_PIECE = -1
_SLOT_BITS = 20


def _span_hashes(text: str):
    """A function that hashes spans of ``text`` given as arrays of starts and ends."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    up, down = powers(len(code) + 1)
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(mix(code + np.uint64(1)) * up[:-1], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * down[start])


@dataclass(frozen=True)
class PieceTable:
    """The vocabulary: pieces by id, and the ids of joinable pieces by hash, best score first."""

    pieces: list[str]
    first_byte: int
    hashes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    longest: int
    slots: np.ndarray
    fullest: int

    @classmethod
    def load(cls, model: str) -> PieceTable:
        reader = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [reader.id_to_piece(k) for k in range(reader.get_piece_size())]
        plain = [k for k in range(len(pieces)) if not (
            reader.is_byte(k) or reader.is_control(k) or reader.is_unknown(k) or reader.is_unused(k))]
        ends = np.cumsum([len(pieces[k]) for k in plain])
        starts = ends - [len(pieces[k]) for k in plain]
        hashes = _span_hashes("".join(pieces[k] for k in plain))(starts, ends)
        score = np.array([reader.get_score(k) for k in plain])
        rank = np.unique(-score, return_inverse=True)[1]
        by = np.argsort(hashes)
        hashes = hashes[by]
        # The leading bits of a hash tell where in the table to start looking.
        size = np.bincount((hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), minlength=1 << _SLOT_BITS)
        return cls(pieces, reader.piece_to_id("<0x00>"), hashes, np.array(plain)[by], rank[by],
                   max(len(pieces[k]) for k in plain), (np.cumsum(size) - size).astype(np.int32), int(size.max()))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in this table, or -1."""
        last = len(self.hashes) - 1
        at = np.minimum(self.slots[hashes >> np.uint64(64 - _SLOT_BITS)], last)
        for _ in range(self.fullest - 1):
            at = np.minimum(at + (self.hashes[at] < hashes), last)
        return np.where(self.hashes[at] == hashes, at, _NO_PIECE)

    def _edges(self, text: str) -> np.ndarray:
        """Rank of the piece that begins at each place, by length; -1 where there is none."""
        span, n = _span_hashes(text), len(text)
        edges = np.full((self.longest + 1, n), _NO_PIECE, np.int32)
        for length in range(2, min(self.longest, n) + 1):
            start = np.arange(n - length + 1)
            found = self.find(span(start, start + length))
            edges[length, start] = np.where(found >= 0, self.ranks[found], _NO_PIECE)
        return edges

    def _parts(self, word: str) -> Iterator[tuple[str, np.ndarray]]:
        """A long word, cut where no edge crosses, and the edges of each part."""
        begin, size = 0, _WINDOW
        while begin < len(word):
            text = word[begin : begin + size]
            edges, end = self._edges(text), len(text)
            if begin + end < len(word):
                crossed = np.zeros(end + 1, np.int32)
                for length in range(2, self.longest + 1):
                    start = np.flatnonzero(edges[length] >= 0)
                    crossed[start + 1] += 1
                    crossed[start + length] -= 1
                # Edges that begin near the end may reach beyond the window.
                free = np.flatnonzero(np.cumsum(crossed)[1 : max(end - self.longest, 0) + 1] == 0)
                if len(free) == 0:
                    size *= 2
                    continue
                end = int(free[-1]) + 1
            yield text[:end], edges[:, :end]
            begin, size = begin + end, _WINDOW

    def _encode_long(self, word: str) -> bytes:
        """Piece ids of a long word."""
        ids = []
        for text, edges in self._parts(word):
            n = len(text)
            # End of the symbol that begins at each place, and start of the one that ends there.
            ends, starts = list(range(1, n + 1)), list(range(-1, n))
            first = np.flatnonzero(edges[2] >= 0)
            heap = list(zip(edges[2, first].tolist(), first.tolist(), (first + 1).tolist(), (first + 2).tolist(), strict=True))
            heapq.heapify(heap)
            while heap:
                _, start, middle, end = heapq.heappop(heap)
                if ends[start] != middle or ends[middle] != end:
                    continue
                ends[start], ends[middle], starts[end] = end, _NO_PIECE, start
                for a, b, c in ((starts[start], start, end), (start, end, ends[end] if end < n else n + self.longest)):
                    if a >= 0 and c <= n and c - a <= self.longest and edges[c - a, a] >= 0:
                        heapq.heappush(heap, (int(edges[c - a, a]), a, b, c))
            start = np.flatnonzero(np.array(ends) != _NO_PIECE)
            ids.append(self._ids(text, start, np.append(start[1:], n))[0])
        return np.concatenate(ids).tobytes()

    def _ids(self, text: str, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of spans, bytes for those outside the vocabulary, and how many each span has."""
        found = self.find(_span_hashes(text)(start, end))
        ids, n = np.where(found >= 0, self.ids[found], _NO_PIECE), np.ones(len(start), np.int64)
        if (ids < 0).any():
            unknown = np.flatnonzero(ids < 0)
            raw = [text[a:z].encode() for a, z in zip(start[unknown].tolist(), end[unknown].tolist(), strict=True)]
            n[unknown] = [len(r) for r in raw]
            ids = np.repeat(ids, n)
            ids[ids < 0] = self.first_byte + np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
        return ids.astype(np.int32), n

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word, as 32-bit numbers."""
        text = "".join(words)
        span = _span_hashes(text)
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(text))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        end = start + 1
        while len(start):
            edge = np.full(len(start), _NO_PIECE)
            together = np.flatnonzero(word[1:] == word[:-1])
            edge[together] = self.find(span(start[together], end[together + 1]))
            # The best edge of each word, the leftmost of equal ones; the last symbol has none.
            worst = np.iinfo(np.int64).max
            place = np.where(edge >= 0, self.ranks[edge] * (len(text) + 1) + start, worst)
            begin = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.minimum.reduceat(place, begin), np.diff(np.append(begin, len(word))))
            joined = np.flatnonzero((place == best) & (best < worst))
            finished = best == worst
            done.append((word[finished], start[finished], end[finished]))
            end[joined] = end[joined + 1]
            left = ~finished
            left[joined + 1] = False
            word, start, end = word[left], start[left], end[left]
        word, start, end = (np.concatenate([d[k] for d in done]) for k in range(3))
        order = np.argsort(start)
        word, start, end = word[order], start[order], end[order]
        ids, n = self._ids(text, start, end)
        ends = 4 * np.searchsorted(np.repeat(word, n), np.arange(len(words) + 1))
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode_texts(self, texts: pa.Array, known: dict[str, bytes]) -> pa.Array:
        """Piece ids of each text; ``known`` remembers words from one call to the next."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def settle() -> None:
            for (row, _), ids in zip(waiting, self._look_up([words for _, words in waiting], known), strict=True):
                found[row].append(ids)
            waiting.clear()

        n = 0
        for row, value in enumerate(texts):
            own = (value.as_py() or "").replace(" ", _SPACE)
            own, start = _SPACE + own if own else own, 0
            while start < len(own):
                cut = _WORD_START.search(own, start + _PART)
                end = cut.start() if cut else len(own)
                waiting.append((row, _WORD.findall(own, start, end)))
                n, start = n + end - start, end
                if n >= _PART:
                    settle()
                    n = 0
        settle()
        rows = [b"".join(parts) for parts in found]
        offsets = np.cumsum([0, *[len(r) // 4 for r in rows]], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def _look_up(self, lists: list[list[str]], known: dict[str, bytes]) -> list[bytes]:
        """Piece ids of each list of words."""
        wanted = set().union(*lists)
        new = wanted.difference(known)
        if len(known) + len(new) > _REMEMBERED:
            # Words that come again and again stay.
            kept = {w: known[w] for w in wanted.intersection(known)}
            known.clear()
            known.update(kept)
        long = [w for w in new if len(w) > LONG_WORD]
        for some in batched(new.difference(long), _TOGETHER):
            known.update(zip(some, self.encode_words(list(some)), strict=True))
        known.update((w, self._encode_long(w)) for w in long)
        found = [b"".join(map(known.__getitem__, words)) for words in lists]
        for w in long:
            del known[w]
        return found

    def encoded(self, df: DataFrame, text: str = "text") -> DataFrame:
        """``ids`` of every text, with the other columns of ``df`` in ``row``."""
        table, known = self, {}
        return map_values(df, text, "ids array<int>", lambda texts: [table.encode_texts(texts, known)])

    def decoded(self, df: DataFrame, ids: str = "ids") -> DataFrame:
        """``text`` that the ids stand for, with the other columns of ``df`` in ``row``."""
        table = [p.replace(_SPACE, " ").encode() for p in self.pieces]
        for k in range(256):
            table[self.first_byte + k] = bytes([k])
        pieces = pa.array(table, pa.binary())

        def texts(rows: pa.Array) -> list[pa.Array]:
            found = pieces.take(rows.flatten())
            _, offsets, data = found.buffers()
            n = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
            ends = np.frombuffer(offsets, np.int32)[np.concatenate(([0], np.cumsum(n)))].tolist() if len(found) else [0] * (len(n) + 1)
            raw = data.to_pybytes() if len(found) else b""
            # A text begins with the space that encoding put there.
            return [pa.array([raw[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())]

        return map_values(df, ids, "text string", texts)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text.

    ``model`` is by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    table = PieceTable.load(model)
    # A checksum tells whether the text came back, so only one copy of it goes through the tasks.
    encoded = table.encoded(docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)))
    decoded = table.decoded(encoded.select("row.*", "ids", F.col("ids").alias("to_decode")), "to_decode")
    return decoded.select("row.doc_id", "row.ids", (F.sha2("text", 256) == F.col("row.text_sha256")).alias("round_trip"))
