"""SentencePiece encoding and decoding with merge-type (BPE) models.

The encoding of a text is the one sequence of pieces in which every two
neighbours stay as they are when their joined text is merged anew. Pieces are
therefore tried longest first from left to right (Aho-Corasick gives all
pieces at every position); a neighbour that would merge differently is
replaced by a shorter piece, and positions from which no choice leads on are
marked in a bit field and never tried again. Merging touches only two pieces
at a time, so a text costs time in proportion to its length.

Token ids are kept as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import arrow

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN = " ⁇ "  # what an unknown id decodes to

# Encoded stretches and checked neighbours a worker remembers.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class _Memo(dict):
    """Results of ``compute`` by argument, emptied when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


class PieceModel:
    """A merge-type model with byte fallback, read from its serialized form."""

    def __init__(self, serialized: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        probe = "  Aéﬁ  Ａ"
        if library.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
            raise ValueError("only models that leave the text as it is and prefix a space are supported")
        self.begin, self.end, self.unknown = library.bos_id(), library.eos_id(), library.unk_id()
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.surface: list[bytes] = []
        self.controls: set[int] = set()
        for i in range(len(library)):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i):
                self.surface.append(b"")
                self.controls.add(i)
            elif library.is_unknown(i):
                self.surface.append(UNKNOWN.encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                if not library.is_unused(i):
                    self.ids[piece] = i
                    self.score[piece] = library.get_score(i)
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.byte_ids = set(self.bytes.values())
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        # The longest shorter piece that each piece begins with.
        self.shorter = {
            p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[:1]) for p in self.ids
        }
        # Where no piece has a space after another character, or a line feed,
        # each word with the spaces before it is encoded apart from the rest.
        joined = [p for p in self.ids if len(p) > 1]
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in joined)
        self.split = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else "(?s:.+)").findall
        self.packed = _Memo(self._pack)
        self.stretch = _Memo(self._encode_stretch)
        self.merges = _Memo(self._merges)
        self.stable = _Memo(self._stay_apart)

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Merging ``piece`` from its characters on, best-scored neighbours first.

        Before each merge: its score, and the last and first part so far.
        Empty if the parts don't end up as the piece.
        """
        parts, score, steps = list(piece), self.score.get, []
        while len(parts) > 1:
            scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return []
            steps.append((best, parts[-1], parts[0]))
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (-np.inf, piece, piece)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined text anew gives the same two pieces.

        Both sides merge on their own, whichever has the better score next,
        unless a merge across the border is better than either.
        """
        left, right = (self.merges[piece] for piece in pair)
        if not left or not right:
            return False
        i = j = 0
        while True:
            (next_left, edge, _), (next_right, _, other) = left[i], right[j]
            across = self.score.get(edge + other)
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left >= next_right:
                if next_left == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def search(self, text: str) -> list[str]:
        """The pieces of ``text``, found by backtracking."""
        # Matches come by their last character, so the longest one at a start is kept.
        longest = {last - size + 1: size for last, size in self.finder.iter(text)}
        stable, merges, shorter = self.stable, self.merges, self.shorter
        failed = bytearray(len(text) // 8 + 1)
        path: list[str] = []
        at, before = 0, ""
        piece = text[: longest.get(0, 1)]
        while at < len(text):
            to = at + len(piece)
            if (stable[before, piece] if before else merges[piece]) and not failed[to >> 3] >> (to & 7) & 1:
                path.append(piece)
                at, before = to, piece
                piece = text[at : at + longest.get(at, 1)]
                continue
            while len(piece) == 1:  # nothing shorter: give up this position and the piece before it
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= len(piece)
                before = path[-1] if path else ""
            piece = shorter[piece]
        return path

    def _encode_stretch(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.search(text)))

    def _pack(self, piece: str) -> bytes:
        ids = [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text`` between the begin and end ids."""
        body = (SPACE + text).replace(" ", SPACE) if text else ""
        ends = [np.array([i], "<u4").tobytes() for i in (self.begin, self.end)]
        return b"".join([ends[0], *map(self.stretch.__getitem__, self.split(body)), ends[1]])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        visible = next((i for i in ids if self.surface[i]), None)
        if self.controls.isdisjoint(ids[1:-1]):
            joined = b"".join(map(self.surface.__getitem__, ids))
            try:
                text = joined.decode()
            except UnicodeDecodeError:
                text = _each_byte_replaced(joined)
        else:  # bytes on both sides of a control id form no character together
            cuts = [-1, *(n for n, i in enumerate(ids) if i in self.controls), len(ids)]
            runs = (ids[a + 1 : b] for a, b in zip(cuts, cuts[1:]))
            text = "".join(_each_byte_replaced(b"".join(map(self.surface.__getitem__, run))) for run in runs)
        if visible is not None and visible not in self.byte_ids and visible != self.unknown:
            text = text.removeprefix(" ")
        return text


def _each_byte_replaced(data: bytes) -> str:
    out = []
    while data:
        try:
            out.append(data.decode())
            break
        except UnicodeDecodeError as error:
            out.append(data[: error.start].decode() + "�")
            data = data[error.start + 1 :]
    return "".join(out)


@functools.lru_cache(maxsize=1)
def load(serialized: bytes) -> PieceModel:
    """The model of a worker, which all its tasks share."""
    return PieceModel(serialized)


def read_model(path: str) -> bytes:
    """The serialized model at ``path``, which tasks receive with their code."""
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    """Path of the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``: each row's whole text as packed token ids.

    One row comes out per row, repeated rows included. A null or empty text
    has only the begin and end ids. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in arrow.pieces(batches):
            ids = [pieces.encode(t) for t in arrow.strings(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])

    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows of ``encoded`` with the decoded text of ``ids`` in column ``text``.

    Null ids decode to an empty text. A column already named ``text`` is
    replaced.
    """
    rows = encoded.drop(text)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, `{text}` string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in arrow.pieces(batches):
            texts = [pieces.decode(x or b"") for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return rows.mapInArrow(run, schema)
