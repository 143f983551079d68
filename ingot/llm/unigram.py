"""SentencePiece text by the unigram method: the pieces with the greatest total score.

The model file's pieces are held in a double-array trie.  All positions of a
batch walk the trie together, and a Viterbi pass keeps the best way to each
position.  A character that no piece covers falls back to its UTF-8 bytes.
Blanks are written as the marker that pieces begin with, so decoding restores
every text exactly.

No piece joins a marker to what stands before it, so a text can be cut before
each run of markers; a worker encodes each such stretch once.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.batches import filled, ragged_take, slices
from ingot.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# A worker forgets its stretches when it holds more than this many; ids do not depend on it.
CACHED_STRETCHES = 500_000
# Bytes of new stretches that walk the trie at once.
WALK_BYTES = 1 << 19
# Bytes of text that are split into stretches at once.
TEXT_BYTES = 4 << 20
IN_BYTES = -2
_STRETCH = re.compile(r" *[^ ]+| +")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def double_array(words: list[bytes], values: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie as arrays: child c of node s is ``base[s] + c + 1`` if its ``check`` is s; ``value`` is -1 inside words."""
    tree: dict = {}
    for word, value in zip(words, values):
        node = tree
        for byte in word:
            node = node.setdefault(byte, {})
        node[-1] = value
    # Nodes with one child fill the gaps that the others leave, so no search starts over.
    size = 4 * sum(map(len, words)) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken, gap, end = bytearray(size), 1, 1
    waiting = [(0, tree)]
    for state, node in waiting:
        value[state] = node.get(-1, -1)
        children = sorted(c for c in node if c >= 0)
        if not children:
            continue
        if len(children) == 1:
            while taken[gap] or gap <= children[0]:
                gap += 1
            at = gap - children[0] - 1
        else:
            at = max(end - children[0] - 1, 0)
            while any(taken[at + c + 1] for c in children):
                at += 1
            end = at + children[0] + 1
        base[state] = at
        for c in children:
            taken[at + c + 1], check[at + c + 1] = 1, state
            waiting.append((at + c + 1, node[c]))
    used = max(taken.rfind(1), 0) + 258
    base, check, value = base[:used], check[:used], value[:used]
    return base, check, value


@dataclass
class UnigramModel:
    """A trie of pieces with their scores, and the ids of the byte pieces."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]
    known: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Pieces and scores of a SentencePiece model file with byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in ids]
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        trie = double_array([pieces[i].encode() for i in usual], usual)
        scores = np.array([model.get_score(i) for i in ids], float)
        other = np.ones(len(pieces), bool)
        other[usual] = False
        scores[other] = scores[usual].min() - UNKNOWN_PENALTY
        return cls(pieces, scores, byte_ids, trie)

    def best_pieces(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as 32-bit integers: the way through its pieces with the greatest sum of scores."""
        base, check, value = self.trie
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        starts = np.flatnonzero(text & 0xC0 != 0x80)
        limit = np.repeat(ends, sizes)
        width = np.diff(np.append(starts, len(text)))
        whole = np.zeros(len(starts), bool)
        # Walk the trie from the start of every character; note each piece that ends on the way.
        at, state, origin, depth = starts.copy(), np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
        found = []
        while len(at):
            after = base[state] + text[at] + 1
            live = check[after] == state
            state, origin, at = after[live], origin[live], at[live] + 1
            depth += 1
            piece = value[state]
            ending = piece >= 0
            found.append((origin[ending], at[ending], piece[ending]))
            whole[origin[ending][depth == width[origin[ending]]]] = True
            inside = at < limit[starts[origin]]
            state, origin, at = state[inside], origin[inside], at[inside]
        # A character without a piece of its own may also be spelt in bytes.
        bare = np.flatnonzero(~whole)
        found.append((bare, starts[bare] + width[bare], np.full(len(bare), IN_BYTES)))
        origin, target, piece = (np.concatenate(part) for part in zip(*found))
        begin = starts[origin]
        # Positions of all words advance together: those at distance 0 from their word's start, then 1, and so on.
        distance = begin - (limit[begin] - np.repeat(sizes, sizes)[begin])
        order = np.lexsort((target, distance))
        begin, target, piece, distance = begin[order], target[order], piece[order], distance[order]
        score = np.where(piece >= 0, self.scores[piece], self.scores[self.byte_ids[0]])
        # A word's last position and the next word's first are different places.
        best, came, chosen = np.full(len(text) + 1, -np.inf), np.zeros(len(text) + 1, np.int64), np.full(len(text) + 1, -1)
        first = np.zeros(len(text) + 1, bool)
        first[ends - sizes] = True
        steps = np.searchsorted(distance, np.arange(int(distance.max()) + 2)) if len(distance) else [0]
        for low, high in zip(steps, steps[1:]):
            if low == high:
                continue
            a, b, p = begin[low:high], target[low:high], piece[low:high]
            way = np.where(first[a], 0.0, best[a]) + score[low:high]
            better = way > best[b]
            best[b[better]], came[b[better]], chosen[b[better]] = way[better], a[better], p[better]
        # Characters spelt in bytes take one step back for each byte.
        spelt = np.flatnonzero(chosen == IN_BYTES)
        bytewise = ragged_take(came[spelt] + 1, spelt - came[spelt])
        came[bytewise], chosen[bytewise] = bytewise - 1, self.byte_ids[text[bytewise - 1]]
        # All words are traced back from their ends together.
        word, now, steps = np.arange(len(words)), ends, []
        while len(word):
            steps.append((word, chosen[now]))
            now = came[now]
            inside = now > (ends - sizes)[word]
            word, now = word[inside], now[inside]
        counts = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(words)) if steps else np.zeros(0, int)
        upto = np.cumsum(counts)
        ids = np.zeros(int(counts.sum()), "<u4")
        for back, (own, pieces) in enumerate(steps):
            ids[upto[own] - 1 - back] = pieces
        raw, cuts = ids.tobytes(), [0, *(4 * upto).tolist()]
        return [raw[low:high] for low, high in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        return self.encode_all([text])[0]

    def learn(self, stretches: list[str]) -> None:
        low, size = 0, 0
        marked = [s.replace(" ", MARKER).encode() for s in stretches]
        for i, word in enumerate(marked):
            size += len(word)
            if size >= WALK_BYTES or i + 1 == len(marked):
                self.known.update(zip(stretches[low : i + 1], self.best_pieces(marked[low : i + 1])))
                low, size = i + 1, 0

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > CACHED_STRETCHES:
            self.known = {}
        split = [_STRETCH.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        self.learn(list({s for own in split for s in own}.difference(self.known)))
        return [b"".join([self.known[s] for s in own]) for own in split]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: byte pieces joined to characters, markers to blanks, the first blank dropped."""
        spelt = self.spelling
        text = b"".join([spelt[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    @property
    def spelling(self) -> list[bytes]:
        if not hasattr(self, "_spelling"):
            as_byte = [_BYTE.fullmatch(p) for p in self.pieces]
            self._spelling = [
                bytes([int(m[1], 16)]) if m else p.replace(MARKER, " ").encode() for p, m in zip(self.pieces, as_byte)
            ]
        return self._spelling


_MODELS: dict[str, UnigramModel] = {}


def model(path: str) -> UnigramModel:
    """The process's model of a file."""
    if path not in _MODELS:
        _MODELS[path] = UnigramModel.load(path)
    return _MODELS[path]


def model_path(folder: str | None = None) -> str:
    """The piece model's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _encoded(texts: pa.Array, path: str) -> pa.Array:
    ids = [pa.array(model(path).encode_all(part.to_pylist()), pa.binary()) for part in slices(filled(texts), TEXT_BYTES)]
    return pa.concat_arrays(ids) if ids else pa.array([], pa.binary())


def _decoded(values: pa.Array, path: str) -> pa.Array:
    return pa.array((model(path).decode(v.as_py()) if v.is_valid else None for v in values), pa.string())


def encode_pieces(text: Column, path: str) -> Column:
    """Each text's piece ids as little-endian unsigned 32-bit integers; none for a NULL or empty text."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, path)

    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The texts of piece ids; a marker character in the original comes back as a blank."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return _decoded(values, path)

    return decode.asNondeterministic()(ids)


def encode_and_restore(text: Column, path: str) -> Column:
    """Each text's piece ids as by ``encode_pieces``, and the text that ``decode_pieces`` makes of them.

    One worker does both, so a task holds the model and a batch of texts once.
    """

    @F.arrow_udf("ids binary, text string")
    def restore(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], ["ids", "text"])

    return restore.asNondeterministic()(text)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of pieces, a checksum of their ids, and whether decoding restores the text."""
    coded = encode_and_restore(F.col("text"), model_path()).alias("_coded")
    return read_table(spark, folder, "documents").select("doc_id", "text", coded).select(
        "doc_id",
        (F.length("_coded.ids") / 4).cast("bigint").alias("n_pieces"),
        F.crc32("_coded.ids").alias("ids_crc32"),
        (F.col("_coded.text") == F.coalesce("text", F.lit(""))).alias("restored"),
    )
