"""Token ids of whole texts, by a public tokenizer file.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its white-space separated words in order.  Corpora
repeat their words: each worker encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ingot.llm.batches import filled, ragged_take, slices

WORD_TOKENIZER = "word_bpe_49k.json"
# A worker forgets its words when it holds more than this many; ids do not depend on it.
CACHED_WORDS = 500_000
# Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 8 << 20
CLOSING_MARKS = ".,;:!?#$%&*"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordEncoder:
    """Encodes batches of texts word by word, remembering the ids of words it has seen.

    The tokenizer splits a word where letters or digits meet other marks, so a
    word's closing marks are encoded apart: "end", "end." and "end!!" share an entry.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        # Normalising and splitting leave a lower-case word of letters as it is.
        plain = json.loads(self.whole.to_str())
        plain["normalizer"] = None
        plain["pre_tokenizer"] = {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False
        }
        self.letters = Tokenizer.from_str(json.dumps(plain))
        self.known: dict[str, bytes] = {}
        self.closes: dict[str, bool] = {}

    def ends_a_word(self, letter: str) -> bool:
        """Whether marks after ``letter`` are encoded apart: not if normalising leaves it with a mark of its own."""
        if letter not in self.closes:
            self.closes[letter] = letter.isalnum() and self.whole.normalizer.normalize_str(letter)[-1:].isalnum()
        return self.closes[letter]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words`` as 32-bit integers in byte strings."""
        plain = [w for w in words if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        other = set(words).difference(plain)
        for tokenizer, part in ((self.letters, plain), (self.whole, list(other))):
            for start in range(0, len(part), 10_000):
                now = part[start : start + 10_000]
                found = [e.ids for e in tokenizer.encode_batch_fast(now, add_special_tokens=False)]
                self.known.update(zip(now, (struct.pack(f"<{len(ids)}I", *ids) for ids in found)))

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Each word's ids."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known
        found = list(map(known.get, words))
        # Most words are known as they stand; only the others are taken apart.
        cut = []
        for place, ids in enumerate(found):
            if ids is None:
                word = words[place]
                stem = word.rstrip(CLOSING_MARKS)
                cut.append((place, stem, word[len(stem) :]) if stem and self.ends_a_word(stem[-1]) else (place, word, ""))
        new = {part for _, *pair in cut for part in pair if part not in known}
        if new:
            self.learn(list(new))
        for place, stem, marks in cut:
            found[place] = known[stem] + known[marks] if marks else known[stem]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and each text's number of ids."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            # Special tokens keep their case; all else is lower-cased by the tokenizer anyway.
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        if not len(words):
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        ids = self.word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        codes = words.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[codes]
        counts = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.asarray(split.offsets) - split.offsets[0].as_py()
        taken = ragged_take((np.cumsum(sizes) - sizes)[codes], lengths)
        return flat[taken], np.diff(counts[ends])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new counts."""
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1


def token_bytes(text: Column, end_id: int, path: str) -> Column:
    """Each text's ids followed by ``end_id``, as little-endian unsigned 32-bit integers.

    A NULL text has the end id only.  ``numpy.frombuffer(value, "<u4")`` reads
    the column back.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(filled(texts), SLICE_BYTES):
            ids, counts = with_end(*encoder(path).encode(part), end_id)
            offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
            parts.append(
                pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(ids)]
                )
            )
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encode.asNondeterministic()(text)
