"""A linear-chain conditional random field in numpy, for short sequences of words.

Words are seen through their shape only (which kinds of characters follow each
other, and how many), through a few cue words, and through their neighbours'
shapes.  Training maximises the likelihood of a small labelled table; decoding
is Viterbi over a batch of sequences at once.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

FEATURES = 1 << 12
PER_WORD = 7
CUES = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "phone", "tel", "call", "mail", "version", "ip", "card")

_RUNS = ((re.compile(r"[A-Z]+"), "A"), (re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[0-9]+"), "0"))
_EDGES = ".,;:!?\"'()[]{}<>"


@lru_cache(maxsize=100_000)
def shape(word: str) -> tuple[str, str, str]:
    """The order of character runs, the same with digit counts, and the cue word in it, if any, with a mark that announces a value."""
    core = word.strip(_EDGES)
    coarse = core
    for run, mark in _RUNS:
        coarse = run.sub(mark, coarse)
    coarse = re.sub(r"[Aa0]{4,}", "*", coarse)
    fine = re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", core) if len(core) < 40 else "long"
    fine = re.sub(r"[^\W\d_]+", "a", fine)
    cue = next((c for c in re.split(r"[^a-z_]+", word.lower()) if c in CUES), "")
    if cue and word[-1] in ":=":
        cue += ":"
    return coarse[:20], fine[:40], cue


def features(words: list[str]) -> np.ndarray:
    """Hashed features of each word in its sequence, ``PER_WORD`` a word."""
    shapes = [("^", "^", "^"), *map(shape, words), ("$", "$", "$")]
    found = np.zeros((len(words), PER_WORD), np.int64)
    for i, word in enumerate(words):
        (before, _, cue_before), (coarse, fine, cue), (after, _, _) = shapes[i : i + 3]
        cue_earlier = shapes[i - 1][2] if i else "^"
        named = (
            f"c{coarse}", f"f{fine}", f"q{cue}{coarse}", f"p{cue_before}{coarse}",
            f"r{cue_earlier}{before}{coarse}", f"b{before}|{coarse}|{after}", f"n{min(len(word) // 4, 10)}{coarse}",
        )
        found[i] = [zlib.crc32(n.encode()) % FEATURES for n in named]
    return found


def padded(sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Features ``[sequence, word, feature]`` and the sequences' lengths; feature ``FEATURES`` pads."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    found = np.full((len(sequences), int(lengths.max(initial=0)), PER_WORD), FEATURES)
    for i, words in enumerate(sequences):
        found[i, : len(words)] = features(words)
    return found, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of word features and of label changes, for ``labels``; the first label means nothing found."""

    labels: list[str]
    emit: np.ndarray
    step: np.ndarray

    def decode(self, sequences: list[list[str]]) -> list[list[str]]:
        """The likeliest labels of each sequence."""
        result: list[list[str]] = [[] for _ in sequences]
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        for start in range(0, len(order), 4096):
            chosen = [i for i in order[start : start + 4096] if sequences[i]]
            if not chosen:
                continue
            found, lengths = padded([sequences[i] for i in chosen])
            scores = self.emit[found].sum(2)
            best, back = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.step
                live = (t < lengths)[:, None]
                back.append(np.where(live, ways.argmax(1), np.arange(len(self.labels))))
                best = np.where(live, ways.max(1) + scores[:, t], best)
            now = best.argmax(1)
            path = [now]
            for choice in reversed(back):
                now = choice[np.arange(len(now)), now]
                path.append(now)
            path = np.array(path[::-1]).T
            for i, own, length in zip(chosen, path, lengths):
                result[i] = [self.labels[k] for k in own[:length]]
        return result


def fit(sequences: list[list[str]], tags: list[list[str]], rounds: int = 120, rate: float = 0.5, decay: float = 1e-3) -> Tagger:
    """A tagger that maximises the likelihood of ``tags``; the label of most words comes first."""
    names, counts = np.unique([t for own in tags for t in own], return_counts=True)
    labels = [str(n) for n in names[np.argsort(-counts, kind="stable")]]
    size = len(labels)
    found, lengths = padded(sequences)
    rows, width, _ = found.shape
    live = np.arange(width) < lengths[:, None]
    truth = np.zeros((rows, width), np.int64)
    for i, own in enumerate(tags):
        truth[i, : len(own)] = [labels.index(t) for t in own]
    seen = np.eye(size)[truth] * live[:, :, None]
    steps = np.einsum("ntk,ntl->kl", seen[:, :-1], seen[:, 1:])
    emit, step = np.zeros((FEATURES + 1, size)), np.zeros((size, size))
    emit_sum, step_sum = np.full_like(emit, 1e-6), np.full_like(step, 1e-6)
    for _ in range(rounds):
        scores = emit[found].sum(2)
        forward, backward = [scores[:, 0]], [np.zeros((rows, size))]
        for t in range(1, width):
            now = _log_sum(forward[-1][:, :, None] + step, 1) + scores[:, t]
            forward.append(np.where(live[:, t, None], now, forward[-1]))
        for t in range(width - 1, 0, -1):
            now = _log_sum((backward[0] + scores[:, t])[:, None, :] + step, 2)
            backward.insert(0, np.where(live[:, t, None], now, backward[0]))
        total = _log_sum(forward[-1], 1)
        expected = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None]) * live[:, :, None]
        moves = np.zeros_like(step)
        for t in range(1, width):
            joint = forward[t - 1][:, :, None] + step + (scores[:, t] + backward[t])[:, None, :] - total[:, None, None]
            moves += np.exp(joint[live[:, t]]).sum(0)
        pull = np.zeros_like(emit)
        np.add.at(pull, found.reshape(-1, PER_WORD), (seen - expected).reshape(-1, 1, size))
        pull[FEATURES] = 0
        for weights, gradient, past in ((emit, pull - decay * emit, emit_sum), (step, steps - moves - decay * step, step_sum)):
            past += gradient**2
            weights += rate * gradient / np.sqrt(past)
    return Tagger(labels, emit, step)
