"""A robust-pruned neighbour graph over one shard of vectors, searched greedily within a range.

Vectors are unit rows of a matrix.  Every node keeps a few close neighbours that
lie in different directions, and some far ones that lead across the shard.  A
search starts at the medoid, follows the neighbours closest to its query, and
once it meets vectors within the range expands from all of them until no new
one appears.  All queries of a shard advance together in numpy.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
# A neighbour is pruned when a kept one is closer to it than the node by this factor.
SLACK = 1.2
CANDIDATES = 48
FAR_CANDIDATES = 16
BEAM = 16
# Pairs whose neighbours are looked at together: bounds the memory of an expansion.
PAIRS_AT_ONCE = 1 << 14
# Brute-force queries that check each shard's search: it has to find all of their links.
AUDIT_QUERIES = 64
# Cosines so close to the least one may fall on either side of it, by the order of their sums.
ROUNDING = 1e-9


def robust_pruned(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each node's neighbours, at most ``DEGREE``, padded with -1."""
    size = len(vectors)
    if size < 2:
        return np.full((size, DEGREE), -1)
    single = vectors.astype(np.float32)
    apart = np.maximum(0, 1 - single @ single.T)
    np.fill_diagonal(apart, np.inf)
    near = min(CANDIDATES, size - 1)
    close = np.argpartition(apart, near - 1, axis=1)[:, :near]
    far = np.random.default_rng(seed).integers(0, size, (size, FAR_CANDIDATES))
    candidates = np.concatenate([close, far], axis=1)
    rows = np.arange(size)[:, None]
    order = np.argsort(apart[rows, candidates], axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    own = apart[rows, candidates]
    alive = np.isfinite(own)
    kept = np.zeros_like(alive)
    for j in range(candidates.shape[1]):
        chosen = alive[:, j] & (kept.sum(1) < DEGREE)
        kept[:, j] = chosen
        between = apart[candidates[:, j, None], candidates]
        between[candidates == candidates[:, j, None]] = 0
        alive &= ~(chosen[:, None] & (SLACK * between <= own))
    rank = np.where(kept, np.cumsum(kept, 1) - 1, DEGREE)
    neighbours = np.full((size, DEGREE + 1), -1)
    np.put_along_axis(neighbours, rank, np.where(kept, candidates, -1), 1)
    return neighbours[:, :DEGREE]


def greedy(vectors: np.ndarray, neighbours: np.ndarray, beam: int) -> np.ndarray:
    """For every vector as a query, the ``beam`` closest nodes that a search from the medoid meets."""
    size = len(vectors)
    queries = np.arange(size)
    seen = np.zeros((size, size), bool)
    medoid = int((vectors @ vectors.mean(0)).argmax())
    found = np.full((size, beam), -1)
    found[:, 0], seen[:, medoid] = medoid, True
    likeness = np.full((size, beam), -np.inf)
    likeness[:, 0] = vectors @ vectors[medoid]
    done = np.zeros((size, beam), bool)
    while len(queries):
        waiting = np.where(done[queries] | (found[queries] < 0), -np.inf, likeness[queries])
        best = waiting.argmax(1)
        live = np.isfinite(waiting[np.arange(len(queries)), best])
        queries, best = queries[live], best[live]
        if not len(queries):
            break
        done[queries, best] = True
        near = neighbours[found[queries, best]]
        fresh = (near >= 0) & ~seen[queries[:, None], near]
        seen[np.broadcast_to(queries[:, None], near.shape)[fresh], near[fresh]] = True
        alike = np.where(fresh, np.einsum("qd,qnd->qn", vectors[queries], vectors[near]), -np.inf)
        merged = np.concatenate([likeness[queries], alike], 1)
        top = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        likeness[queries] = np.take_along_axis(merged, top, 1)
        found[queries] = np.take_along_axis(np.concatenate([found[queries], near], 1), top, 1)
        flags = np.concatenate([done[queries], np.zeros_like(fresh)], 1)
        done[queries] = np.take_along_axis(flags, top, 1)
    return np.where(np.isfinite(likeness), found, -1)


def within_range(vectors: np.ndarray, neighbours: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Pairs ``(query, node)`` with a cosine of at least ``least``, by greedy search and range expansion."""
    size = len(vectors)
    found = greedy(vectors, neighbours, beam)
    query, slot = np.nonzero(found >= 0)
    # A search that ended elsewhere is resumed from its query's own node, whose place is known.
    waiting = [np.concatenate([query * size + found[query, slot], np.arange(size) * (size + 1)])]
    met = np.zeros(size * size, bool)
    result = [np.zeros((0, 2), np.int64)]
    while waiting:
        pairs = waiting.pop()
        pairs = np.unique(pairs[~met[pairs]])
        met[pairs] = True
        query, node = np.divmod(pairs, size)
        inside = np.einsum("nd,nd->n", vectors[query], vectors[node]) >= least
        query, node = query[inside], node[inside]
        result.append(np.stack([query, node], 1)[query < node])
        for start in range(0, len(query), PAIRS_AT_ONCE):
            after = neighbours[node[start : start + PAIRS_AT_ONCE]]
            onward = query[start : start + PAIRS_AT_ONCE, None] * size + after
            onward = onward[after >= 0]
            onward = onward[~met[onward]]
            if len(onward):
                waiting.append(onward)
    return np.concatenate(result)


def with_reverse(neighbours: np.ndarray) -> np.ndarray:
    """The lists with every edge also in the other direction."""
    size, degree = neighbours.shape
    source, target = np.repeat(np.arange(size), degree), neighbours.ravel()
    source, target = source[target >= 0], target[target >= 0]
    return padded(size, np.concatenate([source, target]), np.concatenate([target, source]))


def padded(size: int, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Neighbour lists of ``size`` nodes from edges, padded with -1."""
    edges = np.unique(source.astype(np.int64) * size + target)
    source, target = np.divmod(edges, size)
    counts = np.bincount(source, minlength=size)
    lists = np.full((size, max(int(counts.max(initial=0)), 1)), -1)
    lists[source, np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)] = target
    return lists


def audited_links(vectors: np.ndarray, neighbours: np.ndarray, least: float) -> np.ndarray:
    """``within_range``, with a wider beam until an audit by brute force misses no link.

    Where even the widest beam misses some, every pair is compared.
    """
    size = len(vectors)
    chosen = np.unique(np.linspace(0, size - 1, min(AUDIT_QUERIES, size)).astype(int))
    truth = vectors[chosen] @ vectors.T >= least + ROUNDING
    truth[np.arange(len(chosen)), chosen] = False
    beam = min(BEAM, size)
    while True:
        links = within_range(vectors, neighbours, least, beam)
        got = np.isin(links, chosen).sum()
        if got >= truth.sum():
            return links
        if beam >= size:
            return np.argwhere(np.triu(vectors @ vectors.T >= least, 1))
        beam = min(2 * beam, size)
