"""Near copies among the texts of one task, by the sketches of the similarity join."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from iophase.llm.jaccard_join import parity_sketch, set_id, similar, sketch_keys
from iophase.llm.tokens import chunks, shingle_sets


def telling_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys that two or more sets have, and whose they are, sorted by key.

    Every set leaves out those it can spare, the most crowded first.
    """
    found = [sketch_keys(s, percent) for s in sets]
    keys = np.concatenate([k for k, _ in found])
    spare = np.concatenate([s for _, s in found])
    owner = np.repeat(np.arange(len(sets)), [len(k) for k, _ in found])
    _, which, crowds = np.unique(keys, return_inverse=True, return_counts=True)
    crowd = crowds[which]
    keys, spare, owner, crowd = (x[crowd > 1] for x in (keys, spare, owner, crowd))
    order = np.lexsort((keys, -crowd, spare, owner))
    keys, spare, owner = keys[order], spare[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(spare) != 0)
    first = np.flatnonzero(new)
    place = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    keys, owner = keys[place >= spare // 2], owner[place >= spare // 2]
    order = np.lexsort((owner, keys))
    return keys[order], owner[order]


def near_clusters(texts: Iterable[bytes], words: int = 5, percent: int = 80) -> list[int | None]:
    """A cluster number for each text, the same for texts linked by their similarity.

    Links are those of ``similar_groups``. Texts without words have no cluster. Holds the
    shingles of all texts, so it is meant for the rows of one bounded group.
    """
    names: dict[int, int] = {}
    sets: list[np.ndarray] = []
    nodes: list[int | None] = []
    for run in chunks(texts):
        for shingles in shingle_sets(run, words):
            if not len(shingles):
                nodes.append(None)
                continue
            node = names.setdefault(set_id(shingles), len(sets))
            if node == len(sets):
                sets.append(shingles)
            nodes.append(node)
    if not sets:
        return nodes
    keys, owner = telling_keys(sets, percent)
    starts, ends = np.searchsorted(keys, keys), np.arange(len(keys))
    mine = np.argsort(owner, kind="stable")
    at = np.searchsorted(owner[mine], np.arange(len(sets) + 1))
    size = np.array([len(s) for s in sets])
    bits = np.array([parity_sketch(s) for s in sets])
    cluster = np.arange(len(sets))
    for a in np.unique(owner).tolist():
        # Those before ``a`` in the runs of equal keys: each pair is met once.
        runs = [owner[starts[k]: ends[k]] for k in mine[at[a]: at[a + 1]]]
        others = np.unique(np.concatenate(runs))
        others = others[cluster[others] != cluster[a]]
        apart = np.bitwise_count((bits[others] ^ bits[a]).view(np.uint64)).sum(axis=1)
        others = others[apart.astype(np.int64) * (100 + percent)
                        <= (size[others] + size[a]) * (100 - percent)]
        while len(others):
            b, others = int(others[0]), others[1:]
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if similar(common, size[a], size[b], percent):
                cluster[cluster == cluster[b]] = cluster[a]
                others = others[cluster[others] != cluster[a]]
    return [None if node is None else int(cluster[node]) for node in nodes]
