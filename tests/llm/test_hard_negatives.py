"""Hard negatives against a plain version that scores every pair."""

import numpy as np

from linkpulse.llm import hard_negatives


def mined(rows, anchors, limits):
    """{(anchor, positive, rank, negative, positive score, negative score)} for (id, vector, label) rows with distinct ids."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows]))
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][: limits.positives]:
            near = [i for i in order if labels[i] != labels[a] and limits.least * score[p] <= 100 * score[i] <= limits.most * score[p]]
            out |= {(ids[a], ids[p], r, ids[n], score[p], score[n]) for r, n in enumerate(near[: limits.negatives], 1)}
    return out


def test_clustered_and_scattered_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = 3 * rng.standard_normal((6, 12))
    vectors = np.concatenate([rng.standard_normal((200, 12)), centres[rng.integers(0, 6, 300)] + 0.2 * rng.standard_normal((300, 12))])
    vectors[50:90] = vectors[50]  # equal vectors, in several labels
    vectors[100] = 0
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(rng.permutation(500), vectors, rng.integers(0, 4, 500))]
    nan, inf = float("nan"), float("inf")
    # Made up: rows that take no part, a repeated row, a vector of another size, an only member of its label.
    odd = [(600, None, 1), (605, [nan] * 12, 1), (610, [inf] * 12, 1), (615, [None] * 12, 1), (620, [1.0] * 12, None), (None, [1.0] * 12, 1), rows[0], (625, [1.0, 2.0], 1)]
    alone = (630, [1.0] * 12, 9)
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, alone, *odd]], "vec_id bigint, embedding array<double>, label int, block string")
    for limits in (hard_negatives.Limits(), hard_negatives.Limits(2, 1, 80, 100)):
        found = hard_negatives.mine_hard_negatives(frame, frame.where("vec_id % 5 = 0"), limits=limits).collect()
        expected = mined([*rows, alone], range(0, 700, 5), limits)
        assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_windows_are_skipped_without_loss():
    import pandas as pd

    rng = np.random.default_rng(4)
    centres = 500 * rng.standard_normal((8, 16))
    x = np.floor(centres[rng.integers(0, 8, 2000)] + 20 * rng.standard_normal((2000, 16)))
    norm = np.sqrt((x * x).sum(axis=1))
    angles = np.arccos(np.clip(x @ (centres / np.sqrt((centres**2).sum(axis=1))[:, None]).T / norm[:, None], -1, 1))
    windows = hard_negatives.Windows(pd.DataFrame({"v": list(x), "norm": norm, "angles": list(angles)}))
    low, high = windows.bounds(norm[:50], angles[:50])
    scores = x[:50] @ x.T
    for i, members in enumerate(windows.members):
        assert (scores[:, members] >= low[:, [i]]).all() and (scores[:, members] <= high[:, [i]]).all()
    assert (high < 0.5 * norm[:50, None] ** 2).mean() > 0.5  # most windows can't hold a score near that of the anchor's own cluster


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
