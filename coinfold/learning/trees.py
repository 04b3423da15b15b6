"""Squared-loss gradient-boosted regression trees on small in-memory matrices.

This is the in-task kernel of the per-asset model fits: every group handed to
it is one asset's monthly rows (a few dozen rows by about a hundred
features), so exact greedy splits over all sorted values are cheap.  Each
feature is sorted once for all trees, and the trees of all settings grow together.  Spark parallelises across assets, folds and trials; this module never sees more
than one group.

Model layout (JSON-serialisable): ``base`` prediction, ``step`` size, a list
of trees as parallel arrays (feature, threshold, left, right, value; feature
-1 marks a leaf), per-feature medians used to impute missing inputs, and
gain-based feature importances normalised to sum to one.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np


#: Stands for the sum of a split that isn't allowed; real sums are far smaller.
_BARRED = 2**62


@dataclass
class BoostParams:
    n_trees: int = 100
    max_depth: int = 5
    step: float = 0.1
    seed: int = 42
    subsample: float = 1.0
    feature_fraction: float = 1.0
    min_rows: int = 1
    leaves: int = 0
    l1: float = 0.0
    l2: float = 0.0

    def to_dict(self) -> dict:
        return dict(self.__dict__)


@dataclass
class Tree:
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)


@dataclass
class Level:
    """Some nodes of trees that grow together: arrays with one entry for each node."""

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def _shrunk(total: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Sums of residuals moved towards zero by the L1 penalty."""
    return np.sign(total) * np.maximum(np.abs(total) - l1, 0.0) if l1.any() else total


def _squared(total: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Squares of the shrunk sums, in place."""
    if l1.any():
        np.abs(total, out=total)
        total -= l1
        np.maximum(total, 0.0, out=total)
    return np.multiply(total, total, out=total)


def _apart(r: np.ndarray, own: np.ndarray, node: np.ndarray, sure: np.ndarray, sizes: np.ndarray,
           unit: np.ndarray) -> np.ndarray:
    """Rows of the nodes in ``sure`` whose residuals differ enough for every split to be worth it.

    With a feature that has no ties, the best split of k rows gains at least a (4 k)th of the
    square of their range.  The other nodes are struck off ``sure``.
    """
    inside = (node >= 0) & sure[node]
    own, node = own[inside], node[inside]
    order = np.lexsort((r[own], node))
    own, node = own[order], node[order]
    enough = np.sqrt(4e-12 * sizes * np.maximum(1.0, sizes * unit * 2.0**40)) / unit
    close = (np.diff(node) == 0) & (np.diff(r[own]) <= enough[node[1:]])
    sure[node[1:][close]] = False
    return own[sure[node]]


def _grow(rows: np.ndarray, x: np.ndarray, source: np.ndarray, r: np.ndarray, sizes: np.ndarray, settings: list[BoostParams],
          slots: np.ndarray | None, values: np.ndarray, tied: np.ndarray,
          new: np.ndarray | None = None, new_lines: np.ndarray | None = None) -> tuple[Level, np.ndarray]:
    """One tree for each setting, all level by level.

    ``rows`` has the training rows of all trees, tree after tree, sorted by each feature.
    Row ``i`` of tree ``t`` has residual ``r[t, i]`` and number ``t * r.shape[1] + i``, which
    ``source`` leads to its place in ``x``.  Rows are dealt to the children in
    their order, so values are never sorted again, and only nodes that can still be
    parted keep theirs.  ``slots`` names the feature behind each line of ``rows`` by tree, if not
    all may be used.  The lines ``tied`` have equal ``values``, which no split may part.
    ``child`` is the first of a node's two children, which follow each other.  Residuals are
    summed as whole numbers of a small unit, so that a tree doesn't depend on those beside
    it, and splits that part the rows alike have equal gains.

    If only predictions for rows of ``new`` are wanted, which ``new_lines`` names by tree, a node that none of them reaches
    isn't grown when it is sure to end in leaves of one row.  The second result has the
    values of these leaves by row number, and NaN for all other rows.
    """
    n, lines, room = r.shape[1], rows.shape[0], 2 * rows.shape[1]
    l1, l2, least, depth = (np.array([getattr(s, c) for s in settings], float)
                            for c in ("l1", "l2", "min_rows", "max_depth"))
    unit = np.ldexp(1.0, np.frexp(np.abs(r).max(axis=1))[1] - 40)
    r = np.rint(r / unit[:, None]).astype(np.int64).ravel()
    l1 = l1 / unit
    nodes = Level(np.zeros(room, int), np.full(room, -1), np.zeros(room), np.full(room, -1), np.zeros(room), np.zeros(room))
    alone = np.full(r.size, np.nan)
    ids = owner = np.arange(len(settings))
    plain = np.array([not (s.l1 or s.l2 or s.leaves) and s.min_rows <= 1 for s in settings])
    if slots is not None or tied.size == lines or not plain.any():
        new = None
    if new is not None:
        new_at, new_row = np.repeat(owner, new_lines.shape[1]), new_lines.ravel()
    total, made, reached = np.add.reduceat(r[rows[0]], np.cumsum(sizes) - sizes), len(settings), 0
    nodes.tree[ids], nodes.value[ids] = owner, _shrunk(total, l1) / (sizes + l2) * unit
    while ids.size:
        starts = np.cumsum(sizes) - sizes
        segment = np.repeat(np.arange(sizes.size), sizes)
        tree = owner[segment]
        n_left = np.arange(segment.size) - starts[segment] + 1.0
        n_right = sizes[segment] - n_left
        ok = (n_left >= least[tree]) & (n_right >= np.maximum(1, least[tree])) & (reached < depth[tree])
        # Earlier nodes have the same rows, and so the same sum, in every line.
        before, whole, penalty = (np.cumsum(total) - total)[segment], total[segment], l1[tree]
        by_left, by_right = (np.where(ok, count + l2[tree], np.inf) for count in (n_left, n_right))
        unsplit = (_squared(total.astype(float), l1[owner]) / (sizes + l2[owner]))[segment]
        left = np.empty(rows.shape, np.int64)
        highest, lowest = np.full(segment.size, -_BARRED), np.full(segment.size, _BARRED)
        # A few lines at a time, which stay in the processor's cache.
        width = max(1, 2**15 // rows.shape[1])
        blocks = [slice(at, at + width) for at in range(0, lines, width)]
        for block in blocks:
            sums = left[block]
            np.cumsum(r[rows[block]], axis=1, out=sums)
            with_ties = slice(*np.searchsorted(tied, (block.start, block.stop)))
            own = tied[with_ties]
            if own.size:
                value = values.take(rows[own] + np.arange(with_ties.start, with_ties.stop)[:, None] * r.size)
                same = np.zeros(value.shape, bool)
                np.equal(value[:, 1:], value[:, :-1], out=same[:, :-1])
                at = own - block.start if own.size < len(sums) else slice(None)
                part = sums[at]
                np.putmask(part, same, -_BARRED)
                sums[at] = part
            np.maximum(highest, sums.max(axis=0), out=highest)
            if own.size:
                np.putmask(part, same, _BARRED)
                sums[at] = part
            np.minimum(lowest, sums.min(axis=0), out=lowest)
        # The gain is a convex function of the left sum, so one of the two outermost sums has the best.
        by_highest, by_lowest = (
            (_squared((sums - before).astype(float), penalty) / by_left
             + _squared((whole - (sums - before)).astype(float), penalty) / by_right) - unsplit for sums in (highest, lowest))
        best_here = np.where(highest == -_BARRED, -np.inf, np.maximum(by_highest, by_lowest))
        best = np.maximum.reduceat(best_here, starts)
        scale = unit[owner]
        split = np.flatnonzero(best * scale ** 2 > 1e-12 * np.maximum(1.0, np.abs(total * scale)))
        if not split.size:
            break
        # The first place of each node with its best gain.
        places = np.flatnonzero(best_here == best[segment])
        places = places[np.searchsorted(segment[places], split)]
        sums = left[:, places]
        line = ((sums == np.where(by_highest >= by_lowest, highest, lowest)[places])
                | (sums == np.where(by_lowest >= by_highest, lowest, highest)[places])).argmax(axis=0)
        chosen = line if slots is None else slots[line, owner[split]]
        low, high = x[source[rows[line, places]], chosen], x[source[rows[line, places + 1]], chosen]
        threshold = low + (high - low) / 2.0
        threshold = np.where(threshold < high, threshold, low)
        at = ids[split]
        child = np.empty(split.size, int)
        child[np.argsort(at)] = made + 2 * np.arange(split.size)
        made += 2 * split.size
        nodes.feature[at], nodes.threshold[at], nodes.child[at] = chosen, threshold, child
        nodes.gain[at] = best[split] * scale[split] ** 2
        half, size = left[line, places] - before[places], n_left[places].astype(int)
        ids, owner = np.concatenate([child, child + 1]), np.tile(owner[split], 2)
        total, sizes_below = np.concatenate([half, total[split] - half]), np.concatenate([size, sizes[split] - size])
        nodes.tree[ids] = owner
        nodes.value[ids] = _shrunk(total, l1[owner]) / (sizes_below + l2[owner]) * unit[owner]
        # Deal the rows to the children; those of finished nodes go.
        reached += 1
        open_ = (sizes_below >= 2 * np.maximum(1, least[owner])) & (reached < depth[owner])
        number = np.full(sizes.size, -1)
        number[split] = np.arange(split.size)
        node, own = number[segment], rows[0]
        beyond = x[source[own], chosen[node]] > threshold[node]
        below = np.where(node >= 0, node + split.size * beyond, -1)
        if new is not None:
            new_at, new_row = number[new_at], new_row[number[new_at] >= 0]
            new_at = new_at[new_at >= 0]
            new_at = new_at + split.size * (new[new_row, chosen[new_at]] > threshold[new_at])
            sure = open_ & plain[owner] & (sizes_below <= depth[owner] - reached + 1)
            sure[new_at] = False
            done = _apart(r, own, below, sure, sizes_below, unit[owner])
            alone[done] = r[done] * unit[done // n]
            open_ &= ~sure
            new_row, new_at = new_row[open_[new_at]], (np.cumsum(open_) - 1)[new_at[open_[new_at]]]
        side = np.zeros(r.size, np.int8)
        side[own] = np.where((below >= 0) & open_[below], 1 + beyond, 0)
        lefts, kept = np.count_nonzero(side == 1), np.count_nonzero(side)
        dealt = np.empty((lines, kept), rows.dtype)
        for block in blocks:
            part = rows[block]
            sides, flat = side[part].ravel(), part.ravel()
            dealt[block, :lefts] = flat[np.flatnonzero(sides == 1)].reshape(len(part), -1) if lefts else 0
            dealt[block, lefts:] = flat[np.flatnonzero(sides == 2)].reshape(len(part), -1) if kept > lefts else 0
        rows = dealt
        ids, owner, total, sizes = ids[open_], owner[open_], total[open_], sizes_below[open_]
    return Level(*(getattr(nodes, c)[:made] for c in Level.__dataclass_fields__)), alone


def _keep_best_leaves(nodes: Level, settings: list[BoostParams]) -> None:
    """Undo the splits that growing by the best gain first would not reach within the limit of leaves."""
    splits = np.bincount(nodes.tree[nodes.child >= 0], minlength=len(settings))
    for tree, setting in enumerate(settings):
        if not setting.leaves or splits[tree] < setting.leaves:
            continue
        inner = np.flatnonzero((nodes.tree == tree) & (nodes.child >= 0))
        open_, kept = [(-nodes.gain[tree], tree)], []
        while open_ and len(kept) < setting.leaves - 1:
            node = heapq.heappop(open_)[1]
            if nodes.child[node] >= 0:
                kept.append(node)
                for child in (nodes.child[node], nodes.child[node] + 1):
                    heapq.heappush(open_, (-nodes.gain[child], child))
        undone = np.setdiff1d(inner, kept)
        nodes.feature[undone], nodes.child[undone], nodes.gain[undone] = -1, -1, 0.0


def _leaf_values(nodes: Level, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Value of the leaf that each row of ``x`` named in a tree's line of ``rows`` reaches in that tree."""
    node = np.repeat(np.arange(rows.shape[0])[:, None], rows.shape[1], axis=1)
    while True:
        child = nodes.child[node]
        inner = child >= 0
        if not inner.any():
            return nodes.value[node]
        right = x[rows, nodes.feature[node]] > nodes.threshold[node]
        node = np.where(inner, child + right, node)


def _single_trees(nodes: Level, trees: int) -> list[Tree]:
    """The trees one by one, without nodes that no row can reach."""
    reached = np.zeros(nodes.tree.size, bool)
    reached[:trees] = True
    for node in np.flatnonzero(nodes.child >= 0):
        if reached[node]:
            reached[nodes.child[node]:nodes.child[node] + 2] = True
    out = []
    for tree in range(trees):
        own = np.flatnonzero(reached & (nodes.tree == tree))
        child = nodes.child[own]
        left = np.where(child >= 0, np.searchsorted(own, child), -1)
        out.append(Tree(nodes.feature[own].tolist(), nodes.threshold[own].tolist(), left.tolist(),
                        np.where(child >= 0, left + 1, -1).tolist(), nodes.value[own].tolist()))
    return out


def _predict_tree(tree: Tree, x: np.ndarray) -> np.ndarray:
    feature = np.asarray(tree.feature)
    threshold = np.asarray(tree.threshold)
    left, right = np.asarray(tree.left), np.asarray(tree.right)
    value = np.asarray(tree.value)
    node = np.zeros(x.shape[0], dtype=int)
    rows = np.arange(x.shape[0])
    for _ in range(len(feature)):
        f = feature[node]
        internal = f >= 0
        if not internal.any():
            break
        fx = np.where(internal, x[rows, np.maximum(f, 0)], 0.0)
        nxt = np.where(fx <= threshold[node], left[node], right[node])
        node = np.where(internal, nxt, node)
    return value[node]


def impute(x: np.ndarray, medians: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float, copy=True)
    bad = ~np.isfinite(x)
    if bad.any():
        x[bad] = np.take(medians, np.nonzero(bad)[1])
    return x


def column_medians(x: np.ndarray) -> np.ndarray:
    x = np.where(np.isfinite(x), x, np.nan)
    with np.errstate(all="ignore"):
        med = np.nanmedian(x, axis=0) if x.shape[0] else np.zeros(x.shape[1])
    return np.where(np.isfinite(med), med, 0.0)


def _only(rows: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The row numbers of each line that are marked in ``drawn``."""
    return rows if drawn.all() else np.compress(drawn.ravel()[rows].ravel(), rows).reshape(rows.shape[0], -1)


def boost(x: np.ndarray, y: np.ndarray, settings: list[BoostParams], x_new: np.ndarray | None = None,
          keep_trees: bool = True, picks: np.ndarray | None = None, new_picks: np.ndarray | None = None,
          widths: Sequence[int] | None = None) -> tuple[list[dict], np.ndarray]:
    """Fit a model for each setting; returns the models and their predictions for ``x_new``.

    All are fitted on the same rows, or on those that a line of ``picks`` names, which may end in
    -1 to name fewer.  Each line serves as many settings, one after the other.  ``new_picks`` names
    the rows to predict and ``widths`` the number of columns to use in the same way.  Every feature is sorted once for all settings and trees.  Missing values are imputed
    by training medians.  Without ``keep_trees`` there are only predictions.
    """
    medians = column_medians(x)
    x = impute(x, medians)
    (size, p), every = x.shape, len(settings)
    both = x if x_new is None else np.vstack([x, impute(x_new, medians)])
    lines = np.arange(size)[None] if picks is None else np.asarray(picks)
    share, n = every // len(lines), lines.shape[1]
    samples = [line[line >= 0] for line in lines]
    base = np.repeat([float(np.mean(y[pick])) if pick.size else 0.0 for pick in samples], share)
    # Lines by feature, setting and row; absent rows come last.
    order = np.empty((p, len(lines), n), int)
    has_ties = np.empty((p, len(lines)), bool)
    for k, pick in enumerate(samples):
        order[:, k, :pick.size] = np.argsort(x[pick].T, axis=1, kind="mergesort")
        order[:, k, pick.size:] = np.arange(pick.size, n)
        has_ties[:, k] = (np.diff(np.sort(x[pick].T, axis=1)) == 0).any(axis=1)
    if new_picks is None:
        new_picks = np.broadcast_to(np.arange(both.shape[0] - size), (len(lines), both.shape[0] - size))
    order, has_ties = np.repeat(order, share, axis=1), np.repeat(has_ties, share, axis=1)
    present, new_lines = np.repeat(lines >= 0, share, axis=0), np.repeat(new_picks, share, axis=0)
    samples, widths = np.repeat(np.maximum(lines, 0), share, axis=0), np.repeat([p] * len(lines) if widths is None else widths, share)
    own_rows = np.hstack([samples, size + new_lines])
    pred = np.repeat(base[:, None], own_rows.shape[1], axis=1)
    random = [np.random.default_rng(s.seed) for s in settings]
    trees: list[list[Tree]] = [[] for _ in settings]
    importance = np.zeros((len(settings), p))
    live: list[int] = []
    for turn in range(max(s.n_trees for s in settings) if n and p else 0):
        if not turn or any(settings[k].n_trees == turn for k in live):
            live = [k for k, s in enumerate(settings) if s.n_trees > turn and present[k].any()]
            if not live:
                break
            own = [settings[k] for k in live]
            step = np.array([s.step for s in own])[:, None]
            first = np.arange(len(live))[:, None] * n
            source, here = samples[live], present[live]
            every_row = _only(np.ascontiguousarray(order[:, live] + first).reshape(p, -1), here)
            every_tied = np.flatnonzero(has_ties[:, live].any(axis=1))
            every_value = x.T[every_tied][:, source.ravel()]
        rows, sizes, slots, tied, values = every_row, here.sum(axis=1), None, every_tied, every_value
        if any(s.feature_fraction < 1.0 for s in own):
            allowed = np.ones((p, len(live)), bool)
            for k, s in enumerate(own):
                width = widths[live[k]]
                allowed[width:, k] = False
                if s.feature_fraction < 1.0:
                    left_out = width - max(1, int(round(s.feature_fraction * width)))
                    allowed[random[live[k]].choice(width, size=left_out, replace=False), k] = False
            # The line of a feature that is left out repeats the one before it, which wins all ties.
            slots = np.maximum.accumulate(np.where(allowed, np.arange(p)[:, None], -1), axis=0)
            slots = np.where(slots < 0, allowed.argmax(axis=0), slots)
            rows = _only(np.ascontiguousarray(order[slots, live] + first).reshape(p, -1), here)
            tied = np.flatnonzero(has_ties[slots, live].any(axis=1))
            values = x.T[slots[tied][:, :, None], source].reshape(tied.size, len(live) * n)
        if any(s.subsample < 1.0 for s in own):
            drawn = here.copy()
            for k, s in enumerate(own):
                if s.subsample < 1.0:
                    count = sizes[k]
                    left_out = count - max(1, int(round(s.subsample * count)))
                    drawn[k, random[live[k]].choice(count, size=left_out, replace=False)] = False
            sizes, rows = drawn.sum(axis=1), _only(rows, drawn)
        residuals = np.where(here, y[source] - pred[live, :n], 0.0)
        nodes, alone = _grow(rows, x, source.ravel(), residuals, sizes, own, slots, values, tied,
                             None if keep_trees else both[size:], new_lines[live])
        _keep_best_leaves(nodes, own)
        found = _leaf_values(nodes, both, own_rows[live])
        alone = alone.reshape(len(live), n)
        found[:, :n] = np.where(np.isnan(alone), found[:, :n], alone)
        pred[live] += step * found
        if keep_trees:
            gains, inner = np.zeros((len(live), p)), nodes.child >= 0
            np.add.at(gains, (nodes.tree[inner], nodes.feature[inner]), nodes.gain[inner])
            sums = gains.sum(axis=1, keepdims=True)
            importance[live] += np.divide(gains, sums, out=np.zeros_like(gains), where=sums > 0)
            for k, tree in zip(live, _single_trees(nodes, len(live))):
                trees[k].append(tree)
    sums = importance.sum(axis=1, keepdims=True)
    importance = np.divide(importance, sums, out=np.zeros_like(importance), where=sums > 0)
    models = [{"base": float(pred_base), "step": s.step, "medians": own_medians.tolist(), "trees": [t.__dict__ for t in own],
               "importance": gain.tolist(), "params": s.to_dict()}
              for s, own, gain, pred_base, own_medians in zip(
                  settings, trees, importance, base,
                  [medians] * every if picks is None else [column_medians(x[pick]) for pick in picks])] if keep_trees else []
    return models, pred[:, n:]


def predict_folds(folds: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], settings: list[BoostParams]) -> list[np.ndarray]:
    """Fit every setting on each of the ``folds`` (rows, labels, new rows); returns predictions for the new rows.

    All trees of all folds grow together, which takes much less time than one fold after the
    other and gives the same predictions.  Folds may differ in their columns.
    """
    widths = [x.shape[1] for x, _, _ in folds]

    def stack(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        # Narrow folds repeat their last column, which never wins against itself.
        rows = np.vstack([part[:, np.minimum(np.arange(max(widths)), part.shape[1] - 1)] for part in parts])
        sizes = np.array([len(part) for part in parts])
        places = np.arange(sizes.max())
        return rows, np.where(places < sizes[:, None], (np.cumsum(sizes) - sizes)[:, None] + places, -1)

    medians = [column_medians(x) for x, _, _ in folds]
    x, picks = stack([impute(x, m) for (x, _, _), m in zip(folds, medians)])
    new, new_picks = stack([impute(new, m) for (_, _, new), m in zip(folds, medians)])
    # Missing places predict the fold's first new row again.
    _, preds = boost(x, np.concatenate([y for _, y, _ in folds]), settings * len(folds), new, False, picks,
                     np.where(new_picks < 0, new_picks[:, :1], new_picks), widths)
    return [own[:, :len(fold[2])] for own, fold in zip(np.split(preds, len(folds)), folds)]


def fit_boosted(x: np.ndarray, y: np.ndarray, params: BoostParams | None = None) -> dict:
    """Fit boosted trees on rows ``x`` (missing values imputed by training medians)."""
    return boost(x, y, [params or BoostParams()])[0][0]


def predict_boosted(model: dict, x: np.ndarray) -> np.ndarray:
    x = impute(x, np.asarray(model["medians"]))
    out = np.full(x.shape[0], model["base"])
    for t in model["trees"]:
        out = out + model["step"] * _predict_tree(Tree(**t), x)
    return out


def fit_bagged(x: np.ndarray, y: np.ndarray, params: BoostParams, members: int = 1,
               fraction: float = 1.0) -> dict:
    """Average of ``members`` models, each fitted on a bootstrap sample (with replacement).

    One member on the full data is the plain model.
    """
    if members <= 1 and fraction >= 1.0:
        return {"members": [fit_boosted(x, y, params)]}
    n, own = y.shape[0], [BoostParams(**{**params.to_dict(), "seed": params.seed + m}) for m in range(members)]
    size = max(1, int(round(fraction * n)))
    drawn = [np.random.default_rng(p.seed).integers(0, n, size=size) for p in own]
    # Each member imputes by the medians of its own sample; all grow their trees together.
    samples = np.vstack([impute(x[idx], column_medians(x[idx])) for idx in drawn])
    return {"members": boost(samples, np.concatenate([y[idx] for idx in drawn]), own,
                             picks=np.arange(members * size).reshape(members, size))[0]}


def predict_bagged(model: dict, x: np.ndarray) -> np.ndarray:
    preds = [predict_boosted(m, x) for m in model["members"]]
    return np.mean(preds, axis=0)


def bagged_importance(model: dict) -> list[list[float]]:
    return [m["importance"] for m in model["members"]]


def dumps(model: dict) -> str:
    return json.dumps(model, separators=(",", ":"))


def loads(text: str) -> dict:
    return json.loads(text)
