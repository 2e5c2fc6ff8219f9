"""A small causal self-attention model over subword ids, written and trained in numpy.

A sequence starts and ends with an end sign. It is read in overlapping windows: each window sees some
signs before the ones it scores, so every sign is scored exactly once with a good deal of context. One
layer of masked attention with learnt distances, and one hidden layer, give a state for every place.

The next sign is predicted in two steps, first its class, then the sign within the class, so that the cost of
a prediction grows with the square root of the vocabulary. The model starts from the frequencies of the
whole corpus and learns from its windows what the context changes about them. Rare signs share one
entry, whose probability is divided among them by frequency; the probabilities of all signs add up to one.
"""

from __future__ import annotations

from math import ceil

import numpy as np

#: Classes, and signs in each, that have vectors of their own.
CLASSES = 64
#: Signs that a window scores, and all signs that it sees.
STRIDE, WINDOW = 24, 32
SIZE, HEADS, HIDDEN = 32, 2, 64
#: Score of a place ahead, which nobody may look at, and the highest score of any other.
AHEAD, HIGHEST = -1e9, np.float32(80)


def _raised(scores: np.ndarray) -> np.ndarray:
    """Exponentials in place of the scores; returns the sum of each line."""
    np.exp(np.minimum(scores, HIGHEST, out=scores), out=scores)
    return scores @ np.ones(scores.shape[-1], scores.dtype) + np.float32(1e-30)


class AttentionModel:
    """Log probabilities of id sequences.

    ``frequency`` counts every id of the vocabulary in the corpus; the last id is the end sign.
    """

    def __init__(self, frequency: np.ndarray, seed: int = 7):
        counts = frequency.astype(float) + 0.1
        self.end = len(counts) - 1
        kept = CLASSES * CLASSES
        order = np.argsort(-counts, kind="stable")
        #: Entry of every id: its rank, or the shared last entry.
        self.entry = np.full(len(counts), kept - 1, np.int32)
        self.entry[order[: kept - 1]] = np.arange(min(kept - 1, len(counts)))
        if self.entry[self.end] == kept - 1:
            self.entry[order[kept - 2]], self.entry[self.end] = kept - 1, kept - 2
        entries = np.bincount(self.entry, counts, kept) + 1e-3
        self.share = np.log(counts / entries[self.entry]).astype(np.float32)
        self.share[self.entry < kept - 1] = 0
        classes = entries.reshape(CLASSES, CLASSES).sum(axis=1)
        rng = np.random.default_rng(seed)

        def random(*shape: int, scale: float) -> np.ndarray:
            return (rng.normal(size=shape) * scale).astype(np.float32)

        wide = SIZE ** -0.5
        self.weights = {
            "sign": random(kept, SIZE, scale=0.5), "query": random(SIZE, SIZE, scale=wide / 4), "key": random(SIZE, SIZE, scale=wide),
            "value": random(SIZE, SIZE, scale=wide), "joined": random(SIZE, SIZE, scale=wide),
            "distance": np.stack([-np.arange(WINDOW) * s for s in np.linspace(0.5, 0.02, HEADS)]).astype(np.float32),
            "hidden": random(SIZE, HIDDEN, scale=wide), "hidden_base": np.zeros(HIDDEN, np.float32), "back": random(HIDDEN, SIZE, scale=0.05),
            "class": random(SIZE, CLASSES, scale=0.01), "class_base": np.log(classes / classes.sum()).astype(np.float32),
            "member": random(CLASSES, SIZE, CLASSES, scale=0.01),
            "member_base": np.log(entries.reshape(CLASSES, CLASSES) / classes[:, None]).astype(np.float32),
        }
        places = np.arange(WINDOW - STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
        self.ahead = np.where(places < 0, np.float32(AHEAD), np.float32(0))
        self.away = np.maximum(places, 0)

    def windows(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows over sequences that lie end to end in ``ids``, sequence i from ``starts[i]`` to ``starts[i + 1]``.

        Returns the entries that each window sees, the ids it scores (-1 past the end) and its sequence.
        Places before the beginning of a sequence hold end signs.
        """
        sizes = np.diff(starts) + 1
        counts = -(-sizes // STRIDE)
        owner = np.repeat(np.arange(len(sizes)), counts)
        first = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        place = first[:, None] + np.arange(STRIDE - WINDOW, STRIDE)
        line = np.append(ids, self.end)
        begin, size = starts[:-1][owner][:, None], sizes[owner][:, None]

        def at(places: np.ndarray) -> np.ndarray:
            inside = (places >= 0) & (places < size - 1)
            return line[np.where(inside, begin + places, len(ids))]

        scored = place[:, WINDOW - STRIDE :]
        return self.entry[at(place - 1)], np.where(scored < size, at(scored), -1), owner

    def _states(self, seen: np.ndarray) -> dict[str, np.ndarray]:
        """State of every scored place, with the steps on the way to it."""
        w, count = self.weights, len(seen)

        def heads(x: np.ndarray) -> np.ndarray:
            return x.reshape(count, -1, HEADS, SIZE // HEADS).transpose(0, 2, 1, 3)

        signs = w["sign"][seen]
        last = signs[:, WINDOW - STRIDE :]
        query, key, value = heads(last @ w["query"]), heads(signs @ w["key"]), heads(signs @ w["value"])
        attention = query @ key.transpose(0, 1, 3, 2)
        attention += w["distance"][:, self.away] + self.ahead
        total = _raised(attention)[..., None]
        heard = (attention @ value / total).transpose(0, 2, 1, 3).reshape(-1, SIZE)
        joined = last.reshape(-1, SIZE) + heard @ w["joined"]
        hidden = np.maximum(joined @ w["hidden"] + w["hidden_base"], 0)
        return {"signs": signs, "query": query, "key": key, "value": value, "attention": attention, "total": total, "heard": heard, "joined": joined,
                "hidden": hidden, "state": joined + hidden @ w["back"]}

    def _predict(self, state: np.ndarray, entries: np.ndarray):
        """Log probability of each entry; then unscaled class probabilities and their sums, and members' by class."""
        w = self.weights
        group, member = entries // CLASSES, entries % CLASSES
        lines = np.arange(len(entries))
        classes = state @ w["class"] + w["class_base"]
        own = np.minimum(classes[lines, group], HIGHEST)
        total = _raised(classes)
        found = own - np.log(total)
        order = np.argsort(group.astype(np.int16), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        members = []
        for g in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[g] : cuts[g + 1]]
            scores = state[rows] @ w["member"][g] + w["member_base"][g]
            own = np.minimum(scores[lines[: len(rows)], member[rows]], HIGHEST)
            within = _raised(scores)
            found[rows] += own - np.log(within)
            members.append((g, rows, scores, within))
        return found, (classes, total), members

    def score(self, ids: np.ndarray, starts: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Natural log of the probability of each sequence with its end sign."""
        seen, scored, owner = self.windows(ids, starts)
        total = np.zeros(len(starts) - 1)
        for begin in range(0, len(seen), batch):
            part = scored[begin : begin + batch]
            real = np.flatnonzero(part.ravel() >= 0)
            wanted = part.ravel()[real]
            state = self._states(seen[begin : begin + batch])["state"][real]
            found = self._predict(state, self.entry[wanted])[0] + self.share[wanted]
            total += np.bincount(owner[begin : begin + batch][real // STRIDE], found, len(total))
        return total

    def gradients(self, seen: np.ndarray, scored: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss of a batch of windows and its slope in every weight."""
        w, steps = self.weights, self._states(seen)
        real = np.flatnonzero(scored.ravel() >= 0)
        entries = self.entry[scored.ravel()[real]]
        state, count = steps["state"][real], len(real)
        found, (classes, total), members = self._predict(state, entries)
        slopes = {name: np.zeros_like(value) for name, value in w.items()}
        classes /= total[:, None]
        classes[np.arange(count), entries // CLASSES] -= 1
        classes /= count
        slopes["class"], slopes["class_base"] = state.T @ classes, classes.sum(axis=0)
        inner = classes @ w["class"].T
        for g, rows, scores, within in members:
            scores /= within[:, None]
            scores[np.arange(len(rows)), entries[rows] % CLASSES] -= 1
            scores /= count
            slopes["member"][g], slopes["member_base"][g] = state[rows].T @ scores, scores.sum(axis=0)
            inner[rows] += scores @ w["member"][g].T
        outer = np.zeros_like(steps["state"])
        outer[real] = inner
        slopes["back"] = steps["hidden"].T @ outer
        hidden = (outer @ w["back"].T) * (steps["hidden"] > 0)
        slopes["hidden"], slopes["hidden_base"] = steps["joined"].T @ hidden, hidden.sum(axis=0)
        joined = outer + hidden @ w["hidden"].T
        slopes["joined"] = steps["heard"].T @ joined
        windows = len(seen)
        heard = (joined @ w["joined"].T).reshape(windows, STRIDE, HEADS, -1).transpose(0, 2, 1, 3)
        attention = steps["attention"] / steps["total"]
        value = attention.transpose(0, 1, 3, 2) @ heard
        change = heard @ steps["value"].transpose(0, 1, 3, 2)
        change = attention * (change - (change * attention).sum(axis=-1, keepdims=True))
        slopes["distance"] = np.stack([np.bincount(self.away.ravel(), c.ravel(), WINDOW) for c in change.sum(axis=0)]).astype(np.float32)
        signs = np.zeros_like(steps["signs"])
        signs[:, WINDOW - STRIDE :] = joined.reshape(windows, STRIDE, SIZE)
        for name, slope, part in (("query", change @ steps["key"], signs[:, WINDOW - STRIDE :]),
                                  ("key", change.transpose(0, 1, 3, 2) @ steps["query"], signs), ("value", value, signs)):
            flat = slope.transpose(0, 2, 1, 3).reshape(windows, -1, SIZE)
            given = steps["signs"][:, -flat.shape[1] :]
            slopes[name] = given.reshape(-1, SIZE).T @ flat.reshape(-1, SIZE)
            part += flat @ w[name].T
        order = np.argsort(seen.ravel(), kind="stable")
        held, first = np.unique(seen.ravel()[order], return_index=True)
        slopes["sign"][held] = np.add.reduceat(signs.reshape(-1, SIZE)[order], first)
        return -float(found.mean()), slopes

    def train(self, seen: np.ndarray, scored: np.ndarray, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 7) -> list[float]:
        """Adam steps over batches of windows; returns the loss of each step.

        Every window comes once, in random order, before any comes again.
        """
        rng = np.random.default_rng(seed)
        passes = ceil(steps * batch / len(seen)) if len(seen) else 0
        order = np.concatenate([np.zeros(0, int), *(rng.permutation(len(seen)) for _ in range(passes))])
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        losses = []
        for step in range(steps if len(seen) else 0):
            rows = order[step * batch : (step + 1) * batch]
            loss, slopes = self.gradients(seen[rows], scored[rows])
            losses.append(loss)
            now = rate * min(1.0, (step + 1) / 20) * (1 - step / steps)
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                scale = np.sqrt(square[name] / (1 - 0.99 ** (step + 1))) + 1e-8
                self.weights[name] -= np.float32(now / (1 - 0.9 ** (step + 1))) * mean[name] / scale
        return losses
