"""A linear-chain conditional random field over the shapes of words.

It reads a word only as its pattern of capitals, small letters, digits and signs, together with
the patterns of its neighbours, so a few dozen labelled sentences suffice and the language of a
text does not matter.
"""

from __future__ import annotations

import re

import numpy as np

from spendguard.llm.features import minimise

PENALTY = 1e-3
REMEMBERED_WORDS = 200_000


def shape(word: str) -> str:
    """A word's pattern: runs of A, a, 0 and signs, with their lengths in classes.

    Marks that decorate a word's end, as in ``word***``, say nothing about it and don't count.
    """
    word = word.rstrip("#*$%&|!<>") or word
    runs = re.findall(r"[A-Z]+|[0-9]+|[^\W\d_]+|.", word, re.S)
    size = lambda n: n if n < 5 else 8 if n < 9 else 16 if n < 17 else 99
    kind = lambda r: "0" if r[0].isdigit() else "A" if r.isupper() else "a" if r[0].isalpha() else r
    signs = "".join(sorted({r for r in runs if not r[0].isalnum()}))[:4]
    if len(runs) > 6:  # letters and digits in turn, as in keys
        digits = sum(map(str.isdigit, word))
        return f"mixed {size(len(word))} {'keyed' if 4 * digits > len(word) and digits < len(word) - 3 else 'other'} {signs}"
    return " ".join(f"{kind(r)}{size(len(r))}" for r in runs)


def shape_features(pattern: str) -> list[str]:
    """What a word's own label depends on: its pattern, and the parts of it that are shared more widely."""
    kinds = re.sub(r"(?<=[0Aa])\d+", "", pattern)
    return [pattern, f"kinds {kinds}"]


class ShapeModel:
    """Scores of labels by word shape and neighbouring shapes, and of steps between labels."""

    def __init__(self, labels: list[str], own: dict[str, np.ndarray], before: dict[str, np.ndarray], after: dict[str, np.ndarray], step: np.ndarray):
        self.labels, self.own, self.before, self.after, self.step = labels, own, before, after, step

    @staticmethod
    def train(sentences: list[list[tuple[str, str]]]) -> ShapeModel:
        """Fits the most likely weights to sentences of (word, label), by forward and backward sums."""
        labels = sorted({label for s in sentences for _, label in s}, key=lambda x: (x != "", x))
        k = len(labels)
        numbers: dict[tuple[str, str], int] = {}
        coded = []
        for sentence in sentences:
            shapes = [shape(w) for w, _ in sentence]
            rows = []
            for i, s in enumerate(shapes):
                found = [("own", f) for f in shape_features(s)]
                found += [("before", shapes[i - 1] if i else "start"), ("after", shapes[i + 1] if i + 1 < len(shapes) else "end")]
                rows.append([numbers.setdefault(f, len(numbers)) for f in found])
            coded.append((np.array(rows), np.array([labels.index(label) for _, label in sentence])))
        n = len(numbers)

        def gradient(at: np.ndarray) -> np.ndarray:
            weights, step = at[: n * k].reshape(n, k), at[n * k :].reshape(k, k)
            by_weight, by_step = PENALTY * weights, PENALTY * step
            for rows, gold in coded:
                score = weights[rows].sum(axis=1)
                forward, backward = [score[0]], [np.zeros(k)]
                for s in score[1:]:
                    forward.append(np.logaddexp.reduce(forward[-1][:, None] + step, axis=0) + s)
                for s in score[:0:-1]:
                    backward.append(np.logaddexp.reduce(step + (s + backward[-1])[None, :], axis=1))
                backward.reverse()
                total = np.logaddexp.reduce(forward[-1])
                chance = np.exp(np.array(forward) + np.array(backward) - total)
                chance[np.arange(len(gold)), gold] -= 1
                for column in rows.T:
                    np.add.at(by_weight, column, chance / len(coded))
                for i in range(len(gold) - 1):
                    pair = np.exp(forward[i][:, None] + step + (score[i + 1] + backward[i + 1])[None, :] - total)
                    pair[gold[i], gold[i + 1]] -= 1
                    by_step += pair / len(coded)
            return np.append(by_weight.ravel(), by_step.ravel())

        at = minimise(gradient, np.zeros(n * k + k * k), rate=0.1)
        weights = at[: n * k].reshape(n, k)
        table = lambda role: {name: weights[i] for (r, name), i in numbers.items() if r == role}
        return ShapeModel(labels, table("own"), table("before"), table("after"), at[n * k :].reshape(k, k))


class Labeller:
    """Labels the words of many texts at once: one Viterbi step handles the i-th word of every text."""

    def __init__(self, model: ShapeModel):
        self.model = model
        self.shapes: dict[str, int] = {}
        self.own, self.before, self.after = [], [], []
        self.known: dict[bytes, int] = {}
        self.start, self.end = self._number("start"), self._number("end")

    def _number(self, pattern: str) -> int:
        number = self.shapes.get(pattern)
        if number is None:
            number = self.shapes[pattern] = len(self.shapes)
            none, m = np.zeros(len(self.model.labels)), self.model
            self.own.append(sum((m.own.get(f, none) for f in shape_features(pattern)), none))
            self.before.append(m.before.get(pattern, none))
            self.after.append(m.after.get(pattern, none))
        return number

    def _shape_of(self, word: bytes) -> int:
        number = self.known.get(word)
        if number is None:
            number = self.known[word] = self._number(shape(word.decode("utf-8", "replace")))
        return number

    def labels(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """For each text the number of every word's label; 0 is no label."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        filled = int((lengths > 0).sum())
        result = [np.zeros(0, np.int8)] * len(texts)
        if not filled:
            return result
        shapes = [np.fromiter(map(self._shape_of, texts[i]), np.int32, len(texts[i])) for i in order[:filled]]
        own, before, after = map(np.array, (self.own, self.before, self.after))
        at = np.concatenate(([0], np.cumsum(lengths[:filled])))
        flat = np.concatenate(shapes)
        left, right = np.append(self.start, flat[:-1]), np.append(flat[1:], self.end)
        left[at[:-1]], right[at[1:] - 1] = self.start, self.end
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")  # texts with an i-th word
        score = np.zeros((filled, len(self.model.labels)))
        back = np.zeros((len(flat), score.shape[1]), np.int8)
        for i, n in enumerate(active):
            here = at[:n] + i
            emitted = own[flat[here]] + before[left[here]] + after[right[here]]
            if i:
                ways = score[:n, :, None] + self.model.step[None]
                back[here] = ways.argmax(axis=1)
                emitted += ways.max(axis=1)
            score[:n] = emitted
        label, state = np.zeros(len(flat), np.int8), score.argmax(axis=1)
        for i in range(len(active) - 1, -1, -1):
            here = at[: active[i]] + i
            label[here] = state[: active[i]]
            state[: active[i]] = back[here, state[: active[i]]]
        for j in range(filled):
            result[order[j]] = label[at[j] : at[j + 1]]
        return result
