"""Scoring documents by masked pseudo-likelihood under a bidirectional network over words.

Every word is predicted from several words on both of its sides, as if it were
masked. Words that the corpus holds often enough to learn from are counted
exactly and chosen one by one; this vocabulary grows with the corpus. Any other
word is spelled letter by letter. A word or letter is chosen by a few decisions
between two halves of what is left, so that a larger vocabulary hardly takes
longer. All decisions depend on the words around, and the probabilities of all
possible words add up to one, so that unknown and garbled words also get a
probability of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import store, text_bytes

# Neighbours on each side, and numbers in the vector of a neighbour or decision.
SIDE, WIDTH = 3, 16
# A word is chosen as a whole from this many occurrences on.
OWN_PLACE = 20
# Neighbours see a rare word through one of this many vectors, chosen by its beginning.
BEGINNINGS = 4096
# A blank ends a word that is spelled.
BLANK = 32
# Texts of about so many bytes are read together, and so many of their words looked at in one step.
TEXT_BYTES, STEP_WORDS = 1 << 17, 1 << 12
# A task with fewer words reads them again until it has seen so many.
LEAST_WORDS = 1 << 16
# Distinct words a task counts before it hands them on.
COUNTED_WORDS = 1 << 19
# Levels of decisions on words that all words of a step make together.
SHARED_LEVELS = 7
# Vectors that tasks hand on together.
BLOCK_ROWS = 512
# How a neighbour's vector is turned by its place, so that the network can tell places apart.
TURNS = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (2 * SIDE, WIDTH))
# A whole vector as one value, which is faster to put in place.
ROW = np.dtype(f"V{4 * WIDTH}")
PLACES = [place for place in range(-SIDE, SIDE + 1) if place]


def _grouped(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= TEXT_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) for every distinct word of a one-column table of UTF-8 bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(text.as_py().lower().split())
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Halves:
    """Decisions that lead to one of several places, as many for each as its share asks for.

    Decision ``k`` is between the places before ``k`` and those from ``k`` on. ``after`` has the next decision
    on either side, 0 where one place is left, and ``odds`` the log odds of the later side by the counts alone.

    Nearly all places share the few decisions of the first levels, ``top``, which are therefore made together.
    They divide the places into groups; ``steps`` has per group and level the position in ``top``, ``later`` the side,
    ``used`` whether there is such a decision, and ``enter`` the first decision within the group.
    """

    after: np.ndarray
    odds: np.ndarray
    top: np.ndarray
    steps: np.ndarray
    later: np.ndarray
    used: np.ndarray
    enter: np.ndarray

    def group(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.top[1:], place, side="right")

    def decisions(self, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Level by level below the first ones: which of the places still decide, their decisions and their sides."""
        decision = self.enter[self.group(place)]
        at = np.flatnonzero(decision)
        decision = decision[at]
        while len(at):
            later = place[at] >= decision
            yield at, decision, later
            decision = self.after.take(2 * decision + later)
            goes_on = np.flatnonzero(decision)
            at, decision = at[goes_on], decision[goes_on]


def halve(counts: np.ndarray, levels: int) -> Halves:
    """Divide the places again and again where both sides have about equal counts; ``levels`` are made together."""
    total = np.concatenate([[0], np.cumsum(counts)])
    after, odds = np.zeros((len(counts), 2), np.int32), np.zeros(len(counts), np.float32)

    def middle(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        half = (total[start] + total[end]) / 2
        cut = np.searchsorted(total, half)
        cut -= half - total[cut - 1] < total[cut] - half
        return np.where(end - start > 1, np.clip(cut, start + 1, end - 1), 0)

    start, end = np.array([0]), np.array([len(counts)])
    decision = middle(start, end)
    first = int(decision[0])
    while len(decision := decision[(open_ := decision > 0)]):
        start, end = start[open_], end[open_]
        odds[decision] = np.log((total[end] - total[decision]) / (total[decision] - total[start]))
        sides = [(start, decision), (decision, end)]
        after[decision] = np.stack([middle(*side) for side in sides], 1)
        start, end = (np.concatenate(ends) for ends in zip(*sides))
        decision = after[decision].T.ravel()
    top, level = [np.array([0])], np.array([first])
    for _ in range(levels):
        top.append(level[level > 0])
        level = after[top[-1]].ravel()
    top = np.unique(np.concatenate(top))
    # Every decision is where a group begins, as is the first place.
    decision, steps, later = np.full(len(top), first), [], []
    for _ in range(levels):
        steps.append(np.searchsorted(top, decision))
        later.append(top >= decision)
        decision = np.where(decision > 0, after[decision, later[-1].astype(int)], 0)
    steps, later = (np.array(rows).reshape(levels, len(top)).T for rows in (steps, later))
    return Halves(after, odds, top, steps, later, steps > 0, decision)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of frequency.

    ``places`` numbers the words; the place ``rare`` stands for all others.
    ``letters`` ranks the 256 bytes by how many of the words' letters they make up.
    """

    places: dict[bytes, int]
    rare: int
    letters: np.ndarray
    by_word: Halves
    by_letter: Halves

    @property
    def size(self) -> int:
        return len(self.by_word.odds)


def build_vocabulary(words: list[bytes], counts: list[int], rare: int) -> Vocabulary:
    """Vocabulary of the words, given most frequent first, and of ``rare`` further occurrences."""
    counts = np.array([*counts, max(rare, 1)], np.float64)
    order = np.argsort(-counts, kind="stable")
    places = np.argsort(order)
    letters = np.bincount(np.frombuffer(b" ".join(words) + b" ", np.uint8), minlength=256) + 1
    by_frequency = np.argsort(-letters, kind="stable")
    return Vocabulary(dict(zip(words, places.tolist())), int(places[-1]), np.argsort(by_frequency),
                      halve(counts[order], SHARED_LEVELS), halve(letters[by_frequency], 0))


def _shared(halves: Halves, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the shared decisions of each place stand in a table of places by ``top``, their sides and which there are."""
    group = halves.group(place)
    return (halves.steps.take(group, axis=0) + len(halves.top) * np.arange(len(place))[:, None],
            halves.later.take(group, axis=0), halves.used.take(group, axis=0))


def _chance(score: np.ndarray) -> np.ndarray:
    """Chance of the later side."""
    return 0.5 + 0.5 * np.tanh(0.5 * score)


def _log_chance(score: np.ndarray, later: np.ndarray) -> np.ndarray:
    score = np.where(later, score, -score)
    return np.minimum(score, 0) - np.log1p(np.exp(-np.abs(score)))


@dataclass(frozen=True)
class WindowModel:
    """``table`` holds the vectors of words as neighbours, beginnings, text border, and decisions on words and letters, in this order."""

    vocabulary: Vocabulary
    table: np.ndarray

    def portions(self, texts: list[bytes]) -> Iterator[tuple]:
        """Words of the texts in portions: rows around them, their places among these, and their choices.

        A choice is (words, what they decide by, places, first row of their decisions), in order of these rows.
        """
        known, words, ends = self.vocabulary, [], []
        for text in texts:
            words += text.lower().split()
            ends.append(len(words))
        found = np.fromiter(map(known.places.get, words, repeat(known.rare)), np.int64, len(words))
        seen = found.copy()
        unknown = np.flatnonzero(found == known.rare)
        seen[unknown] = [known.size + crc32(words[k][:4]) % BEGINNINGS for k in unknown]
        places = np.arange(len(words)) + SIDE * (1 + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)))
        around = np.full(len(words) + SIDE * (len(ends) + 1), known.size + BEGINNINGS)
        around[places] = seen
        for start in range(0, len(words), STEP_WORDS):
            word, place = found[start:start + STEP_WORDS], places[start:start + STEP_WORDS]
            low = place[0] - SIDE
            yield around[low:place[-1] + SIDE + 1], place - low, self._choices(
                word, [words[start + k] for k in np.flatnonzero(word == known.rare)])

    def _choices(self, word: np.ndarray, spelled: list[bytes]) -> Iterator[tuple]:
        known = self.vocabulary
        first = known.size + BEGINNINGS + 1
        order = np.argsort(word, kind="stable")
        yield order, known.by_word, word[order], np.full(len(word), first)
        if spelled:
            letters = np.frombuffer(b" " + b" ".join(spelled) + b" ", np.uint8)
            last = letters[1:] == BLANK
            owner = np.flatnonzero(word == known.rare)[np.cumsum(last) - last]
            before, rank = letters[:-1].astype(np.int64), known.letters[letters[1:]]
            order = np.argsort((before * 256 + rank).astype(np.uint16), kind="stable")
            yield owner[order], known.by_letter, rank[order], first + known.size + 256 * before[order]

    def hidden(self, around: np.ndarray, place: np.ndarray) -> np.ndarray:
        near = self.table.take(around, axis=0)
        state = np.tanh(sum(near.take(place + k, axis=0) * turn for k, turn in zip(PLACES, TURNS)))
        state[:, -1] = 1  # carries the part of each decision that does not depend on the neighbours
        return state

    def word_scores(self, texts: list[bytes]) -> np.ndarray:
        """Log-probability of every word of the texts, given its neighbours in the same text."""
        out = [np.zeros(0)]
        for around, place, choices in self.portions(texts):
            state, total = self.hidden(around, place), np.zeros(len(place))
            for owner, halves, chosen, first in choices:
                here, logs = state.take(owner, axis=0), np.zeros(len(owner))
                if halves.steps.size:
                    cells, later, used = _shared(halves, chosen)
                    score = (here @ self.table[first[0] + halves.top].T).take(cells)
                    logs += (_log_chance(score, later) * used).sum(1)
                for at, decision, later in halves.decisions(chosen):
                    score = np.einsum("ij,ij->i", here.take(at, axis=0), self.table.take(first[at] + decision, axis=0))
                    logs[at] += _log_chance(score, later)
                total += np.bincount(owner, logs, len(place))
            out.append(total)
        return np.concatenate(out)

    def score(self, text: bytes) -> tuple[int, float]:
        """Number of words and their summed conditional log-probability."""
        found = self.word_scores([text])
        return len(found), float(found.sum())


def _added_up(rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sums of the runs of rows that begin at ``begin``; two numbers are added at a time."""
    return rows if len(begin) == len(rows) else np.add.reduceat(rows.view(np.complex64), begin).view(np.float32)


def _learn(model: WindowModel, texts: list[bytes], squares: np.ndarray, uses: np.ndarray, rate: float) -> int:
    """Improve the table in place by AdaGrad steps over the texts; returns the number of words."""
    table, words = model.table, 0

    def step(rows: np.ndarray, slope: np.ndarray, used: np.ndarray) -> None:
        square = squares.take(rows, axis=0) + slope * slope
        squares.view(ROW)[rows, 0] = square.view(ROW)[:, 0]
        slope /= np.sqrt(square)
        slope *= -rate
        slope += table.take(rows, axis=0)
        table.view(ROW)[rows, 0] = slope.view(ROW)[:, 0]
        uses[rows] += used

    for around, place, choices in model.portions(texts):
        state = model.hidden(around, place)
        back = np.zeros_like(state)
        for owner, halves, chosen, first in choices:
            here = state.take(owner, axis=0)
            slope = np.zeros_like(here)
            if halves.steps.size:
                rows, (cells, later, used) = first[0] + halves.top, _shared(halves, chosen)
                vectors = table[rows]
                score = here @ vectors.T
                error = np.zeros_like(score)
                error.put(cells, (_chance(score.take(cells)) - later) * used)
                slope += error @ vectors
                step(rows, error.T @ here, np.bincount(halves.steps[halves.group(chosen)].ravel(), used.ravel(), len(rows)).astype(int))
            for at, decision, later in halves.decisions(chosen):
                rows, own = first[at] + decision, here.take(at, axis=0)
                vectors = table.take(rows, axis=0)
                error = (_chance(np.einsum("ij,ij->i", own, vectors)) - later).astype(np.float32)[:, None]
                vectors *= error
                vectors += slope.take(at, axis=0)
                slope.view(ROW)[at, 0] = vectors.view(ROW)[:, 0]
                # Equal decisions stand side by side.
                begin = np.flatnonzero(np.diff(rows, prepend=-1))
                own *= error
                step(rows[begin], _added_up(own, begin), np.diff(begin, append=len(rows)))
            # A word that is spelled makes several choices.
            order = np.argsort(owner, kind="stable")
            begin = np.flatnonzero(np.diff(owner.take(order), prepend=-1))
            back[owner.take(order.take(begin))] += _added_up(slope.take(order, axis=0), begin)
        back *= 1 - state * state
        # Room for neighbours before the first word and after the last; borders between texts pass nothing on.
        wide = np.zeros((len(around) + 2 * SIDE, WIDTH), np.float32)
        wide[place + SIDE] = back
        near = sum(wide[SIDE - k:len(wide) - SIDE - k] * turn for k, turn in zip(PLACES, TURNS))
        rows, at, found = np.unique(around, return_inverse=True, return_counts=True)
        step(rows, np.stack([np.bincount(at, column) for column in near.T], 1).astype(np.float32), found)
        words += len(place)
    return words


def untrained(vocabulary: Vocabulary) -> WindowModel:
    """A model that knows the counts, but nothing about neighbours yet."""
    seen = vocabulary.size + BEGINNINGS + 1
    odds = np.concatenate([vocabulary.by_word.odds, np.tile(vocabulary.by_letter.odds, 256)])
    table = np.zeros((seen + len(odds), WIDTH), np.float32)
    table[:seen] = np.random.default_rng(1).normal(0, 0.2, (seen, WIDTH))
    table[seen:, -1] = odds
    return WindowModel(vocabulary, table)


def train_network(texts: DataFrame, model: WindowModel, rate: float = 0.1) -> WindowModel:
    """Train on every word of a one-column table of UTF-8 bytes.

    Each task starts from ``model`` and learns from its own texts; each vector
    becomes the mean of the tasks that used it, weighted by their uses.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowModel(model.vocabulary, model.table.copy())
        squares, uses = np.ones_like(own.table), np.zeros(len(own.table), np.int64)
        words, again = 0, []
        for batch in batches:
            for group in _grouped(text.as_py() for text in batch.column(0)):
                if words < LEAST_WORDS:
                    again.append(group)
                words += _learn(own, group, squares, uses, rate)
        while 0 < words < LEAST_WORDS:
            words += sum(_learn(own, group, squares, uses, rate) for group in again)
        rows = np.flatnonzero(uses)
        blocks, starts = np.unique(rows // BLOCK_ROWS, return_index=True)
        parts = np.split(rows, starts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), *(
            pa.array([values.tobytes() for values in column], pa.binary())
            for column in ((part.astype(np.int32) for part in parts), (uses[part] for part in parts), (own.table[part] for part in parts))
        )], ["block", "rows", "uses", "vectors"])

    def mean(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        first = int(key[0]) * BLOCK_ROWS
        weight, total = np.zeros((BLOCK_ROWS, 1)), np.zeros((BLOCK_ROWS, WIDTH))
        for rows, uses, vectors in zip(parts["rows"], parts["uses"], parts["vectors"]):
            at, used = np.frombuffer(rows, np.int32) - first, np.frombuffer(uses, np.int64)[:, None]
            weight[at] += used
            total[at] += used * np.frombuffer(vectors, np.float32).reshape(-1, WIDTH)
        at = np.flatnonzero(weight)
        return pd.DataFrame({"rows": [(at + first).astype(np.int32).tobytes()],
                             "vectors": [(total[at] / weight[at]).astype(np.float32).tobytes()]})

    learned = texts.mapInArrow(learn, "block int, rows binary, uses binary, vectors binary")
    means = learned.groupBy("block").applyInPandas(mean, "rows binary, vectors binary").toArrow()
    table = model.table.copy()
    for rows, vectors in zip(means["rows"].to_pylist(), means["vectors"].to_pylist()):
        table[np.frombuffer(rows, np.int32)] = np.frombuffer(vectors, np.float32).reshape(-1, WIDTH)
    return WindowModel(model.vocabulary, table)


def fit_window_model(documents: DataFrame, text_column: str = "text") -> WindowModel:
    """Count the words of all documents, list the frequent ones and train the network on every word.

    Nothing is sampled. Null and empty texts add nothing; an empty corpus gives
    even probabilities.
    """
    texts = documents.select(text_bytes(text_column).alias("text"))
    counts = store(count_words(texts), "word_counts")
    rare = counts.where(F.col("n") < OWN_PLACE).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = counts.where(F.col("n") >= OWN_PLACE).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return train_network(texts, untrained(build_vocabulary(own["word"].to_pylist(), own["n"].to_pylist(), rare)))


def pseudo_likelihood(text: Column | str, model: WindowModel) -> Column:
    """struct(n_words, log_likelihood) of a whole text; 0 and 0 for null and empty texts."""

    @F.arrow_udf("struct<n_words: long, log_likelihood: double>")
    def score(texts: pa.Array) -> pa.Array:
        sizes, sums = [], []
        for group in _grouped(text.as_py() for text in texts):
            size = np.array([len(text.split()) for text in group])
            total = np.concatenate([[0], np.cumsum(model.word_scores(group))])
            ends = np.cumsum(size)
            sizes.append(size)
            sums.append(total[ends] - total[ends - size])
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])),
                                           pa.array(np.concatenate([np.zeros(0), *sums]))], ["n_words", "log_likelihood"])

    return score(text_bytes(text))
