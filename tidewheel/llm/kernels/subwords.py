"""A classifier over averaged subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017)."""

from __future__ import annotations

import pickle
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewheel.llm.kernels.arrays import (
    Batches,
    mark_run_starts,
    offsets_to_run_ids,
    release_memory,
    compute_slice_bounds,
)
from tidewheel.llm.kernels.text import (
    to_code_points,
    add_boundary_markers,
    hash_ngrams,
    split_words,
)

SUBWORD_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20
# The step sizes of the embeddings and of the linear layer.
EMBEDDING_LEARNING_RATE = 0.1
LAYER_LEARNING_RATE = 0.1
# How many evenly divided uses an n-gram is credited with before its real ones are compared.
PRIOR_COUNT = 40
# N-grams outnumber words forty to one, so they are handled for this many words at a time.
_WORD_BATCH_SIZE = 4096
# What is stripped from both ends of a word.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


class SubwordBags:
    """The hashed character n-grams of the words of some texts.

    Texts point to distinct words and words to their n-grams, so a word's n-grams are looked up only
    once, however often it occurs.
    """

    def __init__(self, texts: pa.Array) -> None:
        parts = [
            _count_words(texts[part], part.start)
            for part in compute_slice_bounds(texts)
        ]
        uses = pa.concat_tables(parts or [_count_words(texts, 0)])
        words = uses["word"].combine_chunks()
        self._texts = uses["text"].to_numpy()
        self._words = words.indices.to_numpy()
        self._n_texts = len(texts)
        self._n_words = len(words.dictionary)
        self._n_buckets = 2**BUCKET_BITS
        starts = range(0, self._n_words, _WORD_BATCH_SIZE)
        self._grams = {
            at: _hash_subwords(words.dictionary[at : at + _WORD_BATCH_SIZE])
            for at in starts
        }

        counts = uses["count"].to_numpy()
        n_grams = self._by_word(np.broadcast_to(1.0, self._n_buckets))
        bag_sizes = np.bincount(
            self._texts, counts * n_grams[self._words], self._n_texts
        )
        self._shares = counts / np.maximum(bag_sizes, 1)[self._texts]
        self.is_empty = bag_sizes == 0

    def renumber_buckets(self) -> np.ndarray:
        """Number the buckets in use from 0 on, and return what they were before."""
        is_used = self._by_bucket(self._shares) > 0
        numbers, self._n_buckets = np.cumsum(is_used) - 1, is_used.sum()
        for _, buckets in self._grams.values():
            buckets[:] = numbers[buckets]
        return np.flatnonzero(is_used)

    def average(self, by_bucket: np.ndarray) -> np.ndarray:
        """Return for each text the mean of a value over its bag."""
        by_use = self._by_word(by_bucket)[self._words]
        return np.bincount(self._texts, self._shares * by_use, self._n_texts)

    def spread(self, by_text: np.ndarray) -> np.ndarray:
        """Hand each text's value out to the buckets of its bag: the transpose of ``average``."""
        return self._by_bucket(self._shares * by_text[self._texts])

    def count_uses(self, is_chosen: np.ndarray) -> np.ndarray:
        """Count for each bucket the distinct words that have it, in each of the chosen texts."""
        return self._by_bucket(is_chosen[self._texts])

    def _by_word(self, by_bucket: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._n_words)
        for first_word, (words, buckets) in self._grams.items():
            own = np.bincount(words, by_bucket[buckets])
            sums[first_word : first_word + len(own)] = own
        return sums

    def _by_bucket(self, by_use: np.ndarray) -> np.ndarray:
        by_word = np.bincount(self._words, by_use, self._n_words)
        sums = np.zeros(self._n_buckets)
        for first_word, (words, buckets) in self._grams.items():
            np.add.at(sums, buckets, by_word[first_word:][words])
        return sums


def _count_words(texts: pa.Array, first_number: int) -> pa.Table:
    """Return the number of each ``text`` with each normalised ``word`` in it and its ``count``."""
    tokens, ids, offsets = split_words(texts)
    words = pc.utf8_trim(pc.utf8_lower(tokens), _PUNCTUATION).dictionary_encode()
    uses = np.sort(
        offsets_to_run_ids(offsets).astype(np.int64) << 32
        | words.indices.to_numpy()[ids]
    )
    firsts = np.flatnonzero(mark_run_starts(uses))
    return pa.table(
        {
            "text": (uses[firsts] >> 32).astype(np.int32) + first_number,
            "word": pa.DictionaryArray.from_arrays(
                uses[firsts].astype(np.int32), words.dictionary
            ),
            "count": np.diff(firsts, append=len(uses)).astype(np.int32),
        }
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and the bucket of each n-gram."""
    spelled = to_code_points(add_boundary_markers(words, "<", ">"))
    owners, buckets = hash_ngrams(*spelled, SUBWORD_SIZES, BUCKET_BITS)
    return owners.astype(np.uint16), buckets


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax over two labels, on the mean embedding of a text's n-grams.

    Attributes:
        buckets: the buckets that were seen in training. Any other has the zero vector.
        embeddings: one row for each of them.
        weights: the linear layer, with one column for each label.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def compact(self) -> SubwordClassifier:
        """Return a model with the same scores, whose embeddings are just each bucket's log odds."""
        log_odds = self.scorer().log_odds[self.buckets, None]
        buckets = self.buckets.astype(np.int32)
        weights = np.array([[0.0, 1.0]])
        return SubwordClassifier(buckets, log_odds, weights, self.bias)

    def scorer(self) -> Scorer:
        """Multiply the linear layer into the embeddings, which commutes with averaging them."""
        log_odds = np.zeros(2**BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.embeddings @ _logit_difference(self.weights)
        return Scorer(log_odds, float(_logit_difference(self.bias)))


@dataclass(frozen=True)
class Scorer:
    """All that a task needs of a :class:`SubwordClassifier`: one number for each bucket."""

    log_odds: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 if it has no word."""
        scores = np.zeros(len(texts))
        for part in compute_slice_bounds(texts):
            bags = SubwordBags(texts[part])
            scores[part] = (
                _sigmoid(bags.average(self.log_odds) + self.bias) * ~bags.is_empty
            )
        return scores


def train(
    texts: pa.Array, is_positive: np.ndarray, dimensions: int, steps: int, seed: int
) -> SubwordClassifier:
    """Fit the embeddings and the linear layer jointly, by Adam on the cross-entropy.

    Both labels weigh the same in the loss, however rare one of them is.
    """
    bags = SubwordBags(texts)
    seen = bags.renumber_buckets()
    model = SubwordClassifier(
        buckets=seen,
        embeddings=np.zeros((len(seen), dimensions), np.float32),
        weights=np.random.default_rng(seed).normal(size=(dimensions, 2)),
        bias=np.zeros(2),
    )
    n_positive = int(is_positive.sum())
    if n_positive in (0, len(texts)) or not len(seen):
        model.bias[int(2 * n_positive > len(texts))] = np.log(len(texts) + 2)
        return model

    importance = 0.5 / np.where(is_positive, n_positive, len(texts) - n_positive)
    pace = EMBEDDING_LEARNING_RATE * _compute_learning_rate_scales(bags, is_positive)[
        :, None
    ].astype(np.float32)
    embeddings = _Adam(model.embeddings, pace)
    weights = _Adam(model.weights, LAYER_LEARNING_RATE)
    bias = _Adam(model.bias, LAYER_LEARNING_RATE)
    signs = np.array([-1.0, 1.0])
    for _ in range(steps):
        direction = _logit_difference(model.weights).astype(np.float32)
        log_odds = bags.average(model.embeddings @ direction) + _logit_difference(
            model.bias
        )
        errors = importance * (_sigmoid(log_odds) - is_positive)
        by_bucket = bags.spread(errors).astype(np.float32)
        weights.step(np.outer(by_bucket @ model.embeddings, signs))
        embeddings.step(np.outer(by_bucket, direction))
        bias.step(errors.sum() * signs)
    return model


def pickled_model(
    batches: Batches, dimensions: int, steps: int, seed: int, compact: bool
) -> Batches:
    """Train on a task's ``text`` and ``label``, if it has any, and emit the model's arrays."""
    if parts := list(batches):
        order = [("draw", "ascending"), ("label", "ascending")]
        sample = pa.concat_batches(parts).sort_by(order)
        is_positive = sample["label"].to_numpy(zero_copy_only=False)
        model = train(sample["text"], is_positive, dimensions, steps, seed)
        if compact:
            model = model.compact()
        del parts, sample
        release_memory()
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})


def _compute_learning_rate_scales(
    bags: SubwordBags, is_positive: np.ndarray
) -> np.ndarray:
    """Return how fast each embedding may move: the squared log ratio of its uses under the labels.

    A few words make a long text toxic. At one pace for all, the many n-grams that are merely rare
    would memorise the sample before those few stand out (compare Wang and Manning, 2012).
    """
    positive = bags.count_uses(is_positive)
    negative = bags.count_uses(~is_positive)
    share = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    ratio = (positive / share + PRIOR_COUNT) / (negative / (1 - share) + PRIOR_COUNT)
    return np.log(ratio) ** 2


class _Adam:
    """Updates an array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, rate: float | np.ndarray) -> None:
        self._values = values
        self._rate = rate
        self._n_steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        unbiased = (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        self._values -= (
            self._rate * unbiased * self._mean / (np.sqrt(self._square) + 1e-15)
        )


def _logit_difference(by_label: np.ndarray) -> np.ndarray:
    """A softmax over two labels depends only on the difference between their logits."""
    return by_label[..., 1] - by_label[..., 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
