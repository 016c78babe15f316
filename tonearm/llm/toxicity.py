"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short vector of latent factors, and every pair of terms in a
text contributes the dot product of their factors. An insult can therefore count when it co-occurs
with the name of a group but not with the name of an object, which a linear model cannot express.
For a text with ``n`` distinct terms::

    margin = bias + sum(w[i]) + sum(dot(v[i], v[j]) for i < j) / n
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tonearm.llm.tasks import apply_in_batches, sanitize_text
from tonearm.llm.terms import SparseRows, count_ngrams
from tonearm.llm.training import Example, Ftrl, LabelledSample, shuffled_epochs, sigmoid

# Rate of clean texts among those containing a toxic term, relative to the overall clean rate.
_EXCEPTION_RATE = 0.1
_SKETCH_HASHES = 4


@dataclass(frozen=True)
class ToxicityParameters:
    """Hyperparameters of the toxicity model.

    Terms are hashed to ``bits`` bits. Those in at least ``factor_min_texts`` texts get ``rank``
    factors. Weights are trained with FTRL and factors with AdaGrad. A ``rank`` of 0 gives a linear
    model.

    ``assumed_share`` is the prior fraction of toxic texts, and ``telling_terms`` the prior fraction
    of terms that indicate toxicity. Their weights start at ``telling_weight`` rather than zero, so
    an insult counts even if it only appears alongside other insults in the training data.
    """

    bits: int = 30
    rank: int = 8
    epochs: int = 3
    rate: float = 2.0
    l1: float = 0.05
    factor_rate: float = 1.0
    factor_decay: float = 0.001
    factor_min_texts: int = 10
    assumed_share: float = 0.1
    telling_terms: float = 0.0005
    telling_weight: float = 3.0
    seed: int = 42

    def features(self, texts: pa.Array) -> SparseRows:
        return count_ngrams(texts, self.bits, longest=1, symbols=False)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine that scores toxicity.

    ``weights`` and ``factors`` have one row for each of the sorted ``hashes``, plus a final zero
    row for out-of-vocabulary terms.
    """

    parameters: ToxicityParameters
    bias: float
    hashes: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: LabelledSample,
        parameters: ToxicityParameters = ToxicityParameters(),
    ) -> ToxicityModel:
        """Train on ``sample``. If it is empty, every score equals ``assumed_share``."""
        examples = sample.examples(parameters.features)
        trainer = _SgdTrainer(examples, parameters)
        for example in shuffled_epochs(examples, parameters.epochs, parameters.seed):
            trainer.step(example)
        return trainer.model()

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that ``text`` is toxic, using all terms regardless of position.

        The score depends only on the text, so identical texts score the same and other columns
        cannot conflict. Null or empty text is scored by the bias. No shuffle is required.
        """
        return apply_in_batches(self.probabilities, "double", sanitize_text(text))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = self.parameters.features(texts)
        term_ids = np.searchsorted(self.hashes, features.columns)
        term_ids[np.append(self.hashes, -1)[term_ids] != features.columns] = len(
            self.hashes
        )
        factors = self.factors[term_ids]
        square_sums = features.row_sums(np.einsum("ij,ij->i", factors, factors))
        interactions = _pairwise_interaction(
            features.row_sums(factors), square_sums, np.diff(features.bounds)
        )
        return pa.array(
            sigmoid(
                self.bias + features.row_sums(self.weights[term_ids]) + interactions
            )
        )


def _pairwise_interaction(factor_sum: np.ndarray, square_sum, n_terms):
    """Compute the interaction term in linear time, from the squared sum minus the sum of squares."""
    return ((factor_sum**2).sum(axis=-1) - square_sum) / (2 * np.maximum(n_terms, 1))


def _votes(hashes: np.ndarray, examples: list[Example]) -> np.ndarray:
    """Return the weighted counts of toxic and clean texts that contain each hash.

    Near-duplicates, which usually have the same smallest hashes, share a total weight of one.
    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """
    sketches = [example.columns[:_SKETCH_HASHES].tobytes() for example in examples]
    sketch_counts = Counter(sketches)
    class_counts = np.zeros((2, len(hashes)))
    for (columns, _, label), sketch in zip(examples, sketches, strict=True):
        increment = np.array([[label], [1 - label]]) / sketch_counts[sketch]
        class_counts[:, np.searchsorted(hashes, columns)] += increment
    return class_counts


def _toxic_term_posterior(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float, prior: float
):
    """Return the posterior probability that each term indicates toxicity rather than is neutral."""
    indicator_precision = 1 - _EXCEPTION_RATE * (1 - base_rate)
    log_likelihood_ratio = n_toxic * np.log(
        indicator_precision / base_rate
    ) + n_clean * np.log(_EXCEPTION_RATE)
    posterior = sigmoid(np.log(prior / (1 - prior)) + log_likelihood_ratio)
    return np.where(log_likelihood_ratio > 0, posterior, 0)


class _SgdTrainer:
    """Stochastic gradient descent state, with one entry per distinct term hash in the examples."""

    def __init__(self, examples: list[Example], parameters: ToxicityParameters):
        self._parameters = parameters
        example_hashes = [example.columns for example in examples] or [
            np.empty(0, np.int32)
        ]
        self._hashes, doc_freqs = np.unique(
            np.concatenate(example_hashes), return_counts=True
        )
        base_rate = np.mean(
            [parameters.assumed_share, *(example.label for example in examples)]
        )
        self._prior = np.log(base_rate / (1 - base_rate))
        self._intercept = Ftrl(1, rate=0.5, damping=1.0, l1=0.0, l2=0.0)

        # Only a few of the hundreds of terms in a toxic text indicate toxicity, so scale each
        # weight by the probability that its term does (based on Wang and Manning, 2012).
        n_toxic, n_clean = _votes(self._hashes, examples)
        self._unit = _toxic_term_posterior(
            n_toxic, n_clean, base_rate, parameters.telling_terms
        )
        self._linear = Ftrl(
            len(doc_freqs), parameters.rate, damping=1.0, l1=parameters.l1, l2=0.0
        )

        self._has_factors = doc_freqs >= parameters.factor_min_texts
        rng = np.random.default_rng(parameters.seed)
        self._factors = 0.1 * rng.standard_normal(
            (len(doc_freqs), parameters.rank), np.float32
        )
        self._factors[~self._has_factors] = 0
        self._gradient_squares = np.full(len(doc_freqs), 0.01)

    def step(self, example: Example) -> None:
        term_ids = np.searchsorted(self._hashes, example.columns)
        factor_ids = term_ids[self._has_factors[term_ids]]
        bias = self._intercept.weights()
        weights = self._linear.weights(term_ids)
        scales = self._unit[term_ids]
        factors = self._factors[factor_ids]
        factor_sum = factors.sum(axis=0)
        interaction = _pairwise_interaction(
            factor_sum, np.vdot(factors, factors), len(term_ids)
        )
        linear = (self._parameters.telling_weight + weights) @ scales
        error = sigmoid(self._prior + bias + linear + interaction) - example.label

        self._intercept.update(slice(None), bias, error)
        self._linear.update(term_ids, weights, error * scales)
        gradient = error / max(len(term_ids), 1) * (factor_sum - factors)
        gradient += self._parameters.factor_decay * factors
        self._gradient_squares[factor_ids] += np.einsum("ij,ij->i", gradient, gradient)
        learning_rates = self._parameters.factor_rate / np.sqrt(
            self._gradient_squares[factor_ids]
        )
        self._factors[factor_ids] = factors - gradient * learning_rates[:, None]

    def model(self) -> ToxicityModel:
        weights = (
            self._parameters.telling_weight + self._linear.weights()
        ) * self._unit
        is_active = (weights != 0) | self._has_factors
        return ToxicityModel(
            self._parameters,
            float(self._prior + self._intercept.weights()[0]),
            self._hashes[is_active],
            np.pad(weights[is_active], (0, 1)),
            np.pad(self._factors[is_active], [(0, 1), (0, 0)]),
        )
