"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tonearm.llm.tasks import apply_in_batches, sanitize_text
from tonearm.llm.terms import SparseRows, count_ngrams
from tonearm.llm.training import Ftrl, LabelledSample, shuffled_epochs, sigmoid


@dataclass(frozen=True)
class QualityParameters:
    """Hyperparameters for the quality classifier.

    N-grams of up to ``longest`` terms are hashed into ``2 ** bits`` buckets. See ``Ftrl`` for the
    optimiser parameters.
    """

    bits: int = 20
    longest: int = 2
    epochs: int = 3
    rate: float = 20.0
    damping: float = 1.0
    l1: float = 0.1
    l2: float = 0.01
    seed: int = 42

    def features(self, texts: pa.Array) -> SparseRows:
        """Return square roots of relative n-gram frequencies: unit vectors at any text length."""
        counts = count_ngrams(texts, self.bits, self.longest, symbols=True)
        totals = counts.per_entry(counts.row_sums(counts.values).astype(np.float32))
        return replace(counts, values=np.sqrt(counts.values / totals))


@dataclass(frozen=True)
class QualityModel:
    parameters: QualityParameters
    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, sample: LabelledSample, parameters: QualityParameters = QualityParameters()
    ) -> QualityModel:
        """Train on ``sample``, one example at a time. With an empty sample, every score is 0.5."""
        params = parameters
        weight_optimizer = Ftrl(
            1 << params.bits, params.rate, params.damping, params.l1, params.l2
        )
        bias_optimizer = Ftrl(1, rate=0.5, damping=1.0, l1=0.0, l2=0.0)
        examples = sample.examples(params.features)
        for indices, values, label in shuffled_epochs(
            examples, params.epochs, params.seed
        ):
            bias = bias_optimizer.weights()
            weights = weight_optimizer.weights(indices)
            error = sigmoid(bias + weights @ values) - label
            bias_optimizer.update(slice(None), bias, error)
            weight_optimizer.update(indices, weights, error * values)
        return cls(
            params,
            float(bias_optimizer.weights()[0]),
            weight_optimizer.weights().astype(np.float32),
        )

    def score(self, text: str | Column = "text") -> Column:
        """Predict the probability of label 1 for the full ``text``, using a sparse dot product.

        The score depends only on the text, so identical texts score the same and other columns
        can't conflict. Null or empty text is scored using only the bias. No shuffle is needed.
        """
        return apply_in_batches(self.probabilities, "double", sanitize_text(text))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.bias + self.parameters.features(texts).dot(self.weights))
        )
