"""Size-limited sampling of labelled documents, and training utilities for the text classifiers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.ragged import batch_slices
from tonearm.llm.tasks import BATCH_BYTES, as_column, row_sizes, sanitize_text
from tonearm.llm.terms import SparseRows
from tonearm.operators.sampling import capped_sample
from tonearm.session import materialize


class Example(NamedTuple):
    columns: np.ndarray
    values: np.ndarray
    label: float


@dataclass(frozen=True)
class LabelledSample:
    """Distinct texts, each with the mean of its labels."""

    texts: pa.Array
    labels: np.ndarray

    def examples(self, featurize: Callable[[pa.Array], SparseRows]) -> list[Example]:
        examples = []
        for batch_slice in batch_slices(row_sizes(self.texts), BATCH_BYTES):
            features = featurize(self.texts[batch_slice])
            examples += [
                Example(*features[i], label)
                for i, label in enumerate(self.labels[batch_slice])
            ]
        return examples


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    doc_id: str = "doc_id",
    text: str | Column = "text",
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
    seed: int = 42,
) -> LabelledSample:
    """Sample up to ``max_rows`` untruncated labelled texts, totalling at most ``max_bytes``.

    Texts are selected in the order of a hash seeded with ``seed``, so the sample is independent of
    ids and partitioning, and duplicate texts count once. Rows with a null id, or a label that is
    null or outside [0, 1], are treated as unlabelled. Null text is treated as empty. Only the
    sampled texts are shuffled.
    """
    clean_text = sanitize_text(text)
    texts = docs.select(
        as_column(doc_id).alias("id"),
        F.xxhash64(clean_text).alias("draw"),
        clean_text.alias("text"),
    )
    targets = labels.select(
        as_column(doc_id).alias("id"), as_column(label).cast("double").alias("y")
    )
    candidates = (
        texts.select("id", "draw", F.octet_length("text").alias("bytes"))
        .join(targets.filter(F.col("y").between(0, 1)), "id")
        .groupBy("draw")
        .agg(F.max("bytes").alias("bytes"), F.avg("y").alias("y"))
        .filter(F.col("bytes") <= max_bytes)
    )
    row_limited = capped_sample(
        materialize(candidates), "draw", max_rows, seed
    ).toArrow()
    sampled = row_limited.filter(
        np.cumsum(row_limited["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    if not len(sampled):
        return LabelledSample(pa.array([], pa.string()), np.empty(0))
    sampled_labels = F.broadcast(
        docs.sparkSession.createDataFrame(sampled.select(["draw", "y"]))
    )
    rows = (
        texts.drop("id")
        .join(sampled_labels, "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return LabelledSample(rows["text"].combine_chunks(), rows["y"].to_numpy())


def shuffled_epochs(
    examples: list[Example], epochs: int, seed: int
) -> Iterator[Example]:
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        yield from (examples[i] for i in rng.permutation(len(examples)))


def sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Ftrl:
    """FTRL-Proximal optimizer for sparse weights (McMahan et al., 2013).

    Each weight minimizes the sum of an accumulated gradient term, quadratic proximal terms around
    its past values, and L1 and L2 penalties. It is exactly zero while the magnitude of its adjusted
    gradient sum (the paper's z) is below ``l1``. ``rate`` and ``damping`` are the paper's alpha and
    beta.
    """

    def __init__(self, size: int, rate: float, damping: float, l1: float, l2: float):
        self._rate = rate
        self._damping = damping
        self._l1 = l1
        self._l2 = l2
        self._pull = np.zeros(size)
        self._scale = np.zeros(size)

    def weights(self, columns: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self._pull[columns]
        denominator = (self._damping + self._scale[columns]) / self._rate + self._l2
        return (z.clip(-self._l1, self._l1) - z) / denominator

    def update(
        self, columns: np.ndarray | slice, weights: np.ndarray, gradient
    ) -> None:
        """Apply the ``gradient`` at the current ``weights``. ``columns`` must be distinct."""
        old_norm = self._scale[columns]
        new_norm = np.sqrt(old_norm * old_norm + gradient * gradient)
        self._pull[columns] += gradient - (new_norm - old_norm) / self._rate * weights
        self._scale[columns] = new_norm
