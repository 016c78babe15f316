"""Language identification that combines a document's text with its metadata.

By Bayes' rule the posterior probability of a language is proportional to the product of

* the likelihood of the text given that language,
* the likelihood of the page's declared language given that language, and
* the prior of that language on the page's host.

The last two are estimated from the input rows, each of which contributes its text-only
probabilities as a soft vote. Declarations are therefore weighted by their reliability in this
corpus. The prior starts from the corpus-wide distribution and is updated with the votes of the
public suffix, the domain and the host in turn, so small hosts are smoothed towards their parent
levels while large hosts rely on their own votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm import web
from tonearm.llm.lookups import attach
from tonearm.llm.tasks import as_column, apply_in_batches
from tonearm.llm.trigrams import TrigramModel
from tonearm.session import materialize

# Country-code TLDs with one dominant language.
_COUNTRIES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
_COUNTRY_LANGUAGE = {
    code: language for language, codes in _COUNTRIES.items() for code in codes.split()
}

# Priors that the corpus can override: the fraction of declarations that are correct, and the
# fraction of a country's pages assumed to be in its language based on the TLD alone.
_DECLARATION_ACCURACY = 0.9
_COUNTRY_LANGUAGE_PRIOR = 0.7

_HOST_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    *,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
    declared: str | Column | None = None,
    address: str | Column | None = None,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return each row's ``doc_id``, most likely ``language``, ``confidence`` and evidence columns.

    The evidence columns are ``text_language`` (from the text alone), ``declared_language``,
    ``host`` and ``n_letters``. ``address`` is a URL or a plain source name. At each level, the
    parent level's prior is weighted as ``smoothing`` votes.

    Null or missing evidence is ignored, so a text without letters is classified from the remaining
    evidence and casts no vote. A declared language that the model doesn't support counts as
    evidence for ``UNKNOWN_LANGUAGE``. Ties are broken by the model's language order. Every row,
    including duplicates and rows with a null id, votes and gets a result; other columns are not
    read. Texts are scored once, in full, and never shuffled.
    """
    num_languages = len(model.languages)
    null_string = F.lit(None).cast("string")
    scored = docs.select(
        as_column(doc_id).alias("doc_id"),
        model.evidence(text).alias("text"),
        web.language_code(null_string if declared is None else declared).alias(
            "declared"
        ),
        web.extract_host(null_string if address is None else address).alias("host"),
    )
    evidence = materialize(scored.select("doc_id", "text.*", "declared", "host"))
    vote_totals = materialize(
        _votes(evidence)
        .groupBy("host", "declared")
        .agg(_sum_votes("votes", num_languages))
    )
    votes_by_declaration = dict(
        vote_totals.groupBy("declared")
        .agg(_sum_votes("votes", num_languages))
        .collect()
    )
    combiner = _EvidenceCombiner.learn(model.languages, votes_by_declaration, smoothing)
    decision = apply_in_batches(
        combiner.decide,
        "language string, confidence double, text_language string",
        *map(F.col, ["log_likelihood", "n_letters", "declared", "suffix"]),
        *(F.col(f"{level}_votes") for level in _HOST_LEVELS),
        portion_bytes=1 << 16,
    )
    return (
        attach(
            evidence,
            _aggregate_host_votes(vote_totals, num_languages),
            "host",
            spread_by="doc_id",
        )
        .withColumns({"decision": decision, "declared_language": F.col("declared")})
        .select("doc_id", "decision.*", "declared_language", "host", "n_letters")
    )


def _votes(df: DataFrame) -> DataFrame:
    """Add a ``votes`` column of text-only probabilities, or zeros if the text has no letters."""
    odds = F.transform("log_likelihood", lambda x: F.exp(x - F.col("peak")))
    weight = (F.col("n_letters") > 0).cast("double") / F.col("all_odds")
    return (
        df.withColumn("peak", F.array_max("log_likelihood"))
        .withColumn("odds", odds)
        .withColumn("all_odds", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn("votes", F.transform("odds", lambda x: x * weight))
    )


def _sum_votes(votes_col: str, num_languages: int, alias: str = "votes") -> Column:
    return F.array(*(F.sum(F.col(votes_col)[i]) for i in range(num_languages))).alias(
        alias
    )


def _aggregate_host_votes(vote_totals: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    hosts = materialize(
        vote_totals.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(_sum_votes("votes", num_languages, "host_votes"))
        .withColumn("domain", web.extract_domain("host"))
        .withColumn("suffix", web.extract_public_suffix("domain"))
    )
    domains = hosts.groupBy("suffix", "domain").agg(
        _sum_votes("host_votes", num_languages, "domain_votes")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _sum_votes("host_votes", num_languages, "suffix_votes")
    )
    parent_votes = materialize(attach(domains, suffixes, "suffix", spread_by="domain"))
    return materialize(
        attach(hosts.drop("suffix"), parent_votes, "domain", spread_by="host")
    )


@dataclass(frozen=True)
class _EvidenceCombiner:
    """Combines text, declaration and host evidence into a posterior over languages.

    Row ``d`` of ``declaring`` holds the probability that a page in each language declares ``d``.
    """

    languages: tuple[str, ...]
    corpus_votes: np.ndarray
    declaring: np.ndarray
    smoothing: float

    @classmethod
    def learn(
        cls, languages: tuple[str, ...], votes_by_declaration: dict, smoothing: float
    ) -> _EvidenceCombiner:
        num_languages = len(languages)
        votes = np.zeros((num_languages + 1, num_languages))
        for declared, totals in votes_by_declaration.items():
            votes[_get_declaration_index(languages, declared)] += totals
        prior = (
            _DECLARATION_ACCURACY * np.eye(num_languages)
            + (1 - _DECLARATION_ACCURACY) / num_languages
        )
        likelihoods = _normalize_rows((votes[:num_languages] + smoothing * prior).T).T
        return cls(
            languages,
            votes.sum(axis=0),
            np.vstack([likelihoods, np.ones(num_languages)]),
            smoothing,
        )

    def decide(
        self, likelihoods, letter_counts, declared, suffixes, *level_votes: pa.Array
    ) -> pa.Array:
        log_likelihood = self._matrix(likelihoods)
        has_letters = letter_counts.to_numpy() > 0
        text_probs = _normalize_rows(
            np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        )
        prior = self._prior(text_probs * has_letters[:, None], suffixes, level_votes)
        declared_indices = [
            _get_declaration_index(self.languages, code)
            for code in declared.to_pylist()
        ]
        posterior = _normalize_rows(
            text_probs * self.declaring[declared_indices] * prior
        ).round(9)
        labels = np.array(self.languages)
        text_language = pa.array(labels[text_probs.argmax(axis=1)], mask=~has_letters)
        return pa.StructArray.from_arrays(
            [labels[posterior.argmax(axis=1)], posterior.max(axis=1), text_language],
            ["language", "confidence", "text_language"],
        )

    def _prior(
        self,
        own_votes: np.ndarray,
        suffixes: pa.Array,
        level_votes: tuple[pa.Array, ...],
    ):
        """Compute each row's hierarchical prior, excluding the row's own vote.

        Every other vote counts once, at the most specific level it shares with the row.
        """
        suffix, domain, host = (
            self._matrix(level, default=own_votes) for level in level_votes
        )
        prior = _normalize_rows(np.maximum(self.corpus_votes - suffix, 0) + 1)
        tlds = [(name or "").rpartition(".")[2] for name in suffixes.to_pylist()]
        tld_languages = np.array([_COUNTRY_LANGUAGE.get(tld, "") for tld in tlds])
        is_tld_language = tld_languages[:, None] == np.array(self.languages)
        prior = _normalize_rows(
            (1 - _COUNTRY_LANGUAGE_PRIOR) * prior
            + _COUNTRY_LANGUAGE_PRIOR * is_tld_language
        )
        for votes in (suffix - domain, domain - host, host - own_votes):
            prior = _normalize_rows(np.maximum(votes, 0) + self.smoothing * prior)
        return prior

    def _matrix(
        self, list_array: pa.Array, default: np.ndarray | float = 0.0
    ) -> np.ndarray:
        matrix = np.full((len(list_array), len(self.languages)), default)
        is_valid = list_array.is_valid().to_numpy(zero_copy_only=False)
        matrix[is_valid] = (
            list_array.flatten().to_numpy().reshape(-1, len(self.languages))
        )
        return matrix


def _get_declaration_index(languages: tuple[str, ...], code: str | None) -> int:
    """Return the row index for ``code``: known languages first, then unknown, then undeclared."""
    if code in languages:
        return languages.index(code)
    return len(languages) if code is None else len(languages) - 1


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
