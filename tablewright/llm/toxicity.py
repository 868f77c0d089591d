"""Toxicity by weak supervision: many voters, a generative label model, a linear classifier.

A bounded labelled sample yields terms (whole words and word beginnings) that occur in toxic
texts far more often than chance allows. They are dealt to lexicon voters and pattern voters. A
generative model estimates, by expectation maximisation, how often each voter fires on toxic
and on clean texts, and discounts voters that fire together beyond what the classes
explain. Its posterior labels, not the raw ones, train the logistic regression that scores
the corpus. The model is a few thousand term hashes with weights, whatever the corpus size.

Defined results for odd rows: null and empty texts score the classifier's base rate of texts
without any term; without labelled texts of both classes every score is 0; repeated rows
each give a row; an empty table gives no rows; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import labelled_sample
from tablewright.llm.text_arrays import FOLDED_VALUES, LETTERS, prefix_sums, string_hashes, text_chunks, word_bounds

#: Lengths in bytes of the word beginnings that serve as patterns.
BEGINNINGS = (4, 5, 6, 7)
VOTERS_PER_KIND = 12
_FILTER_BITS = 20


def _term_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of every whole word, then of every word beginning of each length."""
    starts, ends, bounds = word_bounds(data, offsets, LETTERS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    sums = prefix_sums(data, FOLDED_VALUES)
    yield rows, string_hashes(sums, starts, ends)
    for n in BEGINNINGS:
        long = ends - starts > n
        # The length is part of the hash, so a beginning never equals a whole word.
        yield rows[long], string_hashes(sums, starts[long], starts[long] + n) + np.uint64(n)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        if not len(self.terms):
            return np.full(n, 1 / (1 + np.exp(-self.intercept)))
        possible = np.zeros(1 << _FILTER_BITS, dtype=bool)
        possible[self.terms & np.uint64((1 << _FILTER_BITS) - 1)] = True
        found = []
        for rows, hashes in _term_hashes(data, offsets):
            hit = np.flatnonzero(possible[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
            at = np.searchsorted(self.terms, hashes[hit]).clip(max=len(self.terms) - 1)
            exact = self.terms[at] == hashes[hit]
            found.append(rows[hit[exact]] * len(self.terms) + at[exact])
        once = np.unique(np.concatenate(found))
        total = np.bincount(once // len(self.terms), self.weights[once % len(self.terms)], n)
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -40, 40)))


def _sample_terms(sample: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, term hash, whether it is a word beginning), each pair once, for a few texts at a time."""
    done = 0
    for batch in sample.select(["text"]).to_batches():
        for part, data, offsets in text_chunks(batch):
            for kind, (row, term) in enumerate(_term_hashes(data, offsets)):
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                new = np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[: len(row)]
                yield row[new] + done, term[new], np.full(new.sum(), kind > 0)
            done += part.num_rows


def _associated_terms(sample: pa.Table, toxic: np.ndarray) -> tuple[np.ndarray, ...]:
    """Presence pairs (row, term index) of terms tied to toxic texts, with the terms' hashes and kinds.

    A term counts if its log-likelihood ratio exceeds what the luckiest of all tested terms reaches.
    The first pass keeps counts per term only, the second the pairs of chosen terms, so the
    driver never holds all pairs.
    """
    terms, counts = np.zeros(0, np.uint64), np.zeros((3, 0))
    for row, term, is_pattern in _sample_terms(sample):
        every, index = np.unique(np.concatenate([terms, term]), return_inverse=True)
        new = np.concatenate([counts, [np.ones(len(term)), toxic[row], is_pattern]], axis=1)
        terms, counts = every, np.stack([np.bincount(index, c, len(every)) for c in new])
    total, in_toxic, patterns = counts
    base, share = toxic.mean(), in_toxic / total
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(in_toxic * np.log(share / base)) + np.nan_to_num((total - in_toxic) * np.log((1 - share) / (1 - base)))
    chosen = (share > max(0.9, base)) & (ratio > np.log(max((total >= 3).sum(), 1)) + 2)
    found, rows, indexes = terms[chosen], [np.zeros(0, int)], [np.zeros(0, int)]
    for row, term, _ in _sample_terms(sample):
        held = np.isin(term, found)
        rows.append(row[held])
        indexes.append(np.searchsorted(found, term[held]))
    return np.concatenate(rows), np.concatenate(indexes), found, patterns[chosen] > 0


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic, given which voters fired on it.

    Each voter has a firing rate per class. Voters that agree beyond the classes share their
    weight: a voter's evidence is divided by its summed excess correlation with all voters.
    """
    p = np.clip(start.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        rate = [(w @ votes + 0.5) / (w.sum() + 1.0) for w in (1 - p, p)]
        rest = votes - np.outer(1 - p, rate[0]) - np.outer(p, rate[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        excess = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(excess, 1.0)
        weight = 1 / excess.sum(axis=1)
        odds = np.log(p.mean() / (1 - p.mean()))
        odds = odds + votes @ (weight * np.log(rate[1] / rate[0])) + (1 - votes) @ (weight * np.log((1 - rate[1]) / (1 - rate[0])))
        p = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return p


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class."""
    sample = labelled_sample(docs, labels, label, per_class)
    toxic = sample["label"].to_numpy().astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -40.0)
    row, term, found, is_pattern = _associated_terms(sample, toxic)
    # Terms are dealt to voters by hash, whole words and beginnings apart.
    voter = (found % np.uint64(VOTERS_PER_KIND)).astype(int) + VOTERS_PER_KIND * is_pattern
    votes = np.zeros((len(toxic), 2 * VOTERS_PER_KIND))
    votes[row, voter[term]] = 1
    target = label_posteriors(votes, toxic)
    weights, intercept = np.zeros(len(found)), 0.0
    often = np.sqrt(np.bincount(term, minlength=len(found)) + 1.0)
    balance = np.where(target > 0.5, 0.5 / target.mean(), 0.5 / (1 - target.mean()))
    for _ in range(400):
        odds = np.bincount(row, weights[term], len(toxic)) + intercept
        error = balance * (target - 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        weights = 0.999 * weights + 0.1 * np.bincount(term, error[row], len(found)) / often
        intercept += 2.0 * error.mean()
    return ToxicityModel(found, weights, float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score``: the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != score]
    position = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch.rename_columns([str(i) for i in range(len(columns))]), str(position)):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.scores(data, offsets))], [*columns, score])

    rows = docs.select(columns).withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(run, rows.withColumn(score, F.lit(0.0)).schema)
