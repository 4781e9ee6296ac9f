"""Estimate a document's language mixture from its n-gram likelihoods (based on Lui, Lau and Baldwin, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_INITIAL_WEIGHT = 1e-3
_ROUNDING_TOLERANCE = 1e-12


class MixtureFit(NamedTuple):
    """The per-language weights and log-likelihood of a fitted mixture."""

    shares: np.ndarray
    log_likelihood: float


@dataclass(frozen=True)
class NgramCounts:
    """Counts of distinct n-grams and their strictly positive likelihoods, with one row per language."""

    counts: np.ndarray
    likelihoods: np.ndarray

    def fit(
        self,
        languages: list[int],
        initial_fit: MixtureFit,
        threshold: float,
        tolerance: float,
    ) -> MixtureFit | None:
        """Fit a mixture by expectation-maximisation. Return None unless its log-likelihood exceeds ``threshold``.

        The log-likelihood is concave, so the largest multiplicative weight update bounds the remaining
        improvement. Iteration stops when that bound is within ``tolerance`` or ``threshold`` cannot be exceeded.
        """
        likelihoods = self.likelihoods[languages]
        total = self.counts.sum()
        weights = initial_fit.shares[languages] + _INITIAL_WEIGHT
        weights /= weights.sum()
        while True:
            marginals = weights @ likelihoods
            log_likelihood = self.counts @ np.log(marginals)
            factors = likelihoods @ (self.counts / marginals) / total
            max_gain = total * (math.log(factors.max()) - _ROUNDING_TOLERANCE)
            if log_likelihood + (max_gain if max_gain > tolerance else 0) <= threshold:
                return None
            if max_gain <= tolerance:
                return MixtureFit(
                    np.bincount(languages, weights, len(self.likelihoods)),
                    log_likelihood,
                )
            weights *= factors

    def select(
        self, monolingual_fit: MixtureFit, penalty: float, tolerance: float
    ) -> MixtureFit:
        """Select the mixture with the highest log-likelihood after subtracting ``penalty`` per language.

        Starting from the best monolingual fit, forward selection tries languages by descending weight in the
        full mixture. Backward elimination then removes any that later additions have made redundant.
        """
        full_fit = self.fit(
            list(range(len(self.likelihoods))),
            monolingual_fit,
            monolingual_fit.log_likelihood + penalty,
            tolerance,
        )
        if full_fit is None:
            return monolingual_fit
        best_fit, selected = monolingual_fit, [int(monolingual_fit.shares.argmax())]
        for language in np.argsort(-full_fit.shares, kind="stable").tolist():
            threshold = best_fit.log_likelihood + penalty
            if language not in selected and full_fit.log_likelihood > threshold:
                if expanded_fit := self.fit(
                    [*selected, language], full_fit, threshold, tolerance
                ):
                    best_fit, selected = expanded_fit, [*selected, language]
        for language in selected[:-1]:
            others = [other for other in selected if other != language]
            if len(others) > 1 and (
                reduced_fit := self.fit(
                    others, best_fit, best_fit.log_likelihood - penalty, tolerance
                )
            ):
                best_fit, selected = reduced_fit, others
        return best_fit
