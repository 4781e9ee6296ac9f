"""Data augmentation that makes a classifier robust to insults obfuscated to evade word filters.

Labelled data rarely contains enough misspellings to learn from. Generating them from known insults teaches
the model that invariance through virtual examples (Schölkopf, Burges and Vapnik, 1996).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from random import Random

from linkloom.llm.string_kernel import UNKNOWN_LETTER

# Misspellings of shorter words cannot be distinguished from unrelated words.
_MIN_LETTERS = 4
_MAX_WEIGHT_FRACTION = 0.01


def generate_misspellings(insults: Counter[str]) -> Counter[str]:
    """Generate weighted variants of each insult by deleting one interior letter or inserting one or two."""
    return _build_weighted_variants(insults, _spelling_variants)


def generate_fragments(insults: Counter[str]) -> Counter[str]:
    """Generate weighted negatives: prefixes and suffixes under two thirds of an insult, like "half" from "halfwit"."""

    def get_affixes(word: str) -> list[str]:
        lengths = range(_MIN_LETTERS, math.ceil(2 * len(word) / 3))
        return [
            affix
            for length in lengths
            for affix in (word[:length], word[-length:])
            if affix not in insults
        ]

    return _build_weighted_variants(insults, get_affixes)


def _build_weighted_variants(
    insults: Counter[str], generate_variants: Callable[[str], list[str]]
) -> Counter[str]:
    """Generate variants of each insult and split a weight of ``count - 1`` evenly among them.

    Each weight is capped at 1 plus a small fraction of the insult's count, so real examples quickly outweigh it.
    """
    weights = Counter()
    for insult, count in insults.items():
        variants = (
            generate_variants(insult)
            if len(insult) >= _MIN_LETTERS and count > 1
            else []
        )
        for variant in variants:
            weights[variant] = min(
                weights[variant] + (count - 1) / len(variants),
                1 + _MAX_WEIGHT_FRACTION * count,
            )
    return weights


def _spelling_variants(word: str) -> list[str]:
    rng = Random(word)

    def insert_unknown(spelling: str, position: int) -> str:
        return spelling[:position] + UNKNOWN_LETTER + spelling[position:]

    deletions = [
        word[:position] + word[position + 1 :] for position in range(1, len(word) - 1)
    ]
    insertions = [insert_unknown(word, position) for position in range(1, len(word))]
    return [
        *deletions,
        *insertions,
        *(
            insert_unknown(spelling, rng.randrange(1, len(spelling)))
            for spelling in insertions
        ),
    ]
