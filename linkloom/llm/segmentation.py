"""Sample distinct SentencePiece segmentations of whole texts, and decode token ids.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of them
without replacement (Kool, van Hoof and Welling, 2019). A* search finds the top k without enumerating the
rest (Maddison, Tarlow and Minka, 2014): its priority queue holds disjoint path sets, each ranked by its
maximum perturbed value, which is sampled top-down. The best path in a set with a common prefix is an
ordinary sample continuing from that prefix, so all texts in a batch complete their next paths together.
"""

from __future__ import annotations

import heapq
import math
from functools import partial
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, unpack_bytes
from linkloom.llm.lattice import END, Lattice, PieceTrie
from linkloom.llm.pieces import PieceModel, PreTokens
from linkloom.llm.rows import add_computed_columns, text_or_empty
from linkloom.validation import require_integer, require_fraction

SAMPLES = 2
ALPHA = 0.5

_CHUNK_BYTES = 2**20
# Beyond this margin in either direction, the inclusion probability matches its asymptote to double precision.
_SAFE_LOG_MARGIN = 40
_SAMPLE_FIELDS = {
    "ids": "array<int>",
    "log_prob": "double",
    "log_inclusion": "double",
    "round_trip": "boolean",
}


def sample_segmentations(
    docs: DataFrame,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    key: str = "doc_id",
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Add ``segmentations``: ``samples`` distinct encodings of each full ``text``, or all if fewer exist.

    An encoding's probability is proportional to the product of its piece probabilities raised to ``alpha``,
    so a lower ``alpha`` gives longer, more varied encodings. Each is a struct of ``ids``, ``log_prob``,
    ``log_inclusion`` (the log-probability of being included in the sample) and ``round_trip`` (whether
    the ids decode to the normalised text). Weighting by ``exp(log_prob - log_inclusion)`` makes sums over
    the samples unbiased. See :class:`PieceModel` for ``model_path``.

    Sampling depends only on ``seed``, the ``key`` column and the text, so duplicate rows and task retries
    get the same results. Null keys are treated like any other key. A null or empty text has one encoding
    with no ids, and there is no length limit. All rows are kept, and empty input gives empty output. An
    existing ``segmentations`` column is overwritten; all others are preserved.
    """
    require_integer("samples", samples, minimum=1)
    require_fraction("alpha", alpha)
    model = PieceModel(model_path)
    sample_batch = partial(
        _sample, model=model, trie=PieceTrie(model, alpha), samples=samples
    )
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _SAMPLE_FIELDS.items()
    )
    row_seed = F.xxhash64(key, F.lit(seed).cast("bigint"))
    return add_computed_columns(
        docs,
        text_or_empty(),
        sample_batch,
        f"segmentations array<struct<{fields}>>",
        _CHUNK_BYTES,
        row_seed,
    )


def decode_ids(
    df: DataFrame, ids_col: str = "ids", model_path: str | None = None
) -> DataFrame:
    """Decode the token id arrays in ``ids_col`` into a ``decoded`` text column, keeping all rows.

    The result is null if the array is null or contains a null or out-of-vocabulary id. BOS and EOS ids are
    skipped, and invalid UTF-8 becomes U+FFFD. An empty array decodes to an empty string, and there is no
    length limit. Duplicate rows decode identically, and empty input gives empty output. An existing
    ``decoded`` column is overwritten; all others are preserved.
    """
    model = PieceModel(model_path)
    return add_computed_columns(
        df,
        F.col(ids_col),
        lambda id_lists: [model.decode(id_lists)],
        "decoded string",
        _CHUNK_BYTES,
    )


class _PathSet(NamedTuple):
    """A set of paths that share the first ``depth`` edges of ``path``, with total log-probability ``log_mass``.

    If ``turn`` is a tuple, the set holds all such paths that continue with its edges. If it is None, the set
    holds all except ``path`` itself. ``log_rests[n]`` is the log-probability of the suffix ``path[n:]``.
    """

    log_mass: float
    path: np.ndarray
    log_rests: np.ndarray
    depth: int
    turn: tuple[int, ...] | None

    @classmethod
    def all_but(
        cls, path: np.ndarray, suffix_log_probs: np.ndarray, depth: int
    ) -> _PathSet:
        remaining_prob = -math.expm1(suffix_log_probs.item(depth))
        prefix_log_prob = suffix_log_probs.item(0) - suffix_log_probs.item(depth)
        return cls(
            (
                prefix_log_prob + math.log(remaining_prob)
                if remaining_prob > 0
                else -math.inf
            ),
            path,
            suffix_log_probs,
            depth,
            None,
        )


class _SegmentationSearch:
    """A* search over one text's segmentations, in descending order of perturbed log-probability."""

    def __init__(self, lattice: Lattice, seed: int) -> None:
        self.found: list[tuple[np.ndarray, float]] = []
        self.random = Random(seed % 2**64)
        self._lattice = lattice
        self._order = count()
        all_paths = _PathSet(0.0, np.empty(0, np.int32), np.zeros(1), 0, ())
        self._queue = [(-self._gumbel(0.0), next(self._order), all_paths)]

    def next_prefix(self) -> np.ndarray | None:
        """Return the prefix edges of the next best segmentation, or None if the search is exhausted."""
        while self._queue and self._queue[0][2].turn is None:
            self._split_best()
        if not self._queue:
            return None
        best = self._queue[0][2]
        return np.concatenate([best.path[: best.depth], np.array(best.turn, np.int32)])

    def accept(self, path: np.ndarray) -> None:
        """Record ``path``, a sampled completion of :meth:`next_prefix`, and enqueue the rest of its set."""
        neg_score, _, best = heapq.heappop(self._queue)
        suffix_log_probs = np.zeros(len(path) + 1)
        self._lattice.log_chance.take(path)[::-1].cumsum(
            out=suffix_log_probs[:-1][::-1]
        )
        self.found.append((path, suffix_log_probs.item(0)))
        self._queue_below(
            -neg_score,
            _PathSet.all_but(path, suffix_log_probs, best.depth + len(best.turn)),
        )

    def log_inclusion(self, log_prob: float) -> float:
        """Return the log-probability that a segmentation's perturbed score exceeds the best unsampled score."""
        margin = log_prob + self._queue[0][0] if self._queue else math.inf
        return (
            margin
            if margin < -_SAFE_LOG_MARGIN
            else math.log(-math.expm1(-math.exp(min(margin, _SAFE_LOG_MARGIN))))
        )

    def _split_best(self) -> None:
        """Split the best set on its next edge. One subset, sampled by probability mass, inherits its score."""
        neg_score, _, (_, path, suffix_log_probs, depth, _) = heapq.heappop(self._queue)
        prefix_log_prob = suffix_log_probs.item(0) - suffix_log_probs.item(depth)
        alternatives = self._lattice.alternatives(path.item(depth))
        subsets = [
            _PathSet(prefix_log_prob + log_prob, path, suffix_log_probs, depth, (edge,))
            for edge, log_prob in alternatives
        ]
        subsets.append(_PathSet.all_but(path, suffix_log_probs, depth + 1))
        best_subset = max(subsets, key=lambda subset: self._gumbel(subset.log_mass))
        heapq.heappush(self._queue, (neg_score, next(self._order), best_subset))
        for subset in subsets:
            if subset is not best_subset:
                self._queue_below(-neg_score, subset)

    def _queue_below(self, upper_bound: float, paths: _PathSet) -> None:
        """Enqueue ``paths``, if non-empty, with a score drawn from a Gumbel truncated at ``upper_bound``."""
        if paths.log_mass > -math.inf:
            untruncated = self._gumbel(paths.log_mass)
            score = min(upper_bound, untruncated) - math.log1p(
                math.exp(-abs(upper_bound - untruncated))
            )
            heapq.heappush(self._queue, (-score, next(self._order), paths))

    def _gumbel(self, location: float) -> float:
        return location - math.log(-math.log(self.random.random() or math.ulp(0)))


def _advance_searches(
    searches: list[_SegmentationSearch], lattice: Lattice, cut: PreTokens
) -> None:
    """Sample the next segmentation for each search that is not exhausted."""
    text_offsets = unpack_bytes(cut.texts)[1]
    resume_offsets = text_offsets[1:].copy()
    resume_nodes = np.full(len(searches), END, np.int32)
    prefixes = [search.next_prefix() for search in searches]
    for text_index, prefix in enumerate(prefixes):
        if prefix is not None:
            resume_offsets[text_index] = (
                text_offsets[text_index] + lattice.length.take(prefix).sum()
            )
            resume_nodes[text_index] = (
                lattice.target[prefix[-1]] if len(prefix) else END
            )
    # Subtract each text's start offset so that its samples do not depend on its position in the batch.
    stream_seeds = np.array(
        [search.random.getrandbits(64) for search in searches], np.uint64
    )
    stream_seeds -= text_offsets[:-1].view(np.uint64)
    text_indices = offsets_to_row_indices(cut.bounds)
    pending_pre_tokens = np.flatnonzero(cut.starts >= resume_offsets[text_indices])
    partial_texts = np.flatnonzero(resume_nodes != END)
    sampled_edges = lattice.walk(
        np.concatenate(
            [resume_nodes[partial_texts], lattice.entry[cut.uses[pending_pre_tokens]]]
        ),
        np.concatenate([resume_offsets[partial_texts], cut.starts[pending_pre_tokens]]),
        stream_seeds[np.concatenate([partial_texts, text_indices[pending_pre_tokens]])],
        text_offsets[-1],
    )
    positions = np.flatnonzero(sampled_edges >= 0)
    suffixes = np.split(
        sampled_edges.take(positions), np.searchsorted(positions, text_offsets[1:-1])
    )
    for search, prefix, suffix in zip(searches, prefixes, suffixes):
        if prefix is not None:
            search.accept(np.concatenate([prefix, suffix]))


def _sample(
    texts: pa.Array, seeds: pa.Array, model: PieceModel, trie: PieceTrie, samples: int
) -> list[pa.Array]:
    pre_tokens = model.pre_tokens(texts)
    lattice = Lattice(pre_tokens.spellings, trie)
    searches = [_SegmentationSearch(lattice, seed) for seed in seeds.to_pylist()]
    for _ in range(samples):
        _advance_searches(searches, lattice, pre_tokens)
    paths, log_probs, log_inclusions = zip(
        *(
            (path, log_prob, search.log_inclusion(log_prob))
            for search in searches
            for path, log_prob in search.found
        )
    )
    sample_offsets = lengths_to_offsets([len(search.found) for search in searches])
    ids = lattice.piece.take(np.concatenate(paths))
    id_offsets = lengths_to_offsets([len(path) for path in paths])
    round_trips = pc.equal(
        model.spell(ids, id_offsets),
        pre_tokens.texts.take(offsets_to_row_indices(sample_offsets)),
    )
    columns = [
        pa.ListArray.from_arrays(id_offsets, ids),
        pa.array(log_probs),
        pa.array(log_inclusions),
        round_trips,
    ]
    return [
        pa.ListArray.from_arrays(
            sample_offsets, pa.StructArray.from_arrays(columns, list(_SAMPLE_FIELDS))
        )
    ]
