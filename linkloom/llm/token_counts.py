"""Count tokens exactly while running byte-pair encoding (BPE) on as little text as possible.

A vocabulary entry does not always encode to itself, because other merges may take priority. Each entry
is therefore encoded once before the job, and only those that yield a single token are kept. Tasks count
matching pre-tokens as one token, and encode each remaining distinct pre-token once per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from linkloom.llm.arrays import lengths_to_offsets, chunk_by_size
from linkloom.llm.pieces import PieceModel
from linkloom.llm.rows import add_computed_columns, text_or_empty

_BATCH_BYTES = 2**23
_MERGE_BATCH_BYTES = 2**16
# Pre-tokens are already normalized, so encoding must not add or trim spaces. Appended to a serialized model,
# this protobuf message overrides normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x04\x18\x00\x20\x00"


class TokenCounter:
    """Token counter for a model; ``whole`` holds the vocabulary entries verified to encode as a single token."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._merger = SentencePieceProcessor(
            model_proto=model.processor.serialized_model_proto()
            + _IDENTITY_NORMALIZER_SPEC
        )
        vocabulary = model.spellings.take(model.ordinary_ids)
        self.whole = vocabulary.filter(self._merged_lengths(vocabulary) == 1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens = self._model.pre_tokens(texts)
        unmatched = np.flatnonzero(
            ~pc.is_in(pre_tokens.spellings, self.whole).to_numpy(zero_copy_only=False)
        )
        token_counts = np.ones(len(pre_tokens.spellings), np.int64)
        token_counts[unmatched] = self._merged_lengths(
            pre_tokens.spellings.take(unmatched)
        )
        return np.diff(
            lengths_to_offsets(token_counts[pre_tokens.uses])[pre_tokens.bounds]
        )

    def _merged_lengths(self, strings: pa.Array) -> np.ndarray:
        token_counts = np.empty(len(strings), np.int64)
        for chunk in chunk_by_size(strings, _MERGE_BATCH_BYTES):
            token_counts[chunk] = list(
                map(len, self._merger.encode(strings[chunk].to_pylist(), num_threads=1))
            )
        return token_counts


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of each full ``text``, excluding BOS and EOS tokens.

    See :class:`PieceModel` for ``model_path``. Null and empty texts have 0 tokens, and strings such as
    ``<s>`` are treated as plain text. There is no length limit. All rows are preserved, including duplicates,
    and empty input returns no rows. An existing ``n_tokens`` column is overwritten; others are preserved.
    """
    counter = TokenCounter(PieceModel(model_path))
    return add_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [counter.count(texts)],
        "n_tokens bigint",
        _BATCH_BYTES,
    )
