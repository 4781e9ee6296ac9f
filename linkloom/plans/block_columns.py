"""A dense basis V and its images A^T A V, stored in the blocks of a packed matrix A."""

from __future__ import annotations

import numpy as np

from linkloom.plans.block_arrays import Block, Values, multiply_in_batches
from linkloom.plans.blocks import BlockMatrix, PackedVectors, merge_checkpoints

# Maximum norm of a stored column, chosen to stay well within the float16 range.
_STORED_COLUMN_NORM = 2.0**14


class BlockColumns:
    """An incrementally built basis whose checkpointed columns are never reshuffled.

    Any direction can extend a basis, so rounding a column to float16 before computing its image loses
    no accuracy. Images are shuffled and stored in the given ``precision``. Coefficient matrices have one
    row per basis column, followed by one row per image.
    """

    def __init__(self, blocks: BlockMatrix, precision: type[np.floating]) -> None:
        self.pieces: list[PackedVectors] = []
        self._blocks = blocks
        self._precision = precision
        self._units = np.empty(0)

    def start(self, width: int) -> None:
        """Add ``width`` random columns, weighted by the square root of each vertex's in-degree."""

        def generate_random_columns(block: Block) -> Values:
            rng = np.random.default_rng(block.label)
            weights = np.sqrt(block.array("in_degree"))
            return {
                str(n): (rng.random(len(weights)) - 0.5) * weights for n in range(width)
            }

        degrees = self._blocks.computed(
            lambda block: {"in_degree": block.array("in_degree")}
        )
        [total_degree] = self._blocks.total(
            degrees, lambda values: values["in_degree"].sum(keepdims=True)
        )
        self.extend(
            self._blocks.computed(generate_random_columns),
            np.full(width, np.sqrt(total_degree)),
        )

    def extend(self, new_columns: PackedVectors, norms: np.ndarray) -> None:
        """Append ``new_columns`` to the basis, given upper bounds on their ``norms``."""
        blocks, precision = self._blocks, self._precision
        columns, images = _names(len(self._units), len(norms))
        scales = np.where(norms > 0, norms, 1.0) / _STORED_COLUMN_NORM

        def quantize(values: Values, _: Block) -> Values:
            scaled = (array / scale for array, scale in zip(values.values(), scales))
            return {
                name: array.astype(np.float16) for name, array in zip(columns, scaled)
            }

        src_sums = {image: ("weight", column) for image, column in zip(images, columns)}
        intermediate = blocks.to_src(new_columns.map(quantize), src_sums, keep=columns)
        vectors = blocks.to_dst(
            intermediate,
            {name: ("weight", name) for name in images},
            columns,
            precision,
        )
        vectors = vectors.map(
            lambda values, _: values
            | {name: values[name].astype(precision) for name in images}
        )
        self.pieces.append(blocks.save(vectors))
        self._units = np.append(self._units, scales)

    def restart(self, coefficients: np.ndarray) -> None:
        """Replace the basis and its images with the linear combinations in ``coefficients``, basis columns first."""
        width = coefficients.shape[1] // 2
        columns, images = _names(0, width)
        self.pieces, self._units = [
            self._blocks.save(self.times(coefficients, columns + images))
        ], np.ones(width)

    def times(self, coefficients: np.ndarray, names: list[str]) -> PackedVectors:
        """Multiply the basis and its images by ``coefficients``, labeling the output columns with ``names``."""
        stored_names, coefficients = self._as_saved(coefficients)
        return merge_checkpoints(self.pieces).map(
            lambda values, _: dict(
                zip(
                    names,
                    np.vstack(
                        list(multiply_in_batches(values, stored_names, coefficients))
                    ).T,
                )
            )
        )

    def inner_products(self, coefficients: np.ndarray) -> np.ndarray:
        stored_names, coefficients = self._as_saved(coefficients)
        products = self._blocks.total(
            merge_checkpoints(self.pieces),
            lambda values: sum(
                batch.T @ batch
                for batch in multiply_in_batches(values, stored_names, coefficients)
            ),
        )
        return products.reshape(coefficients.shape[1], -1)

    def _as_saved(self, coefficients: np.ndarray) -> tuple[list[str], np.ndarray]:
        columns, images = _names(0, len(self._units))
        return columns + images, np.tile(self._units, 2)[:, None] * coefficients


def _names(start: int, count: int) -> list[list[str]]:
    return [
        [f"{prefix}{n}" for n in range(start, start + count)]
        for prefix in ("column", "image")
    ]
