"""A long-running ranking job that checkpoints each iteration and resumes after an interruption."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from linkloom.filesystem import HadoopPath, require_new_paths
from linkloom.graph import edge_counts
from linkloom.operators import power
from linkloom.operators.vectors import l2_normalize
from linkloom.plans.matrix import SparseMatrix, open_matrix
from linkloom.sources.score_files import write_score_pairs
from linkloom.sources.tables import SCORE_SCHEMA
from linkloom.sources.versioned import VersionedTable
from linkloom.validation import require_integer, require_path

_log = logging.getLogger(__name__)


class StateMismatchError(ValueError):
    """Raised when the saved state belongs to a run with different edges or parameters."""


def run_resumable_ranking(
    edges: DataFrame,
    state_path: str,
    output_path: str,
    iterations: int = 10,
    stop_after: int | None = None,
) -> bool:
    """Run HITS with checkpoints under ``state_path`` and write the final score pairs to ``output_path``.

    ``stop_after`` pauses once that iteration is checkpointed, so a run can span multiple invocations.
    Returns whether the output is complete. Rerunning a completed job changes nothing.
    """
    spark = edges.sparkSession
    require_integer("iterations", iterations, minimum=1)
    require_path("state", state_path)
    require_path("output", output_path)
    if stop_after is not None:
        require_integer("stop_after", stop_after)
    checkpoints = VersionedTable(spark, f"{state_path}/scores", SCORE_SCHEMA)
    if not checkpoints.has(iterations):
        require_new_paths(spark, output=output_path)

    last_iteration = iterations if stop_after is None else min(stop_after, iterations)
    with open_matrix(edge_counts(edges)) as matrix:
        _write_or_validate_run_metadata(f"{state_path}/run", matrix, iterations)
        for iteration in range((checkpoints.version() or 0) + 1, last_iteration + 1):
            scores = (
                checkpoints.read()
                if iteration > 1
                else power.init_degree_scores(matrix)
            )
            checkpoints.publish(power.advance(matrix, scores), iteration)
            _log.info("saved iteration %d of %d", iteration, iterations)

    if not checkpoints.has(iterations):
        return False
    target = HadoopPath(spark, output_path)
    if not target.exists():
        # Stage the output and rename it once complete, so an interrupted write is also resumable.
        staging_path = f"{target}.{uuid.uuid4().hex}.draft"
        write_score_pairs(l2_normalize(checkpoints.read(), "authority"), staging_path)
        HadoopPath(spark, staging_path).move_to(target)
    return True


def _write_or_validate_run_metadata(
    folder: str, matrix: SparseMatrix, iterations: int
) -> None:
    """Write the metadata for a new run, or validate it against the stored metadata when resuming."""
    metadata_table = VersionedTable(
        matrix.spark, folder, "iterations int, cells bigint, checksum bigint"
    )
    run_metadata = matrix.cells.selectExpr(
        f"{iterations} AS iterations",
        "count(*) AS cells",
        "bit_xor(xxhash64(src, dst, weight)) AS checksum",
    )
    if (
        not metadata_table.publish(run_metadata, 0)
        and metadata_table.read().first() != run_metadata.first()
    ):
        raise StateMismatchError(f"{folder} was saved for other edges or parameters")
