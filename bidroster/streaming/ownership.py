"""Ownership markers that tie a job's output folders to its checkpoint.

An output folder skips batch IDs it has already stored, and a new checkpoint restarts at batch 0. Reusing an old folder
with a new checkpoint would silently drop the first batches, so that combination is rejected.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from bidroster.storage import files

_MARKER_PREFIX = "_stream-"


class OutputOwnershipError(ValueError):
    """An output folder holds the results of another checkpoint."""


def validate_output_ownership(
    spark: SparkSession, checkpoint: str, output_paths: Sequence[str]
) -> None:
    """Raise `OutputOwnershipError` unless each folder is unused or was written under this checkpoint. Read-only."""
    for folder in output_paths:
        if marker := _find_marker(spark, folder):
            has_other_owner = marker != _find_marker(spark, checkpoint)
        else:
            is_new_checkpoint = not files.exists(spark, f"{checkpoint}/offsets")
            has_other_owner = is_new_checkpoint and files.matching(
                spark, folder, "{batch=*,*/batch=*}"
            )
        if has_other_owner:
            raise OutputOwnershipError(
                f"{folder} was written under another checkpoint than {checkpoint}; name that one, or a new folder"
            )


def write_ownership_markers(
    spark: SparkSession, checkpoint: str, output_paths: Sequence[str]
) -> None:
    """Write the same marker file to the checkpoint and to each output folder."""
    marker = _find_marker(spark, checkpoint) or f"{_MARKER_PREFIX}{uuid4().hex}"
    for folder in (checkpoint, *output_paths):
        files.touch(spark, f"{folder}/{marker}")


def _find_marker(spark: SparkSession, folder: str) -> str | None:
    return next(
        (
            path.rpartition("/")[2]
            for path in files.matching(spark, folder, f"{_MARKER_PREFIX}*")
        ),
        None,
    )
