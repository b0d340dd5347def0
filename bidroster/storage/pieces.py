"""A folder of individually replaceable segments, with atomic commits through a manifest."""

import json
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from bidroster.storage import files
from bidroster.validation import require_non_blank

# Maps each segment name to its folder, relative to the store root. None marks a deleted segment (a tombstone).
Manifest = dict[str, str | None]


class PieceStore:
    """New segments are written alongside the live ones and become visible only when a new manifest lists them.

    A writer that fails before committing therefore leaves the store unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_non_blank(path=path)
        self.spark = spark
        self._path = files.qualify_path(spark, path)
        self._made: list[files.ManagedFolder] = []

    def new_folder(self) -> str:
        """Create an empty folder for new segments and return its path. Each segment must be a direct subfolder."""
        self._made.append(files.ManagedFolder(self.spark, self._path, "pieces"))
        return self._made[-1].path

    def pieces(self) -> dict[str, str | None]:
        """Return the full path of each live segment by name, with None for deleted segments."""
        return {
            name: folder and f"{self._path}/{folder}"
            for name, folder in self._newest()[1].items()
        }

    def commit(self, changes: dict[str, str | None]) -> None:
        """Atomically point the named segments to their new paths. A path of None marks the segment as deleted."""
        if changes:
            version, manifest = self._newest()
            manifest |= {
                name: path and path.removeprefix(f"{self._path}/")
                for name, path in changes.items()
            }
            files.write_bytes(
                self.spark,
                self._manifest_file(version + 1),
                json.dumps(manifest).encode(),
            )

    def remove_replaced(self) -> list[str]:
        """Delete unreferenced segments written by this instance. Call after readers of older manifests have finished.

        Unreferenced segments from other runs are never deleted. Their paths are returned for the owner to clean up.
        """
        live_paths = set(self.pieces().values())
        self._made = [folder for folder in self._made if folder.keep_only(live_paths)]
        return [
            path
            for path in files.list_folders(self.spark, self._path, "pieces-*/*")
            if path not in live_paths
        ]

    def _newest(self) -> tuple[int, Manifest]:
        manifest_paths = files.matching(self.spark, self._path, "manifests/*.json")
        version = max(
            (int(PurePosixPath(path).stem) for path in manifest_paths), default=0
        )
        return version, (
            json.loads(files.read_bytes(self.spark, self._manifest_file(version)))
            if version
            else {}
        )

    def _manifest_file(self, version: int) -> str:
        return f"{self._path}/manifests/{version}.json"
