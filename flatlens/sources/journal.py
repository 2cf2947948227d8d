"""Storage for small amounts of job state, with atomic updates."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from flatlens.sources import files


@dataclass(frozen=True)
class Journal:
    """Stores job state as versioned JSON files; the highest version is current. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        """Return the most recently recorded state, or None if there is none."""
        version = self._last_number()
        return files.read_json(self.spark, self._path(version)) if version else None

    def record(self, state: dict) -> str:
        """Write ``state`` as the next version and return its file path."""
        path = self._path(self._last_number() + 1)
        files.create_json(self.spark, path, state)
        return path

    def _last_number(self) -> int:
        names = files.list_entry_names(self.spark, self.folder)
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _path(self, version: int) -> str:
        return files.join(self.folder, f"{version:012d}.json")
