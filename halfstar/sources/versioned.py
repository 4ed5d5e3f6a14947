"""Versioned output directories that failed or retried jobs cannot corrupt.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker exists. Nothing is
renamed, overwritten or deleted, so this also works on object stores. Concurrent writes to a directory are unsupported.

Versions are stored in a two-level hierarchy with 100 per leaf directory; for example, version 12345 is under 0001/23.
Finding the live versions therefore takes only a few small directory listings, regardless of the total version count.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.files import escape_glob, matching_paths, touch

_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_VERSIONS_PER_DIRECTORY = 100


class Version(NamedTuple):
    """A committed write that supersedes prior versions numbered `first` or higher and appends to the rest."""

    number: int
    first: int
    label: str
    path: str


class VersionedFolder:
    """One or more named tables that are committed together atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._options = options

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._newest_first(), None)

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        live = []
        list_versions = cache(self._on_shelf)
        version = self.latest()
        while version:
            live.append(version)
            prev_number = version.first - 1
            version = (
                list_versions(self._shelf_of(prev_number))[prev_number]
                if prev_number
                else None
            )
        return live[::-1]

    def superseded(self) -> list[Version]:
        """Return superseded versions, which a retention job can delete once existing readers have finished."""
        live = self.live_versions()
        return sorted(
            version
            for version in set(self._newest_first()).difference(live)
            if live and version < live[-1]
        )

    def replace(self, label: str = "snapshot", **tables: DataFrame) -> None:
        """Commit `tables` as a full snapshot that supersedes all previous versions."""
        self._write(label, tables, first=1)

    def extend(
        self, label: str, supersedes: Sequence[Version] = (), **tables: DataFrame
    ) -> None:
        """Append rows to `tables`, replacing the versions in `supersedes`, which must be the latest live versions."""
        self._write(label, tables, first=supersedes[0].first if supersedes else None)

    def append(self, label: str, **tables: DataFrame) -> None:
        """Append rows to `tables` unless `label` has already been committed. The check scans all versions."""
        if all(version.label != label for version in self._newest_first()):
            self.extend(label, **tables)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        return self.read_from(self.live_versions(), table)

    def read_from(self, versions: Sequence[Version], table: str) -> DataFrame:
        """Read a table's rows from the given versions."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.spark.read.format(self._format).load(
            [f"{escape_glob(version.path)}/{table}" for version in versions]
        )

    def _newest_first(self) -> Iterator[Version]:
        for parent_dir in self._numbered_subfolders(self.path):
            for leaf_dir in self._numbered_subfolders(parent_dir):
                yield from sorted(self._on_shelf(leaf_dir).values(), reverse=True)

    def _numbered_subfolders(self, folder: str) -> list[str]:
        names = (
            path.split("/")[-1]
            for path in matching_paths(
                self.spark.sparkContext, f"{escape_glob(folder)}/*"
            )
        )
        return [
            f"{folder}/{name}"
            for name in sorted(filter(str.isdecimal, names), key=int, reverse=True)
        ]

    def _on_shelf(self, leaf_dir: str) -> dict[int, Version]:
        versions = {}
        for marker in matching_paths(
            self.spark.sparkContext, f"{escape_glob(leaf_dir)}/*/{_COMMIT_MARKER}"
        ):
            name = marker.split("/")[-2]
            number, first, _, label = name.split("-", 3)
            versions[int(number)] = Version(
                int(number),
                int(first.removeprefix("from")),
                label,
                f"{leaf_dir}/{name}",
            )
        return versions

    def _shelf_of(self, number: int) -> str:
        parent_index, leaf_index = divmod(
            number // _VERSIONS_PER_DIRECTORY, _VERSIONS_PER_DIRECTORY
        )
        return f"{self.path}/{parent_index:04d}/{leaf_index:02d}"

    def _write(
        self, label: str, tables: dict[str, DataFrame], first: int | None
    ) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '.', '_' and '-', unlike {label!r}"
            )
        number = latest.number + 1 if (latest := self.latest()) else 1
        version_dir = f"{self._shelf_of(number)}/{number:08d}-from{first or number}-{uuid.uuid4().hex[:8]}-{label}"
        for name, df in tables.items():
            df.write.format(self._format).options(**self._options).save(
                f"{version_dir}/{name}"
            )
        touch(self.spark.sparkContext, f"{version_dir}/{_COMMIT_MARKER}")
