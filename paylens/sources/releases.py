"""Versioned warehouse releases with atomic publish and rollback.

Each release is a separate warehouse folder under ``releases/`` and is immutable once published.
The highest-numbered file under ``pointers/`` records the current release and the previous release's
pointer. Publishing and rolling back each add one pointer file via a rename, so all twelve tables
switch atomically and no file that a reader may need is ever overwritten.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from paylens.runtime import unique_name
from paylens.sources.files import create_file_atomically, list_matching_names, read_text


class Pointer(NamedTuple):
    """A release name and the number of the pointer to restore on rollback."""

    release: str
    previous: int | None


@dataclass(frozen=True)
class Releases:
    """Manages the releases stored under the folder ``target``."""

    spark: SparkSession
    target: str | os.PathLike

    def exist(self) -> bool:
        """Return whether any release has been published."""
        return self._last_number() is not None

    def open(self) -> str:
        """Return the current release's warehouse path, a snapshot unaffected by later releases."""
        return self._folder(self._pointer(self._require_last()).release)

    def new_folder(self) -> str:
        """Return a unique path for a new release, isolated from readers and other writers."""
        return self._folder(unique_name("release"))

    def make_current(self, folder: str) -> None:
        """Publish the completed release in ``folder``, which must come from ``new_folder``."""
        last_number = self._last_number()
        self._point(
            last_number, Pointer(folder.removeprefix(self._folder("")), last_number)
        )

    def roll_back(self) -> str:
        """Restore the previous release and return its path. Call again to roll back further."""
        last_number = self._require_last()
        previous_number = self._pointer(last_number).previous
        if previous_number is None:
            raise LookupError(f"{self.target} has no earlier release to return to.")
        self._point(last_number, self._pointer(previous_number))
        return self.open()

    def history(self) -> Iterator[str]:
        """Yield the path of the current release, then earlier ones in rollback order."""
        number = self._last_number()
        while number is not None:
            release, number = self._pointer(number)
            yield self._folder(release)

    def unused(self) -> list[str]:
        """List folders not in ``history``: interrupted, unpublished, rolled back or in progress."""
        names = list_matching_names(self.spark, self._folder(""), "*")
        return sorted(set(map(self._folder, names)) - set(self.history()))

    def _point(self, last_number: int | None, pointer: Pointer) -> None:
        """Write the next pointer file. Fails if another job has added one since ``last_number``."""
        create_file_atomically(
            self.spark,
            self._path((last_number or 0) + 1),
            json.dumps(pointer._asdict()),
        )

    def _pointer(self, number: int) -> Pointer:
        return Pointer(**json.loads(read_text(self.spark, self._path(number))))

    def _last_number(self) -> int | None:
        names = list_matching_names(
            self.spark, f"{self.target}/pointers", "[0-9]*.json"
        )
        return max((int(name.removesuffix(".json")) for name in names), default=None)

    def _require_last(self) -> int:
        last_number = self._last_number()
        if last_number is None:
            raise FileNotFoundError(f"Nothing has been published at {self.target}.")
        return last_number

    def _path(self, number: int) -> str:
        return f"{self.target}/pointers/{number:08}.json"

    def _folder(self, release: str) -> str:
        return f"{self.target}/releases/{release}"
