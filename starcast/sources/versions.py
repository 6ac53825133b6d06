"""Versioned output folders with atomic publishing.

Each write goes to its own subfolder and becomes visible only once a commit marker of the same name
exists under ``_published``. Readers never see partial writes, a failed run leaves the last good version
current, and nothing is ever deleted or overwritten. Each folder supports only one writer at a time.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.files import list_names, make_dirs
from starcast.workspace import write_table

# Commit markers are grouped into pages of this many versions, so finding the latest needs no full listing.
PAGE_VERSIONS = 256


@dataclass(frozen=True)
class Version:
    """The number and subfolder path of a published version."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, where the highest number is the current version."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self, max_version: float = math.inf) -> Iterator[Version]:
        """Yield the published versions up to ``max_version``, newest first. Pages are listed lazily."""
        for page in reversed(list_names(self.spark, f"{self.path}/_published")):
            for name in reversed(
                list_names(self.spark, f"{self.path}/_published/{int(page):09d}")
            ):
                if (number := int(name.partition("-")[0])) <= max_version:
                    yield Version(number, f"{self.path}/{name}")

    def current(self) -> Version:
        """Return the latest published version."""
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return next((version.number + 1 for version in self.newest_first()), 0)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block succeeds."""
        number = self.next_number() if number is None else number
        name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        yield Version(number, f"{self.path}/{name}")
        if number < self.next_number():
            raise FileExistsError(
                f"another writer has published version {number} of {self.path}"
            )
        make_dirs(
            self.spark, f"{self.path}/_published/{number // PAGE_VERSIONS:09d}/{name}"
        )


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish a DataFrame as the current version of a folder, and return it read back from storage."""
    with VersionedFolder(df.sparkSession, folder).publish() as version:
        return write_table(df, version.path)


def read_published_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table written to a folder by ``publish_table``."""
    return spark.read.parquet(VersionedFolder(spark, folder).current().path)
