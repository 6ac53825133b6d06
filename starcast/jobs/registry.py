"""Registry for factor models: versioning retrained models, promoting the better one, and rolling back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.files import read_json, write_json
from starcast.operators.baselines import Fallback
from starcast.operators.ratings import PAIR
from starcast.session import map_concurrently
from starcast.sources.models import SavedModel, load_model, save_model
from starcast.sources.versions import VersionedFolder
from starcast.workspace import materialize


class ModelRegistry:
    """Stores immutable model versions and tracks which one is being served."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._models = VersionedFolder(spark, f"{folder}/models")
        self._releases = VersionedFolder(spark, f"{folder}/releases")

    def add(self, model: SavedModel) -> int:
        """Register a model without serving it, and return its version number."""
        with self._models.publish() as version:
            save_model(model, version.path)
        return version.number

    def load(self, version_number: int) -> SavedModel:
        """Load a registered model by version number."""
        return load_model(self._spark, self._path_of(version_number))

    def serving(self) -> int | None:
        """Return the version number of the model being served, or None if there is no release."""
        history = self._history()
        return history[-1] if history else None

    def release(self, version_number: int) -> None:
        """Promote a registered model to serving."""
        self._path_of(version_number)
        self._record([*self._history(), version_number])

    def roll_back(self) -> int:
        """Roll back to the previously served model and return its version number."""
        history = self._history()[:-1]
        if not history:
            raise LookupError("there is no earlier release to go back to")
        self._record(history)
        return history[-1]

    def _path_of(self, version_number: int) -> str:
        for version in self._models.versions():
            if version.number == version_number:
                return version.path
        raise LookupError(f"there is no model {version_number} in {self._models.path}")

    def _history(self) -> list[int]:
        releases = self._releases.versions()
        return (
            read_json(self._spark, f"{releases[-1].path}/served.json")
            if releases
            else []
        )

    def _record(self, history: list[int]) -> None:
        with self._releases.publish() as release:
            write_json(self._spark, f"{release.path}/served.json", history)
