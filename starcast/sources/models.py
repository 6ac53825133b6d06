"""Save and load factor models as folders of ``users``, ``items``, ``settings.json`` and an optional ``dictionary``."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.files import read_json, write_json
from starcast.operators.als import AlsSettings
from starcast.operators.baselines import Fallback
from starcast.operators.factors import FactorModel
from starcast.operators.skew import mark_hot_keys
from starcast.session import map_concurrently


@dataclass(frozen=True)
class SavedModel:
    """A factor model with its training settings and id dictionary. Externally trained models have neither."""

    factors: FactorModel
    settings: AlsSettings | None = None
    dictionary: DataFrame | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``source`` columns, falling back to the dictionary's means for cold-start pairs."""
        if self.dictionary is None:
            raise ValueError(
                "a model without a dictionary has no means; give its factors a Fallback instead"
            )
        return self.factors.predict(
            mark_hot_keys(pairs), Fallback.from_means(self.dictionary)
        )


def save_model(model: SavedModel, path: str) -> None:
    """Write a model to a new folder."""
    spark = model.factors.users.sparkSession
    tables = {"users": model.factors.users, "items": model.factors.items}
    if model.dictionary is not None:
        tables["dictionary"] = model.dictionary
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
    )
    metadata = {
        "rank": model.factors.rank,
        "fitted_with": asdict(model.settings) if model.settings else None,
        "tables": {name: table.schema.toDDL() for name, table in tables.items()},
    }
    write_json(spark, f"{path}/settings.json", metadata)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a model written by ``save_model``."""
    metadata = read_json(spark, f"{path}/settings.json")
    tables = {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in metadata["tables"].items()
    }
    settings = (
        AlsSettings(**metadata["fitted_with"]) if metadata["fitted_with"] else None
    )
    factors = FactorModel(tables["users"], tables["items"], metadata["rank"])
    return SavedModel(factors, settings, tables.get("dictionary"))
