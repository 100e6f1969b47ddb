"""Persistence for risk models, including their encoding and scaling."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wardcast.models.encoding import Encoding, Feature
from wardcast.models.risk import RiskModel
from wardcast.runtime import create_small_df
from wardcast.sinks.versioned import VersionedTable

FORMAT_VERSION = 1

_SCHEMA = StructType(
    [StructField("format", IntegerType()), StructField("document", StringType())]
)


class ModelStore:
    """Versioned storage for a model at one location. Saved versions are immutable."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = VersionedTable(spark, location, _SCHEMA)

    def versions(self) -> list[int]:
        return self._table.versions()

    def save(self, model: RiskModel) -> int:
        """Save the model as the next version and return the version number."""
        return self._table.write(
            create_small_df(
                self._table.spark,
                [(FORMAT_VERSION, json.dumps(asdict(model)))],
                _SCHEMA,
            )
        )

    def load(self, version: int | None = None) -> RiskModel:
        """Load the given version, or the latest by default. Its scores are identical to the original model's."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise FileNotFoundError(
                f"no such model at {self._table.location}; its versions are {versions}"
            )
        row = self._table.read([versions[-1] if version is None else version]).first()
        if row["format"] != FORMAT_VERSION:
            raise ValueError(
                f"the model is saved in format {row['format']}, and this library reads {FORMAT_VERSION}"
            )
        return _deserialise_model(json.loads(row["document"]))


def _deserialise_model(document: dict) -> RiskModel:
    saved_encoding = document["encoding"]
    encoding = Encoding(
        levels={
            column: tuple(values) for column, values in saved_encoding["levels"].items()
        },
        ranges={
            column: bounds and tuple(bounds)
            for column, bounds in saved_encoding["ranges"].items()
        },
        features=tuple(Feature(*feature) for feature in saved_encoding["features"]),
        scaled=saved_encoding["scaled"],
    )
    return RiskModel(encoding, document["intercept"], tuple(document["coefficients"]))
