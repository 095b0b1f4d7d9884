"""Persist fitted models so they can score new data later."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from cabstand.sources import files


class JsonPersistenceMixin:
    """Adds JSON saving and loading to dataclasses of plain numeric parameters."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file. An existing model is never overwritten."""
        files.create_text_file(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, path)))
