"""Persistence for fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame

from cardtally.sources.tables import Versions, Warehouse

logger = logging.getLogger(__name__)

FittedModel = TypeVar("FittedModel", bound=Model)


def _versions(warehouse: Warehouse, name: str) -> Versions:
    return Versions(warehouse.root / "_models" / name)


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save ``model`` as a new version under ``name``, keeping earlier versions."""
    with _versions(warehouse, name).new() as version:
        model.save(version.path)


def load_model(
    warehouse: Warehouse, name: str, model_class: type[FittedModel]
) -> FittedModel:
    """Load the latest version of the model saved under ``name``."""
    version = _versions(warehouse, name).newest()
    if version is None:
        raise FileNotFoundError(
            f"no model {name} has been saved in {warehouse.root.path}"
        )
    return model_class.load(version.path)


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Overwrite the ``<name>_metrics`` table with a single row of metrics and log it."""
    stored = warehouse.replace_table(f"{name}_metrics", metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, stored.first().asDict())
