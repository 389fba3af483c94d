"""Input layout metadata for neural networks, stored alongside sample files and saved models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from clickloom.defaults import GENDER, MODEL_TYPES, USER_KEY, ModelType, Target
from clickloom.operators.features import (
    build_category_flags,
    build_side_features,
    get_top_categories,
)
from clickloom.operators.vectors import embed_users
from clickloom.sources import files
from clickloom.sources.exports import read_exports, require_models
from clickloom.sources.sample_files import SequenceLayout

DENSE_MODEL_TYPE = "mlp"


class SideFeatureSources(NamedTuple):
    """Sources of the gender side feature: a model's export in ``folder`` and optional training ``labels``."""

    folder: str
    gender_model: str | None
    labels: DataFrame | None = None


@dataclass(frozen=True)
class InputLayout:
    """Model input shape: ``width`` dense features or, if ``domains`` is set, a sequence of embeddings.

    Sequences have up to ``length`` steps, with a vector of size ``width`` for each. ``categories`` lists the categories
    encoded by the side feature flags. ``width`` is unset for samples that contain token indexes.
    """

    model_type: str
    domains: tuple[str, ...] = ()
    length: int = 0
    width: int = 0
    categories: tuple[int, ...] = ()

    @classmethod
    def for_sequences(
        cls, model_type: str, domains: Sequence[str] | None, length: int
    ) -> InputLayout:
        """Create the layout for a sequence model. ``domains`` defaults to the model type's domains."""
        if model_type not in MODEL_TYPES:
            raise ValueError(f"model type {model_type} does not read sequences")
        return cls(
            model_type, tuple(domains or MODEL_TYPES[model_type].domains), length
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InputLayout:
        config = files.read_json(spark, path)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @property
    def kind(self) -> ModelType:
        return MODEL_TYPES[self.model_type]

    def fields(self, target: Target) -> SequenceLayout:
        return SequenceLayout(
            len(self.domains), self.length, target.n_classes, self.kind.side_width
        )

    def with_categories(self, clicks: DataFrame, ads: DataFrame) -> InputLayout:
        """Pin the top categories, if the model uses side features, so that later cohorts get the same encoding."""
        return (
            replace(self, categories=tuple(get_top_categories(clicks, ads)))
            if self.kind.side_width
            else self
        )

    def embed(
        self,
        clicks: DataFrame,
        ads: DataFrame,
        vectors: DataFrame,
        sources: SideFeatureSources,
        as_bytes: bool = False,
    ) -> DataFrame:
        """Return cohort, user_id, seq_len, n_unknown, inputs and any side features per user with matched clicks."""
        length = self.length - self.kind.with_cls
        side_features = self._side_values(clicks, ads, sources)
        return embed_users(
            clicks,
            ads,
            vectors,
            self.domains,
            length,
            self.width,
            side_features,
            as_bytes,
        )

    def with_side_values(
        self,
        users: DataFrame,
        clicks: DataFrame,
        ads: DataFrame,
        sources: SideFeatureSources,
    ) -> DataFrame:
        """Add the ``side`` feature array if the model type has one. Gender features require a gender model's export."""
        side_features = self._side_values(clicks, ads, sources)
        return (
            users
            if side_features is None
            else users.join(side_features, list(USER_KEY))
        )

    def _side_values(
        self, clicks: DataFrame, ads: DataFrame, sources: SideFeatureSources
    ) -> DataFrame | None:
        spark = clicks.sparkSession
        side_column = self.kind.side_column
        if side_column is None:
            return None
        if side_column == "category_flags":
            side_features = build_category_flags(clicks, ads, self.categories)
        elif sources.gender_model is None:
            raise ValueError(
                f"model type {self.model_type} needs the name of a gender model"
            )
        else:
            require_models(spark, [sources.folder], GENDER, [sources.gender_model])
            gender_predictions = read_exports(
                spark, [sources.folder], GENDER, [sources.gender_model]
            )
            side_features = build_side_features(
                clicks, ads, sources.labels, gender_predictions, self.categories
            )
            side_features = side_features.withColumn(
                "gender_flags", array("gender_flag")
            )
        return side_features.select(*USER_KEY, col(side_column).alias("side"))
