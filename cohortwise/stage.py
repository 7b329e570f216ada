"""Base classes for this package's Spark ML stages."""

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame


def declare_param(name: str, doc: str) -> Param:
    """Declare a class-level ``Param`` on a stage."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all settings and fitted state as params so Spark ML can persist it.

    Params are passed as keyword arguments and accessed as ``stage["name"]``.
    """

    DEFAULTS: dict = {}

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**kwargs)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "StageWithTable":
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage


class StageWithTable(Stage):
    """A stage with a fitted ``table`` of any size, saved as Parquet alongside its params."""

    def __init__(self, table: DataFrame | None = None, **kwargs):
        super().__init__(**kwargs)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class HasFeatures(Stage):
    """A stage that selects its input features by column name."""

    features = declare_param("features", "names of the feature columns, in order")


class HasLabel(HasFeatures):
    """A stage that is trained on labelled data."""

    label = declare_param("label", "name of the class column")
