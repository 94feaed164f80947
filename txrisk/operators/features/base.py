"""Base classes that make dataclasses work as stages of a ``pyspark.ml`` pipeline.

A stage's dataclass fields hold its parameters or fitted state. They are saved as one readable JSON
document in Spark ML's directory layout, so ``Pipeline`` and ``PipelineModel`` can save and load them.
"""

from dataclasses import asdict, fields
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from txrisk.storage.files import Location


def _get_metadata_location(directory: Location) -> Location:
    return directory / "metadata" / "part-00000"


class _StageWriter(MLWriter):
    def __init__(self, stage: "_Stage"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "state": asdict(self.stage),
        }
        with Location(self.sparkSession, path).publish() as staging_dir:
            _get_metadata_location(staging_dir).write_json(metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type["_Stage"]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> "_Stage":
        metadata = _get_metadata_location(Location(self.sparkSession, path)).read_json()
        return self.kind.from_state(metadata["state"])


class _Stage(MLWritable, MLReadable):
    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        nested_stages = {
            field.name: field.type.from_state(state[field.name])
            for field in fields(cls)
            if hasattr(field.type, "from_state")
        }
        return cls(**(state | nested_stages))


class Step(_Stage, Estimator):
    """A feature estimator. ``fit`` aggregates in Spark and keeps only a small fitted state."""


class FittedStep(_Stage, Model):
    """A fitted step. ``transform`` adds plain column expressions, so it also supports streaming."""


def load_step(directory: Location, *step_classes: type[FittedStep]) -> FittedStep:
    """Load a saved step whose class is one of ``step_classes``."""
    metadata = _get_metadata_location(directory).read_json()
    classes_by_name = {step_cls.__name__: step_cls for step_cls in step_classes}
    return classes_by_name[metadata["class"].rpartition(".")[2]].from_state(
        metadata["state"]
    )
