"""A trained classifier together with the features it was trained on."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame

from txrisk.operators.features.base import load_step
from txrisk.operators.features.encoder import FeatureModel, PreparedFeatures
from txrisk.operators.learning.candidates import Candidate, Hyperparameters
from txrisk.operators.learning.examples import EncodedExamples, with_probability
from txrisk.operators.learning.forests import JoinedForest
from txrisk.operators.learning.segments import Segments
from txrisk.schema import MODEL_NAME
from txrisk.storage.files import Location

TOP_FEATURES = 10
_MODEL_CARD_FIELDS = (
    "candidate",
    "setting",
    "name",
    "version",
    "run_id",
    "fit_partitions",
)


@dataclass(frozen=True)
class RiskModel:
    """Everything that a scoring job needs. ``version`` is set once the model is registered.

    ``segments`` are those that gave a proxy label, and ``fit_partitions`` is what the setting of
    that name must be to fit the same model again.
    """

    features: FeatureModel | PreparedFeatures
    classifier: Model
    candidate: str
    setting: dict[str, Any] = field(default_factory=dict)
    name: str = MODEL_NAME
    version: int | None = None
    run_id: str | None = None
    fit_partitions: int | None = None
    segments: Segments | None = None

    @classmethod
    def of(
        cls,
        examples: EncodedExamples,
        classifier: Model,
        candidate: Candidate,
        setting: Hyperparameters,
    ) -> "RiskModel":
        """The model of a classifier that was fitted on the given examples."""
        partitions = examples.vectors.rdd.getNumPartitions()
        described = examples.features, classifier, candidate.name, dict(setting)
        return cls(*described, fit_partitions=partitions)

    @classmethod
    def fit(cls, examples: EncodedExamples, candidate: Candidate) -> "RiskModel":
        """Fit a candidate that has one setting."""
        [setting] = candidate.settings
        return cls.of(examples, examples.fit(candidate, setting), candidate, setting)

    def score(self, table: DataFrame) -> DataFrame:
        """Add the unrounded ``probability`` of default to payments or requests."""
        return with_probability(self.classifier, self.features.vectorize(table))

    def top_features(self, count: int = TOP_FEATURES) -> list[tuple[str, float]]:
        """The features that matter most, by impurity reduction or by absolute coefficient.

        A classifier that has neither gives an empty list.
        """
        weights = getattr(self.classifier, "featureImportances", None)
        if weights is None:
            weights = getattr(self.classifier, "coefficients", None)
        if weights is None:
            return []
        importances = zip(
            self.features.inputs(), abs(weights.toArray()).tolist(), strict=True
        )
        return sorted(importances, key=lambda entry: (-entry[1], entry[0]))[:count]

    def save(self, folder: Location) -> None:
        """Write the model to a new folder, which appears only once it is complete."""
        with folder.publish() as draft:
            self.features.save((draft / "features").path)
            if self.segments:
                self.segments.save((draft / "segments").path)
            is_joined = isinstance(self.classifier, JoinedForest)
            parts = self.classifier.parts if is_joined else [self.classifier]
            PipelineModel(parts).save((draft / "classifier").path)
            (draft / "card.json").write_json(
                {name: getattr(self, name) for name in _MODEL_CARD_FIELDS}
            )

    @classmethod
    def load(cls, folder: Location) -> "RiskModel":
        if not folder.exists():
            raise FileNotFoundError(f"there is no model in {folder}")
        card = (folder / "card.json").read_json()
        parts = PipelineModel.load((folder / "classifier").path).stages
        classifier = JoinedForest(parts) if len(parts) > 1 else parts[0]
        features = load_step(folder / "features", FeatureModel, PreparedFeatures)
        if (saved := folder / "segments").exists():
            card["segments"] = load_step(saved, Segments)
        return cls(features, classifier, **card)
