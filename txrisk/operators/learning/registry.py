"""File-based registry of versioned models for scoring jobs to load."""

from dataclasses import replace

from txrisk.operators.learning.model import RiskModel
from txrisk.schema import MODEL_NAME
from txrisk.storage.files import Location
from txrisk.storage.stores import NumberedFolders

# Models are published to two subfolders: the primary registry and its fallback copy.
REGISTRY, FALLBACK = "registry", "fallback"


class ModelRegistry:
    """Stores each model under ``<folder>/<name>/version=<n>``. Versions are immutable."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _versions(self, name: str) -> NumberedFolders:
        return NumberedFolders(self.folder / name, "version")

    def versions(self, name: str = MODEL_NAME) -> list[int]:
        return self._versions(name).numbers()

    def add(self, model: RiskModel) -> None:
        """Save a model under its name and version."""
        model.save(self._versions(model.name)[model.version])

    def load(self, version: int, name: str = MODEL_NAME) -> RiskModel:
        return RiskModel.load(self._versions(name)[version])


def publish_model(model: RiskModel, output_dir: Location) -> RiskModel:
    """Save a model as the next version in ``<output_dir>/registry`` and ``<output_dir>/fallback``.

    Returns the model with its new version. If the primary registry was lost, version numbering
    continues from the fallback.
    """
    registries = [ModelRegistry(output_dir / name) for name in (FALLBACK, REGISTRY)]
    existing_versions = [
        version for registry in registries for version in registry.versions(model.name)
    ]
    published_model = replace(model, version=max(existing_versions, default=0) + 1)
    for registry in registries:
        registry.add(published_model)
    return published_model
