"""Versioned storage for fitted Spark ML models, so retraining can reuse the same directory."""

from pyspark.ml.util import MLReadable, MLWritable

from skyledger.sources.tables import Table


class SavedModel(Table):
    """A model store that writes a new version on each save and loads the latest committed version."""

    def save(self, model: MLWritable, notes: str = "") -> None:
        commit = self._begin("model", after=0)
        model.save(f"{self._folder(commit)}/model")
        self._files.write_text(f"{self._folder(commit)}/_notes", notes)
        self._publish(commit)

    def load[Model: MLReadable](self, model_class: type[Model]) -> Model:
        return model_class.load(f"{self.current_folders()[0]}/model")

    def notes(self) -> str:
        return self._files.read_text(f"{self.current_folders()[0]}/_notes")
