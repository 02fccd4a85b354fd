"""Model registry: a folder of numbered JSON versions, where the latest is the current model."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date, datetime
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from lotwise.errors import InvalidModelError, MissingModelError
from lotwise.model.linear import LinearModel, fit
from lotwise.model.moments import COLUMNS, DailySummary, Moments, Summary, total
from lotwise.periods import Period, start_of_day
from lotwise.sources.files import Location, ScratchFolder

MODEL_KIND = "lotwise.utilisation.v2"
_VERSION_FILE_PATTERN = re.compile(r"version-(\d{8})\.json")


@dataclass(frozen=True, eq=False)
class SavedModel:
    """A model with its training statistics stored per day, so that any of `days` can be replaced.

    `training` is the period of the initial fit, and `stream_batch` is the last streaming batch
    applied. `lineage` is an ID shared by all versions derived from the same training run.
    """

    model: LinearModel
    penalty: float
    training: Period
    days: Mapping[date, DailySummary]
    stream_batch: int = -1
    lineage: str = field(default_factory=lambda: uuid.uuid4().hex)
    version: int | None = None

    @property
    def after_training(self) -> Period:
        return Period(start=self.training.end)

    @cached_property
    def moments(self) -> Moments:
        """The combined moments of all rows the model was trained on."""
        return total(self.days)

    def days_of(self, period: Period) -> dict[date, DailySummary]:
        return {
            day: daily
            for day, daily in self.days.items()
            if period.start <= start_of_day(day) < period.end
        }

    def replacing(
        self, period: Period, days: Mapping[date, DailySummary]
    ) -> SavedModel:
        """Return a copy with all daily summaries in `period` replaced by `days`."""
        outdated_days = self.days_of(period)
        retained_days = {
            day: daily for day, daily in self.days.items() if day not in outdated_days
        }
        return replace(self, days=retained_days | dict(days))

    def refitted(self) -> SavedModel:
        """Return a copy refitted on all stored statistics, keeping the original scaler."""
        return replace(self, model=fit(self.moments, self.penalty, self.model.scaler))


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, str(path))

    def versions(self) -> list[int]:
        matches = map(_VERSION_FILE_PATTERN.fullmatch, self.folder.names())
        return [int(match[1]) for match in matches if match]

    def load(self) -> SavedModel:
        """Load the latest version. Raises if there is none or it is not a valid model."""
        versions = self.versions()
        if not versions:
            raise MissingModelError(
                f"no model is saved at {self.folder}; train one first"
            )
        file = self._file(versions[-1])
        try:
            return replace(
                _deserialise_model(json.loads(file.read_text())), version=versions[-1]
            )
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise InvalidModelError(
                f"{file} is not a utilisation model: {error!r}"
            ) from error

    def save(self, saved_model: SavedModel) -> SavedModel:
        """Save a new version and return the reloaded model. Older versions are left unchanged.

        The write is atomic and uses optimistic concurrency to prevent lost updates: saving a
        loaded model fails if another job has saved a version since it was loaded.
        """
        previous_version = (
            max(self.versions(), default=0)
            if saved_model.version is None
            else saved_model.version
        )
        with ScratchFolder.under(self.folder, "_pending") as staging_dir:
            staged_file = staging_dir / "model.json"
            staged_file.write_text(
                json.dumps(
                    _serialise_model(saved_model),
                    default=np.ndarray.tolist,
                    allow_nan=False,
                )
            )
            staged_file.publish_as(self._file(previous_version + 1))
        return self.load()

    def _file(self, version: int) -> Location:
        return self.folder / f"version-{version:08d}.json"


def _serialise_model(saved_model: SavedModel) -> dict:
    def serialise_day(daily: DailySummary) -> dict:
        subsets = {
            name: subset
            for name, subset in asdict(daily.summary).items()
            if subset["n"]
        }
        return {
            "summary": subsets,
            "rate": daily.rate,
            "is_streamed": daily.is_streamed,
        }

    return {
        "kind": MODEL_KIND,
        "terms": saved_model.model.terms(),
        "penalty": saved_model.penalty,
        "training": [
            saved_model.training.start.isoformat(),
            saved_model.training.end.isoformat(),
        ],
        "days": {
            day.isoformat(): serialise_day(saved_model.days[day])
            for day in sorted(saved_model.days)
        },
        "stream_batch": saved_model.stream_batch,
        "lineage": saved_model.lineage,
    }


def _deserialise_model(document: dict) -> SavedModel:
    def deserialise_day(data: dict) -> DailySummary:
        subsets = {
            name: deserialise_moments(subset)
            for name, subset in data["summary"].items()
        }
        rate = None if data["rate"] is None else float(data["rate"])
        return DailySummary(Summary(**subsets), rate, bool(data["is_streamed"]))

    def deserialise_moments(data: dict) -> Moments:
        arrays = {f.name: np.array(data[f.name], float) for f in fields(Moments)[1:]}
        if any(set(array.shape) != {len(COLUMNS)} for array in arrays.values()):
            raise ValueError("its statistics have the wrong size")
        return Moments(int(data["n"]), **arrays)

    if document["kind"] != MODEL_KIND:
        raise ValueError(f"its kind is {document['kind']}")
    return SavedModel(
        LinearModel.of_terms(document["terms"]),
        float(document["penalty"]),
        Period(*map(datetime.fromisoformat, document["training"])),
        {
            date.fromisoformat(day): deserialise_day(data)
            for day, data in document["days"].items()
        },
        int(document["stream_batch"]),
        uuid.UUID(document["lineage"]).hex,
    )
