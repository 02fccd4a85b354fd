"""Hourly utilisation baselines per site, and a linear model of the residuals."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.errors import InvalidModelError, MissingModelError
from lotwise.model.linear import DEFAULT_PENALTY, LinearModel, fit
from lotwise.model.moments import compute_summary
from lotwise.operators.features import LABEL
from lotwise.operators.joins import lookup
from lotwise.sources.scratch import materialise
from lotwise.sources.store import Store

_TABLE_NAME = "site_offsets"
_BASELINE_SQL = "coalesce(site_hour_mean, site_mean, overall_mean)"


def compute_hourly_baselines(df: DataFrame) -> DataFrame:
    """Compute the row count `n` and label mean `site_hour_mean` per site and `hour_of_day`."""
    return materialise(
        df.groupBy("carpark_no", "hour_of_day").agg(
            F.expr("count(*) AS n"), F.expr(f"avg({LABEL}) AS site_hour_mean")
        )
    )


def with_baselines(df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Add `overall_mean`, `site_mean` and `site_hour_mean`, each null if no baseline matches."""
    weighted_mean = F.expr("sum(n * site_hour_mean) / sum(n)")
    site_means_df = baselines_df.groupBy("carpark_no").agg(
        weighted_mean.alias("site_mean")
    )
    return (
        df.withColumn(
            "overall_mean",
            F.lit(baselines_df.agg(weighted_mean).first()[0]).cast("double"),
        )
        .transform(lookup, site_means_df, ["carpark_no"], "left")
        .transform(
            lookup, baselines_df.drop("n"), ["carpark_no", "hour_of_day"], "left"
        )
    )


@dataclass(frozen=True, eq=False)
class SiteOffsetModel:
    """Predicts the most granular baseline available plus the residual predicted by `excess`.

    The baselines (`norms`) grow with the number of sites, so the model is saved as a table, with
    the linear terms in the batch metadata.
    """

    norms: DataFrame
    excess: LinearModel
    n_rows: int

    @classmethod
    def fit(
        cls, features_df: DataFrame, penalty: float = DEFAULT_PENALTY
    ) -> SiteOffsetModel:
        """Fit the baselines and residual model. The intercept is zero, as residuals sum to zero."""
        baselines_df = compute_hourly_baselines(features_df)
        residuals_df = with_baselines(features_df, baselines_df).withColumn(
            LABEL, F.expr(f"{LABEL} - {_BASELINE_SQL}")
        )
        moments = compute_summary(residuals_df).filled()
        return cls(
            baselines_df, replace(fit(moments, penalty), intercept=0.0), moments.n
        )

    @classmethod
    def load(cls, store: Store) -> SiteOffsetModel:
        if not store.exists(_TABLE_NAME):
            raise MissingModelError(
                f"no site model is saved at {store.root}; train one first"
            )
        latest_batch = store.batches(_TABLE_NAME)[-1]
        try:
            metadata = latest_batch.note()
            residual_model = LinearModel.of_terms(metadata["terms"])
            n_rows = int(metadata["trained_rows"])
        except (KeyError, TypeError, ValueError) as error:
            raise InvalidModelError(
                f"{latest_batch.folder} is not a site model: {error!r}"
            ) from error
        return cls(
            store.read_batches(_TABLE_NAME, [latest_batch]), residual_model, n_rows
        )

    def save(self, store: Store) -> None:
        """Write the baselines and linear terms in one atomic commit."""
        metadata = {"terms": self.excess.terms(), "trained_rows": self.n_rows}
        store.write(_TABLE_NAME, self.norms, overwrite=True, note=metadata)

    def score(self, df: DataFrame) -> DataFrame:
        prediction = F.expr(_BASELINE_SQL) + self.excess.prediction()
        return with_baselines(df, self.norms).select(
            *df.columns, prediction.alias("prediction")
        )
