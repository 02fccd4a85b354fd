"""In-memory least-squares reference model used to verify the distributed jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lotwise.operators.features import FEATURES, LABEL
from lotwise.periods import Period
from lotwise.plans import load_expected_sql
from lotwise.sources.schemas import EVENT_TIME_COLUMNS
from tests.compare import connect_duckdb

TRAINING_PERIOD = Period(datetime(2025, 1, 1), datetime(2025, 4, 22))
HOLDOUT_PERIOD = Period(datetime(2025, 4, 22), datetime(2025, 4, 29))


def build_feature_matrix(data_dir, period: Period | None = None) -> pd.DataFrame:
    """Build a period's feature matrix by brute force, adding `region` and `imputed` columns."""
    connection = connect_duckdb(data_dir)
    for name, time_column in EVENT_TIME_COLUMNS.items() if period else ():
        padded_period = period.padded(timedelta(hours=8), timedelta(hours=1))
        time_range = period if name == "availability" else padded_period
        connection.sql(f"""CREATE TABLE part_of_{name} AS
                FROM {name} WHERE {time_column} >= '{time_range.start}' AND {time_column} < '{time_range.end}';
                CREATE OR REPLACE VIEW {name} AS FROM part_of_{name}""")
    return connection.sql(
        f"""SELECT matrix.*, region, imputed FROM ({load_expected_sql("feature_matrix")}) AS matrix
            JOIN ({load_expected_sql("regional_observations")}) USING (row_ord)
            JOIN ({load_expected_sql("impute_rate")}) USING (row_ord)
            ORDER BY row_ord"""
    ).df()


class ReferenceModel:
    def __init__(
        self, rows: pd.DataFrame, scaled_by: pd.DataFrame | None = None, penalty=1e-4
    ):
        scaling_df = (rows if scaled_by is None else scaled_by)[list(FEATURES)].astype(
            float
        )
        self.n_rows = len(rows)
        self.centre = scaling_df.mean().to_numpy()
        self.scale = (
            scaling_df.std(ddof=0).where(scaling_df.nunique() > 1, 1.0).to_numpy()
        )
        ridge_matrix = np.sqrt(penalty * len(rows)) * np.eye(
            len(FEATURES), len(FEATURES) + 1
        )
        labels = np.append(rows[LABEL], np.zeros(len(FEATURES)))
        self.weights = np.linalg.lstsq(
            np.vstack([self.inputs(rows), ridge_matrix]), labels
        )[0]

    def inputs(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = (rows[list(FEATURES)].to_numpy(float) - self.centre) / self.scale
        return np.column_stack([scaled, np.ones(len(rows))])

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.inputs(rows) @ self.weights

    def objective(self, rows: pd.DataFrame, weights: np.ndarray) -> float:
        error = self.inputs(rows) @ weights - rows[LABEL]
        return (error**2).mean() + 1e-4 * weights[:-1] @ weights[:-1]


def compute_metrics(
    model: ReferenceModel, rows: pd.DataFrame
) -> tuple[float, float, float]:
    """Return the mean squared error, mean absolute error and R squared."""
    error = model.predict(rows) - rows[LABEL]
    return (
        (error**2).mean(),
        error.abs().mean(),
        1 - (error**2).mean() / rows[LABEL].var(ddof=0),
    )


def assert_terms_match(terms_df: DataFrame, expected: ReferenceModel) -> None:
    actual = terms_df.toPandas().set_index("term").loc[[*FEATURES, "intercept"]]
    assert actual["n_rows"].tolist() == [expected.n_rows] * (len(FEATURES) + 1)
    np.testing.assert_allclose(actual["centre"], [*expected.centre, np.nan], atol=1e-9)
    np.testing.assert_allclose(actual["scale"], [*expected.scale, np.nan], atol=1e-9)
    np.testing.assert_allclose(actual["coefficient"], expected.weights, atol=1e-9)
