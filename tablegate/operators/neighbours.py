"""A k-nearest-neighbours classifier whose model is a bounded sample of a labelled table.

Rows have an integer ``id`` and a ``features`` array; labelled rows also have a ``label``.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    forall,
    md5,
    pandas_udf,
    row_number,
    size,
    spark_partition_id,
    when,
)

from tablegate.functions.status import success_or_error
from tablegate.functions.values import is_finite, is_true
from tablegate.operators.ordering import get_first_n_rows
from tablegate.sources.storage import Location

MODEL_SCHEMA = "sample_no int, id bigint, label int, features array<double>"
PREDICTION_SCHEMA = "predicted_label int, votes int, nearest_id bigint"

# The model is broadcast, so its settings must limit it to at most 64 MiB of doubles.
MAX_MODEL_VALUES = 8 * 2**20
# Number of distances computed per block, sized to fit in the CPU cache.
_BLOCK_VALUES = 2**15
_SAMPLING_BUCKETS = 256


@dataclass(frozen=True)
class ModelSettings:
    neighbours: int
    feature_count: int
    sample_size: int

    def __post_init__(self) -> None:
        if min(self.neighbours, self.feature_count, self.sample_size) < 1:
            raise ValueError(f"every setting must be at least 1: {self}")
        if self.sample_size * self.feature_count > MAX_MODEL_VALUES:
            raise ValueError(
                f"a model may hold at most {MAX_MODEL_VALUES} values: {self}"
            )

    def is_usable(self) -> Column:
        """Return whether a row has exactly the expected number of features, all finite."""
        return is_true(
            (array_size("features") == self.feature_count)
            & forall("features", is_finite)
        )


@dataclass(frozen=True)
class NeighbourModel:
    settings: ModelSettings
    sample: DataFrame

    @classmethod
    def fit(cls, labelled_df: DataFrame, settings: ModelSettings) -> "NeighbourModel":
        """Fit the model by sampling the valid rows whose ids have the smallest MD5 hashes.

        This gives a uniform sample that is independent of row order and partitioning. The top candidates
        are selected per bucket first, so the final sort processes a bounded number of rows.
        """
        valid_df = labelled_df.where(settings.is_usable() & col("label").isNotNull())
        bucketed = valid_df.withColumn("lane", spark_partition_id() % _SAMPLING_BUCKETS)
        sort_keys = [md5(col("id").cast("string")), "id"]
        candidates = get_first_n_rows(
            bucketed, ["lane"], sort_keys, settings.sample_size, "place"
        )
        sampled_rows = candidates.orderBy(*sort_keys).limit(settings.sample_size)
        # All rows have the same feature count, so the window is a single partition, bounded by the sample size.
        sample = sampled_rows.select(
            row_number()
            .over(Window.partitionBy(size("features")).orderBy("id"))
            .alias("sample_no"),
            col("id").cast("bigint"),
            col("label").cast("int"),
            col("features").cast("array<double>"),
        )
        return cls(settings, sample)

    def save(self, folder: Location) -> None:
        """Write the sample and then the settings file, which marks the model as complete."""
        (folder / "sample").save(self.sample)
        (folder / "settings.json").write_text(json.dumps(asdict(self.settings)))

    @classmethod
    def load(cls, folder: Location) -> "NeighbourModel":
        settings = ModelSettings(**json.loads((folder / "settings.json").read_text()))
        return cls(settings, (folder / "sample").load(MODEL_SCHEMA))

    def score(self, rows: DataFrame, leave_self_out: bool = False) -> DataFrame:
        """Add ``predicted_label``, ``votes`` and ``nearest_id`` columns, which are null for rows with invalid features.

        Distance ties are broken by the lower id and vote ties by the lower label. With ``leave_self_out``,
        a row that is in the sample is excluded from its own neighbours. The input rows are not shuffled.
        """
        settings = self.settings
        sample = self.sample.orderBy("id").limit(settings.sample_size + 1).toArrow()
        if sample.num_rows > settings.sample_size:
            raise ValueError(
                f"the model holds more rows than its sample size of {settings.sample_size}"
            )
        feature_matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, settings.feature_count)
        )
        model = (
            sample["id"].to_numpy(),
            sample["label"].to_numpy(),
            np.ascontiguousarray(feature_matrix.T),
        )
        broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

        @pandas_udf(PREDICTION_SCHEMA)
        def predict(
            batches: Iterator[tuple[pd.Series, pd.Series]],
        ) -> Iterator[pd.DataFrame]:
            for ids, vectors in batches:
                yield _predict_batch(
                    broadcast_model.value,
                    ids if leave_self_out else None,
                    vectors,
                    settings.neighbours,
                )

        valid_features = when(settings.is_usable(), col("features"))
        return rows.withColumn("_scored", predict("id", valid_features)).select(
            *rows.columns, "_scored.*"
        )

    def check_recall(self, labelled_df: DataFrame, min_recall: float) -> DataFrame:
        """Compute leave-one-out recall per label over the valid rows and check it against ``min_recall``."""
        valid_df = labelled_df.where(
            self.settings.is_usable() & col("label").isNotNull()
        )
        total_count = count("*")
        correct_count = count_if(col("predicted_label") == col("label"))
        return (
            self.score(valid_df, leave_self_out=True)
            .groupBy("label")
            .agg(
                total_count.alias("line_count"),
                correct_count.alias("correct_count"),
                (correct_count / total_count).alias("recall"),
            )
            .withColumn("status", success_or_error(col("recall") >= min_recall))
        )


def _predict_batch(
    model: tuple[np.ndarray, ...],
    query_ids: pd.Series | None,
    vectors: pd.Series,
    k: int,
) -> pd.DataFrame:
    """Score one Arrow batch. ``model`` holds the ids, labels and transposed feature matrix, all sorted by id."""
    ids, labels, sample_features = model
    predictions = np.zeros((len(vectors), 3), dtype=np.int64)
    valid_indices = np.flatnonzero(vectors.notna()) if len(ids) else []
    block_size = max(1, _BLOCK_VALUES // max(1, len(ids)))
    for start in range(0, len(valid_indices), block_size):
        block_indices = valid_indices[start : start + block_size]
        distances = _squared_distances(
            np.stack(vectors.to_numpy()[block_indices]).astype(np.float64),
            sample_features,
        )
        if query_ids is not None:
            distances[query_ids.to_numpy()[block_indices, None] == ids] = np.inf
        predictions[block_indices] = _majority_vote(distances, ids, labels, k)
    null_mask = predictions[:, 1] == 0
    columns = (
        pd.arrays.IntegerArray(np.ascontiguousarray(column), null_mask)
        for column in predictions.T
    )
    return pd.DataFrame(dict(zip(("predicted_label", "votes", "nearest_id"), columns)))


def _squared_distances(
    query_points: np.ndarray, sample_features: np.ndarray
) -> np.ndarray:
    # Summing squared differences preserves distance ties, which rounding in a matrix product would break.
    distances = np.zeros((len(query_points), sample_features.shape[1]))
    diff = np.empty_like(distances)
    with np.errstate(over="ignore"):
        for query_values, sample_values in zip(query_points.T, sample_features):
            np.subtract(query_values[:, None], sample_values, out=diff)
            distances += np.square(diff, out=diff)
    # Clamp overflows, because infinity is reserved as the sentinel for excluded candidates.
    return np.minimum(distances, np.finfo(np.float64).max, out=distances)


def _majority_vote(
    distances: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the majority label, its vote count and the nearest id for each row of ``distances``."""
    rows = np.arange(len(distances))
    neighbour_indices = np.empty((len(rows), k), dtype=np.intp)
    is_valid = np.empty((len(rows), k), dtype=bool)
    for rank in range(k):
        neighbour_indices[:, rank] = closest = distances.argmin(axis=1)
        is_valid[:, rank] = distances[rows, closest] < np.inf
        distances[rows, closest] = np.inf
    neighbour_labels = labels[neighbour_indices]
    votes = (
        (neighbour_labels[:, :, None] == neighbour_labels[:, None, :])
        & is_valid[:, None, :]
    ).sum(axis=2)
    majority_index = np.lexsort((neighbour_labels, -votes))[:, 0]
    return np.column_stack(
        (
            neighbour_labels[rows, majority_index],
            votes[rows, majority_index],
            ids[neighbour_indices[:, 0]],
        )
    )
