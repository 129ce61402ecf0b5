import operator
import random
import statistics
import unicodedata
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from tablegate.operators.neighbours import ModelSettings, NeighbourModel
from tablegate.operators.user_code import (
    apply_python,
    evaluate_groups,
    map_reduce_groups,
)
from tablegate.plans.compute import examples, queries
from tablegate.plans.compute.words import count_words_to_folder
from tests.helpers import make_df, query_duckdb, collect_sorted_rows

POINTS_SCHEMA = "id bigint, label int, features array<double>"


def brute_force_knn_predict(point, sample, k):
    def squared_distance(row):
        return sum((a - b) ** 2 for a, b in zip(point, row[2]))

    nearest = sorted(sample, key=lambda row: (squared_distance(row), row[0]))[:k]
    votes = Counter(label for _, label, _ in nearest)
    label = min(votes, key=lambda candidate: (-votes[candidate], candidate))
    return label, votes[label], nearest[0][0]


def test_user_function_job_matches_plain_python(spark, any_data):
    def expected_row(row_id, value, name):
        clean_name = (
            None
            if name is None
            else unicodedata.normalize("NFC", name.strip(" ").casefold())
        )
        return row_id, None if value is None else value * 0.5 + 10, clean_name

    _, input_rows = query_duckdb(
        "SELECT row_id, value, name FROM measurements", any_data
    )
    assert Counter(
        collect_sorted_rows(queries.apply_user_function(spark, any_data))
    ) == Counter(expected_row(*row) for row in input_rows)


@pytest.mark.parametrize("batch_size", [1, 1000])
def test_arrow_batching_preserves_types_and_large_integers(spark, batch_size):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    df = make_df(
        session,
        "row_id bigint, value bigint, name string",
        (2**62 + 1, None, None),
        (None, 3, " ẞ "),
    )
    cleaned_df = apply_python(
        df.coalesce(1), examples.rescale_and_clean, examples.CLEANED_SCHEMA, 2, offset=1
    )
    assert collect_sorted_rows(cleaned_df) == [
        (None, 7.0, "ss"),
        (2**62 + 1, None, None),
    ]


def test_user_function_exception_fails_job(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        apply_python(
            spark.range(1, numPartitions=1), lambda batch: 1 / 0, "id bigint"
        ).collect()


def test_evaluate_groups_passes_large_group_in_single_call(spark):
    files_df = spark.range(300_002).selectExpr(
        "if(id = 0, null, 'hot') AS folder",
        "if(id = 77, '_SUCCESS', string(id)) AS name",
        "id AS size",
    )

    def evaluate_folder(files):
        names, sizes = zip(*((file["name"], file["size"]) for file in files))
        return {"marked": "_SUCCESS" in names, "median": statistics.median(sizes)}

    result_df = evaluate_groups(
        files_df, ["folder"], evaluate_folder, "marked boolean, median bigint"
    )
    assert collect_sorted_rows(result_df) == [(None, False, 0), ("hot", True, 150_001)]


def test_map_reduce_merges_partial_aggregates_of_small_groups(spark):
    def summarize(records):
        return Counter(calls=1, total=sum(record["id"] for record in records))

    df = spark.range(100).selectExpr("id < 1 AS is_first", "id")
    reduced_df = map_reduce_groups(
        df,
        ["is_first"],
        summarize,
        operator.add,
        dict,
        "calls int, total int",
        shares=4,
    )
    assert collect_sorted_rows(reduced_df) == [(False, 4, 4950), (True, 1, 0)]


@pytest.mark.parametrize("leave_self_out", [False, True])
def test_knn_scores_match_brute_force_with_many_ties(spark, leave_self_out):
    rng = random.Random(5)
    points = [
        (n, rng.randint(-1, 2), [float(rng.randint(0, 3)) for _ in range(2)])
        for n in range(200)
    ]
    points_df = make_df(spark, POINTS_SCHEMA, *points)
    model = NeighbourModel.fit(
        points_df, ModelSettings(neighbours=4, feature_count=2, sample_size=30)
    )
    sample = collect_sorted_rows(model.sample, "id", "label", "features")
    expected = [
        (
            n,
            *brute_force_knn_predict(
                point, [row for row in sample if row[0] != n or not leave_self_out], 4
            ),
        )
        for n, _, point in points
    ]
    assert (
        collect_sorted_rows(
            model.score(points_df, leave_self_out),
            "id",
            "predicted_label",
            "votes",
            "nearest_id",
        )
        == expected
    )


def test_knn_predicts_null_for_invalid_features_or_no_neighbours(spark):
    invalid_vectors = [
        None,
        [1.0],
        [1.0, None],
        [1.0, float("inf")],
        [1.0, float("nan")],
    ]
    points_df = make_df(
        spark,
        POINTS_SCHEMA,
        (0, 7, [0.0, 0.0]),
        (1, None, [1e300, 1.0]),
        *((2, 1, vector) for vector in invalid_vectors),
    )
    settings = ModelSettings(3, 2, 10)

    def collect_non_null_predictions(model, **options):
        return collect_sorted_rows(
            model.score(points_df, **options)
            .select("id", "predicted_label", "votes")
            .dropna()
        )

    assert collect_non_null_predictions(NeighbourModel.fit(points_df, settings)) == [
        (0, 7, 1),
        (1, 7, 1),
    ]
    assert collect_non_null_predictions(
        NeighbourModel.fit(points_df, settings), leave_self_out=True
    ) == [(1, 7, 1)]
    assert (
        collect_non_null_predictions(NeighbourModel.fit(points_df.limit(0), settings))
        == []
    )


def test_sample_is_uniform_deterministic_and_saved_with_settings(spark, root):
    points_df = spark.range(20_000).selectExpr(
        "id", "int(id < 5000) AS label", "array(id) AS features"
    )
    NeighbourModel.fit(points_df, ModelSettings(3, 1, 1000)).save(root)
    loaded = NeighbourModel.load(root)
    assert loaded.settings == ModelSettings(3, 1, 1000)
    assert collect_sorted_rows(loaded.sample) == collect_sorted_rows(
        NeighbourModel.fit(points_df.repartition(7), loaded.settings).sample
    )
    assert loaded.sample.where("label = 1").count() == pytest.approx(250, abs=70)


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(ValueError):
        ModelSettings(neighbours=3, feature_count=1000, sample_size=1_000_000)


def test_sampled_model_approximates_full_training_set(spark, regular_data, monkeypatch):
    sampled_results = collect_sorted_rows(
        queries.train_and_score_classifier(spark, regular_data).where("is_valid")
    )
    monkeypatch.setattr(
        queries, "LINE_MODEL", replace(queries.LINE_MODEL, sample_size=100_000)
    )
    full_results = collect_sorted_rows(
        queries.train_and_score_classifier(spark, regular_data).where("is_valid")
    )
    assert len(set(sampled_results) & set(full_results)) >= 0.95 * len(full_results)


def test_word_counts_are_written_as_tab_separated_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "text").write_text('a  "b"\ta\r\nA,\fa\n\n', encoding="utf-8")
    counts_df = count_words_to_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(counts_df) == [('"b"', 1), ("A,", 1), ("a", 3)]
    lines = [
        line
        for file in (tmp_path / "out").glob("*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ['"b"\t1', "A,\t1", "a\t3"]
