import json
import random
from collections import deque
from unittest import mock

from pyspark.sql.functions import (
    contains,
    get_json_object,
    lit,
    lower,
    replace,
    substring_index,
)

from tablegate.operators import graph, lineage
from tablegate.sources.datasets import read_table
from tests.helpers import make_df, collect_sorted_rows, table

SQL_CASES = [
    (
        "SELECT * FROM a.x CROSS JOIN `p-1.b.y` JOIN c . z USING (k)",
        ["a.x", "c.z", "p-1.b.y"],
        [],
    ),
    (
        "select 1 from x AS l, `My Table` r, unnest(r.v) where a is distinct from b",
        ["My Table", "x"],
        [],
    ),
    (
        "SELECT 'FROM no' /* FROM no */, EXTRACT(DAY FROM ts) -- JOIN no\nFROM(SELECT * FROM x)",
        ["x"],
        [],
    ),
    (
        "WITH t AS (SELECT * FROM x), u(k) AS (SELECT * FROM t) INSERT INTO y (k) SELECT * FROM u",
        ["x"],
        ["y"],
    ),
    ("CREATE OR REPLACE TABLE d.y AS SELECT * FROM x ORDER BY a, b", ["x"], ["d.y"]),
    (
        "MERGE INTO y USING x ON y.k = x.k WHEN MATCHED THEN UPDATE SET v = 1",
        ["x"],
        ["y"],
    ),
    (
        "DELETE FROM y WHERE k IN (SELECT k FROM x); UPDATE z SET v = 1",
        ["x"],
        ["y", "z"],
    ),
    ("SELECT 1", [], []),
    ("INSERT ds.t1 VALUES (1, 'a;b'); DELETE ds.t WHERE true", [], ["ds.t", "ds.t1"]),
    (
        "SELECT * FROM (SELECT * FROM a) x, d.b, UNNEST(x.v) u, c JOIN e ON f(1, 2), g",
        ["a", "c", "d.b", "e", "g"],
        [],
    ),
    (
        "WITH Recent AS (SELECT * FROM x) SELECT * FROM recent; SELECT * FROM Recent",
        ["Recent", "x"],
        [],
    ),
    ("SELECT * FROM (x JOIN y ON true)", ["x", "y"], []),
    (
        'SELECT "copied from backup", TRIM(LOWER(x) FROM y), `from` FROM d.a t, T.items',
        ["d.a"],
        [],
    ),
    (
        r"UPDATE `p`.d.`a (copy); from` SET v = 'it\'s from z' FROM d.d d, b",
        ["b", "d.d"],
        ["p.d.a (copy); from"],
    ),
    (
        "MERGE y USING (SELECT * FROM x) s ON true WHEN NOT MATCHED THEN INSERT (a, b) VALUES (1, 2)",
        ["x"],
        ["y"],
    ),
]


def compute_bfs_distances(edges, origins):
    for origin in origins:
        distances, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            yield node, origin, distances[node]
            for target in {
                target for source, target in edges if source == node
            } - distances.keys():
                distances[target] = distances[node] + 1
                queue.append(target)


def collect_distances(spark, edges, origins, **options):
    input_dfs = make_df(spark, "source int, target int", *edges), make_df(
        spark, "node int", *zip(origins)
    )
    return collect_sorted_rows(graph.compute_shortest_paths(*input_dfs, **options))


def test_shortest_paths_match_bfs_on_cyclic_graph(spark):
    rng = random.Random(4)
    edges = {
        (node, node + rng.choice([-3, 1, 2])) for node in range(40) for _ in range(3)
    }
    origins = [0, 1, 20, 99]
    expected = sorted(compute_bfs_distances(edges, origins))
    assert collect_distances(spark, edges, origins) == expected
    nearest_by_node = {
        row[0]: row for row in sorted(expected, key=lambda row: row[::-1], reverse=True)
    }
    assert collect_distances(spark, edges, origins, nearest_only=True) == sorted(
        nearest_by_node.values()
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    extend_spy = mock.Mock(wraps=graph._extend)
    monkeypatch.setattr(graph, "_extend", extend_spy)
    assert collect_distances(spark, [(n, n + 1) for n in range(300)], [0]) == [
        (n, 0, n) for n in range(301)
    ]
    assert extend_spy.call_count <= 10


def test_hub_node_avoids_self_join_without_slowing_convergence(spark, monkeypatch):
    extend_spy = mock.Mock(wraps=graph._extend)
    monkeypatch.setattr(graph, "_extend", extend_spy)
    hub_edges = [(-n, 0) for n in range(1, 1100)] + [(0, n) for n in range(1, 1100)]
    edges = hub_edges + [(n, n + 1) for n in range(1099, 1099 + 24)]
    assert collect_distances(spark, edges, [-1]) == sorted(
        compute_bfs_distances(edges, [-1])
    )
    assert extend_spy.call_count <= 7
    assert extend_spy.call_args.args[2].count() < 2 * len(edges)


def collect_lineage_edges(spark, *sql_texts):
    documents = (
        {"document": json.dumps({"configuration": {"query": {"query": sql}}})}
        for sql in sql_texts
    )
    edges_df = lineage.extract_edges_from_sql(table(spark, "sql_jobs", *documents))
    return [
        (sql_texts[job_id - 1], *edge)
        for job_id, *edge in collect_sorted_rows(edges_df)
    ]


def test_extracts_input_and_output_tables_from_sql(spark):
    expected = [
        (sql, direction, name)
        for sql, *table_lists in SQL_CASES
        for direction, table_names in zip(("input", "output"), table_lists)
        for name in table_names
    ]
    assert collect_lineage_edges(spark, *(sql for sql, _, _ in SQL_CASES)) == expected


def test_unparseable_statements_are_flagged_without_inferring_tables(spark):
    # Synthetic statements, deliberately truncated.
    invalid_sqls = [
        "SELECT * FROM `d.t",
        "SELECT 'a FROM x",
        "SELECT f(1 FROM x",
        "SELECT 1 /* a",
        "CALL p()",
        "",
        None,
    ]
    partly_valid_sql = "SELECT * FROM x; SELECT * FROM y JOIN"
    flagged = [(sql, "unreadable", None) for sql in [partly_valid_sql, *invalid_sqls]]
    assert collect_lineage_edges(spark, partly_valid_sql, *invalid_sqls) == [
        (partly_valid_sql, "input", "x"),
        *flagged,
    ]


def test_sql_lineage_only_adds_edges_missing_from_document(spark):
    query = {
        "query": "INSERT INTO y SELECT * FROM d.x JOIN q.e.z",
        "defaultDataset": {"datasetId": "home"},
    }
    query_with_destination = {
        **query,
        "destinationTable": {"projectId": "p", "datasetId": "home", "tableId": "y"},
    }
    documents = [
        {"jobReference": {"projectId": "p"}, "configuration": {"query": config}}
        for config in (query, query_with_destination)
    ]
    jobs_df = table(
        spark,
        "query_jobs",
        *({"document": json.dumps(document)} for document in documents),
        {}
    )
    assert collect_sorted_rows(
        lineage.extract_edges_from_sql(jobs_df.union(jobs_df))
    ) == [
        ("1", "input", "p.d.x"),
        ("1", "input", "q.e.z"),
        ("1", "output", "p.home.y"),
        ("2", "input", "p.d.x"),
        ("2", "input", "q.e.z"),
        ("3", "unreadable", None),
    ]


def test_sql_lineage_recovers_held_out_inputs_of_real_documents(spark, regular_data):
    jobs_df = read_table(spark, regular_data, "query_jobs")
    masked_df = jobs_df.withColumn(
        "document", replace("document", lit("referencedTables"), lit("heldOut"))
    )
    sql_df = jobs_df.select(
        "job_id",
        get_json_object("document", "$.configuration.query.query").alias("sql"),
    )

    def get_inputs(edges_df):
        return edges_df.where("direction = 'input'").withColumn(
            "table", substring_index("table_name", ".", -2)
        )

    # Some documents also list the job's own destination as an input, which its SQL does not reference.
    declared_df = (
        get_inputs(lineage.get_table_edges(jobs_df))
        .join(sql_df, "job_id")
        .where(contains("sql", "table"))
    )
    expected = set(collect_sorted_rows(declared_df, "job_id", "table"))
    derived = set(
        collect_sorted_rows(
            get_inputs(lineage.extract_edges_from_sql(masked_df)), "job_id", "table"
        )
    )
    assert expected <= derived
    assert len(expected) > 0.95 * len(derived)


def test_sql_script_inputs_match_declared_inputs(spark, regular_data):
    jobs_df = read_table(spark, regular_data, "sql_jobs")
    masked_df = jobs_df.withColumn(
        "document", replace("document", lit("referencedTables"), lit("heldOut"))
    )

    def collect_inputs(edges_df):
        tables_df = edges_df.where("direction = 'input'").select(
            "job_id", lower(substring_index("table_name", ".", -1))
        )
        return set(collect_sorted_rows(tables_df))

    declared = collect_inputs(lineage.get_table_edges(jobs_df))
    assert (
        {
            edge
            for edge in collect_inputs(lineage.extract_edges_from_sql(masked_df))
            if edge[0] in dict(declared)
        }
        == declared
        != set()
    )


def test_malformed_documents_do_not_fail_job(spark):
    # Synthetic documents; all but the last are deliberately malformed.
    documents = [
        None,
        "",
        '{"status": {',
        "{} trailing",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"status": 5}',
    ]
    events_df = lineage.build_job_events(
        table(spark, "query_jobs", *({"document": text} for text in documents))
    )
    assert [
        status for _, status in collect_sorted_rows(events_df, "job_id", "status")
    ] == ["unreadable"] * 7 + ["success"]
