"""Scalability tests for shuffle counts, column pruning, skew handling and long graph chains."""

import random
import re
from collections import Counter
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from billwright.jobs import JOBS
from billwright.operators import (
    archive,
    graphs,
    grouping,
    prices,
    sheet_numbers,
    spelling,
    workbooks,
)
from billwright.operators.rule_items import parse_invoices
from billwright.sources.partitioned_table import PartitionedTable, Partitioning
from billwright.sources.tables import PARSING_TASKS_SETTING, Tables
from tests import odd_tables
from tests.brute_force.archive import assign_sheet_names, find_nearest_common_spellings
from tests.support import Dataset, assert_same_rows, group_by_key, write_tables

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    with configured(df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def create_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), columns)
    )


def test_rule_parser_avoids_shuffles_python_udfs_and_repeated_regexes(spark, made):
    plan = get_physical_plan(
        parse_invoices(Tables(spark, made.folder).read("invoice_files"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert [plan.count(label) for label in ("ephone", "Balance Due", "QUANTITY")] == [
        1,
        1,
        1,
    ]
    assert "ReadSchema: struct<file_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("conform_reply_lines", "```csv"),
        ("map_supplier_headings", "```csv"),
        ("json_reply_items", "```json"),
        ("top_products_by_account", "(?!batch"),
    ],
)
def test_filter_pushdown_does_not_duplicate_parsing(spark, made, name, parser):
    plan = get_physical_plan(JOBS[name](spark, made.folder))
    assert plan.count(parser) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_current_lines_shuffles_value_columns_once(spark, made):
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(
            archive.current_lines(
                Tables(spark, made.folder).read("extracted_lines")
            ).select("price")
        )
    plan_above_value_scan = plan[: plan.index("price:string")]
    assert (
        plan_above_value_scan.count("Exchange") == 1 and plan.count("price:string") == 1
    )
    assert "description" not in plan


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = grouping.join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined_df.collect()) == {
            20_000: 20_000,
            1: 40_000,
        }
        assert "skew=true" in get_physical_plan(joined_df)


def test_current_lines_uses_skew_join_for_large_document(spark):
    lines_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id) AS doc_id",
        "if(id % 30 = 1, 1, 2) AS run_no",
        "hash(id) AS line_no",
    )
    with configured(spark, LARGE_SCALE_CONF):
        current_df = archive.current_lines(lines_df)
        assert sorted(current_df.collect()) == sorted(
            set(lines_df.where("run_no = 2").collect())
        )
        assert "skew=true" in get_physical_plan(current_df)


def test_number_rows_splits_hot_key_across_partitions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position)
        for position in rng.sample(range(-(10**12), 10**12), 8000)
    ]
    numbered_df = grouping.number_rows(
        create_df(spark, rows, "key", "place"), ["key"], ["place"], "index"
    )
    assert_same_rows(
        numbered_df,
        [
            {"key": key, "place": position, "index": index}
            for key, group in group_by_key(rows, lambda row: row[0]).items()
            for index, position in enumerate(sorted(position for _, position in group))
        ],
    )
    slice_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 0.4 * len(rows)


def test_large_sheet_name_groups_are_resolved_in_parallel(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    common_prefix = "A name that is cut before its number "
    requested_names = [(1, f"{common_prefix}{n}") for n in range(300)] + [
        (1, f"Week_{n}") for n in range(300)
    ]
    requested_names += [(1, "A" + "?" * n) for n in range(300)] + [
        (1, "A_1"),
        (1, "A_3_Items"),
        (1, "A_Items"),
    ]
    requested_names += [
        (rng.randrange(2, 200), rng.choice(odd_tables.SHEET_NAMES)) for _ in range(1200)
    ]
    records = [
        {
            "record_id": n,
            "workbook_id": workbook_id,
            "sheet_name": name,
            "invoice": {"items": [{}] * rng.randint(0, 1)},
        }
        for n, (workbook_id, name) in enumerate(
            rng.sample(requested_names, len(requested_names))
        )
    ]
    dataset = Dataset(write_tables(tmp_path, sheet_records=records))
    original_claim = workbooks._claim_in_one_task
    single_task_inputs = []
    monkeypatch.setattr(
        workbooks,
        "_claim_in_one_task",
        lambda df: single_task_inputs.append(df) or original_claim(df),
    )
    named_df = workbooks.name_sheets(
        Tables(spark, dataset.folder).read("sheet_records")
    )
    assert_same_rows(named_df, assign_sheet_names(dataset))
    assert single_task_inputs[0].where("workbook_id = 1").count() == 7


def test_colliding_sheet_names_match_reference_when_groups_span_tasks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(9)
    suffixes = ["", "", "_1", "_2", "_3", "_0", "_02", "_Items"]
    colliding = [
        (n % 6, "A" + "".join(rng.choices(suffixes, k=2)) + "?" * n) for n in range(400)
    ]
    # Use two explicitly numbered names per auto-numbered sheet so that generated suffixes keep colliding with them.
    interleaved = [
        (6, "B" + "?" * n if n % 3 == 0 else f"B_{n - n // 3}") for n in range(900)
    ]
    mixed = [(7, "C" + "?" * n) for n in range(300)] + [
        (7, f"C_{n}") for n in rng.sample(range(1, 900), 400)
    ]
    requested_names = [
        *colliding,
        *interleaved,
        *rng.sample(mixed, 700),
        (7, "C_" + "9" * 25),
        (8, "D"),
        (8, "D?"),
        (8, "D_1"),
    ]
    records = [
        {
            "record_id": n,
            "workbook_id": workbook_id,
            "sheet_name": name,
            "invoice": {"items": [{}] * rng.randint(0, 1)},
        }
        for n, (workbook_id, name) in enumerate(requested_names)
    ]
    dataset = Dataset(write_tables(tmp_path, sheet_records=records))
    passes = []
    original_corrected = sheet_numbers._corrected
    monkeypatch.setattr(
        sheet_numbers,
        "claim_names",
        partial(sheet_numbers.claim_names, numbers_per_slice=8),
    )
    monkeypatch.setattr(
        sheet_numbers,
        "_corrected",
        lambda *args: passes.append(1) or original_corrected(*args),
    )
    named_df = workbooks.name_sheets(
        Tables(spark, dataset.folder).read("sheet_records"), turns_per_task=3
    )
    assert_same_rows(named_df, assign_sheet_names(dataset))
    # The longest queue spans about 90 slices; processing them sequentially would take one pass per slice.
    assert 0 < len(passes) <= 12


@pytest.mark.parametrize("name", ["unit_price_outliers", "cheapest_recent_supplier"])
def test_price_reports_parse_archive_once(spark, made, monkeypatch, name):
    original_materialize = prices.materialize
    plans = []
    monkeypatch.setattr(
        prices,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    plans.append(get_physical_plan(JOBS[name](spark, made.folder)))
    assert "".join(plans).count("(?!batch") == 1


def test_texts_are_repartitioned_for_parsing_only_when_configured(spark, made):
    assert "Exchange" not in get_physical_plan(Tables(spark, made.folder).texts())
    spark.conf.set(PARSING_TASKS_SETTING, "7")
    try:
        assert re.search(
            r"hashpartitioning\(file_id\S*, 7\)",
            get_physical_plan(Tables(spark, made.folder).texts()),
        )
    finally:
        spark.conf.unset(PARSING_TASKS_SETTING)


def test_merge_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    def make_lines(ids_df, run_no):
        return ids_df.selectExpr(
            "id AS doc_id",
            f"{run_no} AS run_no",
            "1 AS line_no",
            "md5(string(id)) AS value",
        )

    initial_df = make_lines(spark.range(100_000), 1)
    row_counts = []
    partitioning = Partitioning.by_range("doc_id", 5000)
    table = PartitionedTable(
        spark, str(tmp_path), initial_df.schema, archive.current_lines, partitioning
    )
    table.merge(initial_df)
    files_before = set(table.read().inputFiles())
    for run_no in (2, 3):
        table.merge(
            make_lines(spark.range(7, 8), run_no),
            lambda _, *dfs: row_counts.extend(df.count() for df in dfs),
        )
    files_after = set(table.read().inputFiles())
    assert (
        row_counts == [5000] * 4
        and len(files_after) == len(files_before) == 20
        and len(files_after - files_before) == 1
    )
    assert dict(table.read().groupBy("run_no").count().collect()) == {1: 99_999, 3: 1}


def test_median_is_exact_across_price_buckets(spark):
    rng = random.Random(5)
    rows = [
        (
            f"p{rng.randrange(60)}",
            rng.choice([1, 99, 100, 101, 250, rng.randrange(10**6)]),
        )
        for _ in range(400)
    ]
    assert_same_rows(
        prices.compute_median_prices(create_df(spark, rows, "product", "price")),
        [
            {
                "product": product,
                "line_count": len(group),
                "median_price": sorted(group)[(len(group) - 1) // 2][1],
            }
            for product, group in group_by_key(rows, lambda row: row[0]).items()
        ],
    )


def test_connected_components_handles_long_chains_and_star_graph(spark):
    nodes = random.Random(6).sample(range(10**6), 900)
    chains = [nodes[:300], nodes[300:600]]
    star_nodes = nodes[600:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [(max(star_nodes), node) for node in star_nodes] + edges[:20]
    # Tiny Arrow batches limit the edges a task sees at once, forcing the distributed passes to merge the components.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components_df = graphs.connected_components(
            create_df(spark, edges, "a", "b"), batches_at_once=1
        )
    assert sorted(components_df.collect()) == sorted(
        (node, min(component))
        for component in (*chains, star_nodes)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("length", [3, 4, 16, 300])
def test_find_roots_resolves_chain_and_excludes_cycles(spark, length):
    chain_edges = [(node + 1, node) for node in range(length)]
    cyclic_edges = [
        (-1, -2),
        (-2, -1),
        *[(node - 1, node) for node in range(-2, -40, -1)],
    ]
    roots_df = graphs.find_roots(
        create_df(spark, chain_edges + cyclic_edges, "node", "parent")
    )
    assert sorted(roots_df.collect()) == [
        (node, 0, node) for node in range(1, length + 1)
    ]


@pytest.mark.parametrize("crowd", [0, 120])
def test_finds_all_spelling_matches_within_edit_distance_two(spark, crowd):
    rng = random.Random(7)

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "📦"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    common_products = [
        "".join(rng.choices("abé📦", k=length))
        for length in (1, 2, 3, 5, 5, 6, 20, *range(61, 69), 150)
    ]
    similar_products = [
        "".join(rng.choices("cdefgh", k=6)) + "tab" for _ in range(crowd)
    ]
    counts = {
        add_typos(product): rng.choice([1, 1, 2, 10])
        for product in common_products * 12 + similar_products * 3
    }
    counts = {
        **counts,
        **{
            product: rng.choice([10, 20, 100])
            for product in common_products + similar_products
        },
    }
    counts.pop("", None)
    lines_df = create_df(
        spark, [(product,) for product in Counter(counts).elements()], "product"
    )
    matches_df = spelling.find_spelling_matches(lines_df)
    assert ("overlay" in get_physical_plan(matches_df)) == bool(crowd)
    assert_same_rows(matches_df, find_nearest_common_spellings(counts))
