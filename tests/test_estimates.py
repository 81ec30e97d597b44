"""Test approximate aggregates against exact counts, and models against baselines and holdouts."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetfold.jobs import estimates, quality
from fleetfold.models.record_links import (
    BLOCKING_FIELDS,
    candidate_pairs,
    serial_pairs,
    unmatched_records,
)
from fleetfold.models.size_classes import server_size_classes
from fleetfold.models.specint import estimate_specint
from fleetfold.models.tiers import infer_app_tier
from fleetfold.plans import profiling
from fleetfold.sources.schemas import NAME_COLUMNS
from fleetfold.sources.tables import Estate
from fleetfold.workspace import materialize
from tests.support import assert_rows, estate, read_records, write_estate


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def normalize_text(text):
    return (text or "").strip(" ").lower()


def short_name(text):
    return normalize_text((text or "").split(".")[0])


def is_positive(number):
    return number is not None and number > 0


def get_evaluation_row(output_dir, name):
    (row,) = pq.read_table(output_dir / f"{name}_evaluation").to_pylist()
    return row


def test_approx_distinct_hosts(spark, data_dir):
    names = {
        table: [
            short_name(row[column])
            for row in read_records(data_dir, table)
            if short_name(row[column]) and row.get("hostname__type", "text") == "text"
        ]
        for table, column in NAME_COLUMNS.items()
    }
    names["all"] = sum(names.values(), [])
    actual = quality.approx_distinct_hosts(spark, data_dir).collect()
    assert sorted(row.table_name for row in actual) == sorted(names)
    for table, row_count, estimate in actual:
        assert row_count == len(names[table])
        assert estimate == pytest.approx(len(set(names[table])), rel=0.03, abs=1)


def test_approx_distinct_hosts_ignores_case_duplicates_and_order(spark):
    rows = [{"hostname": f"host{i}"} for i in range(30_000)]
    duplicated = rows[::-1] + [
        {"hostname": row["hostname"].upper()} for row in rows[:9_000]
    ]
    first, second = (estate(spark, vm_hosts=hosts) for hosts in (rows, duplicated))
    first = first.replacing(vm_hosts=first["vm_hosts"].coalesce(1))
    expected = profiling.approx_distinct_hosts(first).drop("row_count").collect()
    assert_rows(profiling.approx_distinct_hosts(second).drop("row_count"), *expected)


def test_approx_size_percentiles(spark, data_dir):
    values = defaultdict(list)
    for row in read_records(data_dir, "inventory"):
        for field in filter(
            lambda field: is_positive(row[field]), profiling.PERCENTILE_FIELDS
        ):
            values[normalize_text(row["server_model"]), field].append(row[field])
    actual = quality.approx_size_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in actual} == {
        k: len(v) for k, v in values.items()
    }
    for row in actual:
        group = np.array(values[row[:2]])
        for name, quantile in profiling.PERCENTILES.items():
            assert row[name] in group
            assert (group < row[name]).mean() <= quantile + 0.005
            assert (group <= row[name]).mean() >= quantile - 0.005


def test_frequent_identifiers_with_long_tail(spark):
    counts = {"template": 26_000, "just frequent": 400, "just rare": 199, "": 5_000}
    names = [f" {name.upper()}" for name, count in counts.items() for _ in range(count)]
    names += [f"host{i}" for i in range(85_000 - len(names))]
    random.Random(0).shuffle(names)
    inventory_df = estate(spark, inventory=[{"hostname": name} for name in names])[
        "inventory"
    ]
    actual = {
        row[:2]: row[2]
        for row in profiling.frequent_identifiers(inventory_df).collect()
    }
    expected = {
        ("hostname", name): counts[name] for name in ("template", "just frequent")
    }
    assert actual == pytest.approx(expected, abs=50)


def test_frequent_identifiers(spark, data_dir):
    actual = quality.frequent_identifiers(spark, data_dir).collect()
    for column in profiling.IDENTIFIER_COLUMNS:
        values = (
            normalize_text(row[column]) for row in read_records(data_dir, "inventory")
        )
        counts = Counter(filter(None, values))
        reported = {
            name: estimate for source, name, estimate in actual if source == column
        }
        assert {name for name in counts if counts[name] >= counts.total() / 200} <= set(
            reported
        )
        for name, estimate in reported.items():
            assert abs(estimate - counts[name]) <= counts.total() / 400 <= counts[name]


def test_audit_sample(spark, data_dir):
    rows = {row["row_id"]: row for row in read_records(data_dir, "server_list")}
    strata = {
        row_id: (normalize_text(row["data_center"]), normalize_text(row["app_tier"]))
        for row_id, row in rows.items()
    }
    sizes = Counter(strata.values())
    sample = quality.audit_sample(spark, data_dir).collect()
    sample_sizes = Counter(strata[row_id] for row_id in {row.row_id for row in sample})
    assert sample_sizes == {
        stratum: math.ceil(size / 20) for stratum, size in sizes.items()
    }
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(rows))
    for row_id, name, *stratum, size, _ in sample:
        assert name == rows[row_id]["system_name"]
        assert (tuple(stratum), size) == (strata[row_id], sizes[strata[row_id]])


def test_specint_estimates_beat_per_cpu_baseline(spark, data_dir, tmp_path):
    actual = {
        row[0]: row
        for row in estimates.estimate_specint(spark, data_dir, tmp_path).collect()
    }
    rows = [
        row
        for row in read_records(data_dir, "inventory")
        if is_positive(row["num_cores"])
    ]
    assert set(actual) == {row["row_id"] for row in rows}
    log_scores_by_cpu = defaultdict(list)
    errors = []
    predictions_by_input = defaultdict(set)
    for row in rows:
        _, known, predicted = actual[row["row_id"]]
        assert 0 < predicted < math.inf
        assert known == (row["specint"] if is_positive(row["specint"]) else None)
        cpu = normalize_text(row["cpu_model"])
        predictions_by_input[
            cpu, normalize_text(row["server_model"]), row["num_cores"]
        ].add(predicted)
        if known:
            log_scores_by_cpu[cpu].append(math.log(known / row["num_cores"]))
            errors.append(math.log(predicted / known) ** 2)
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())
    baseline_mse = sum(
        np.var(group) * len(group) for group in log_scores_by_cpu.values()
    ) / len(errors)
    assert fmean(errors) < baseline_mse
    metrics = get_evaluation_row(tmp_path, "specint_estimates")
    assert metrics["held_out_rows"] > 0 and metrics["log_rmse"] < math.sqrt(
        baseline_mse
    )


def test_unseen_hardware_is_scored_unless_training_data_is_empty(spark):
    unseen = {"num_cores": 8.0, "cpu_model": "new", "server_model": "new"}
    labeled = {"num_cores": 4.0, "cpu_model": "old", "specint": 100.0}
    scores_df, _ = estimate_specint(
        estate(spark, inventory=[unseen, labeled])["inventory"]
    )
    assert_rows(scores_df, (1, None, 200.0), (2, 100.0, 100.0))
    scores_df, _ = estimate_specint(estate(spark, inventory=[unseen])["inventory"])
    assert_rows(scores_df, (1, None, None))


def test_tier_accuracy_meets_per_purpose_majority_baseline(spark, data_dir, tmp_path):
    actual = {
        row[0]: row
        for row in estimates.infer_app_tier(spark, data_dir, tmp_path).collect()
    }
    rows = read_records(data_dir, "server_list")
    assert len(actual) == len(rows)
    tier_counts = Counter(
        filter(None, (normalize_text(row["app_tier"]) for row in rows))
    )
    tiers_by_purpose = defaultdict(Counter)
    n_correct = 0
    for row in rows:
        _, known, predicted, confidence = actual[row["row_id"]]
        assert known == (normalize_text(row["app_tier"]) or None)
        assert predicted in tier_counts and 0 < confidence <= 1
        if known:
            tiers_by_purpose[normalize_text(row["purpose"])][known] += 1
            n_correct += predicted == known
    assert n_correct >= sum(
        max(counts.values()) for counts in tiers_by_purpose.values()
    )
    metrics = get_evaluation_row(tmp_path, "tier_suggestions")
    margin = 0.03 + 2 / math.sqrt(metrics["held_out_rows"])
    assert metrics["accuracy"] == pytest.approx(
        n_correct / tier_counts.total(), abs=margin
    )


def test_unseen_purpose_is_classified_by_its_tokens(spark):
    rows = [{"purpose": "order database", "app_tier": "DB"}] * 5
    rows += [{"purpose": "web front", "app_tier": "Web"}] * 20 + [
        {"purpose": "New Database (2)"}
    ]
    tiers_df, _ = infer_app_tier(estate(spark, server_list=rows)["server_list"])
    assert tiers_df.filter("known_tier IS NULL").first().predicted_tier == "db"
    tiers_df, _ = infer_app_tier(estate(spark, server_list=rows[-1:])["server_list"])
    assert_rows(tiers_df, (1, None, None, None))


def assert_compact_clusters(rows):
    points = np.log2([(row.cores, row.ram_gb) for row in rows])
    classes = np.array([row.size_class for row in rows])
    assert set(classes) == set(range(5))
    centroids = np.array([points[classes == label].mean(axis=0) for label in range(5)])
    assert np.allclose(2 ** centroids[classes], [row[-2:] for row in rows], rtol=1e-9)
    assert centroids.round(9).tolist() == sorted(centroids.round(9).tolist())
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[np.arange(len(rows)), classes].sum()
    assert inertia <= 1.01 * squared_distances.min(axis=1).sum()
    assert inertia <= 0.5 * points.var(axis=0).sum() * len(rows)


def test_size_classes(spark, data_dir):
    rows = estimates.server_size_classes(spark, data_dir).collect()
    expected = [
        (row["row_id"], row["cores"], row["ram_gb"])
        for row in read_records(data_dir, "server_list")
        if is_positive(row["cores"]) and is_positive(row["ram_gb"])
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_compact_clusters(rows)


def test_size_classes_for_unique_sizes_do_not_depend_on_partitioning(spark):
    sizes = np.random.default_rng(0).lognormal(2, 1, (6_000, 2))
    df = estate(spark, server_list=[{"cores": c, "ram_gb": r} for c, r in sizes])[
        "server_list"
    ]
    rows = server_size_classes(df).collect()
    assert_compact_clusters(rows)
    assert sorted(server_size_classes(df.repartition(3)).collect()) == sorted(rows)


def test_few_distinct_sizes_get_one_class_each(spark):
    sizes = [(6.0, 64.0), (6.0, 8.0), (6.0, 8.0), (6.000001, 8.0)]
    df = estate(spark, server_list=[{"cores": c, "ram_gb": r} for c, r in sizes])[
        "server_list"
    ]
    classes_df = server_size_classes(df).select("row_id", "size_class")
    assert_rows(classes_df, (1, 1), (2, 0), (3, 0), (4, 2))


def test_record_linkage_recovers_pairs_with_masked_serial_numbers(
    spark, sample_dir, tmp_path
):
    servers, inventory = (
        read_records(sample_dir, t) for t in ("server_list", "inventory")
    )
    serial_counts = Counter(row["serial_number"] for row in servers + inventory)
    inventory_names = {short_name(row["hostname"]) for row in inventory}
    inventory_id_by_serial = {row["serial_number"]: row["row_id"] for row in inventory}
    expected_links = {}
    for row in servers[::3]:
        serial = row["serial_number"]
        if serial_counts[serial] == 2 and serial in inventory_id_by_serial:
            row["serial_number"] = None
            if short_name(row["system_name"]) not in inventory_names:
                expected_links[row["row_id"]] = inventory_id_by_serial[serial]
    input_dir = write_estate(
        tmp_path / "data", server_list=servers, inventory=inventory
    )

    links = estimates.learn_record_links(spark, input_dir, tmp_path).collect()
    assert len({row.list_row for row in links}) == len(
        {row.inventory_row for row in links}
    )
    assert len({row.list_row for row in links}) == len(links)
    servers, inventory = (
        {row["row_id"]: row for row in rows} for rows in (servers, inventory)
    )
    for server, host in (
        (servers[row.list_row], inventory[row.inventory_row]) for row in links
    ):
        assert short_name(server["system_name"]) != (
            short_name(host["hostname"]) or None
        )
        assert normalize_text(server["serial_number"]) != (
            normalize_text(host["serial_number"]) or None
        )
    evaluated_links = [row for row in links if row.list_row in expected_links]
    is_correct = [
        expected_links[row.list_row] == row.inventory_row for row in evaluated_links
    ]
    assert fmean(is_correct) > 0.9
    assert sum(is_correct) > 0.6 * len(expected_links)
    metrics = get_evaluation_row(tmp_path, "record_links")
    assert (
        metrics["precision"] > 0.8
        and metrics["recall"] > 0.8 * metrics["candidate_recall"]
    )
    assert 0.7 < metrics["recall"] <= metrics["candidate_recall"] < 1


def test_large_blocks_are_split_without_losing_true_matches(spark):
    def make_machine(i):
        """Return a date and attributes for one of many machines with the same configuration."""
        day = datetime(2020, 1, 1) + timedelta(days=i % 60)
        return day, {"serial_number": f"s{i}", "environment": f"e{i % 20}", "os": "x"}

    servers, inventory = [], []
    for day, shared in map(make_machine, range(600)):
        servers.append(shared | {"cores": 4.0, "ram_gb": 8.0, "created_at": day})
        sizes = {"num_cores": 4.0, "installed_ram_gb": 8.0}
        inventory.append(shared | sizes | {"added_at": day + timedelta(days=40)})
    records_df = unmatched_records(
        estate(spark, server_list=servers, inventory=inventory)
    )
    pairs = (
        candidate_pairs(records_df, None).select("list_row", "inventory_row").collect()
    )
    assert set(pairs) >= {(row_id, row_id) for row_id in range(1, 601)}
    assert sorted(pairs) == [(a, b) for a in range(1, 601) for b in range(1, 601)]


def test_large_block_keeps_pairs_with_different_dates_and_attributes(
    spark, monkeypatch
):
    servers, inventory = [], []
    for i in range(200):
        day = datetime(2020, 1, 1) + timedelta(days=i % 5)
        shared = {"serial_number": f"s{i}", "os": "x"}
        fields = {"cores": 4.0, "ram_gb": 8.0, "environment": "prod", "created_at": day}
        servers.append(shared | fields)
        fields = {
            "environment": ("prod", "test", None)[i % 3],
            "added_at": day + timedelta(20),
        }
        inventory.append(shared | fields | {"num_cores": 4.0, "installed_ram_gb": 8.0})
    records_df = unmatched_records(
        estate(spark, server_list=servers, inventory=inventory[::-1])
    )
    pairs_df = candidate_pairs(records_df, None).select(
        "list_row", "inventory_row", "label", "features"
    )
    baseline = sorted(pairs_df.collect())
    assert sum(row.label for row in baseline) == 200
    assert [row[:2] for row in baseline] == [
        (a, b) for a in range(1, 201) for b in range(1, 201)
    ]

    monkeypatch.setattr("fleetfold.models.record_links.TILE_ROWS", 30)
    assert (
        sorted(candidate_pairs(records_df, None).select(pairs_df.columns).collect())
        == baseline
    )


def nameless_records(spark, n_rows):
    """Build `n_rows` unnamed records per source, with few configurations and random nulls."""
    rng = random.Random(n_rows)
    dates = [None, *(datetime(2020, 1, 1) + timedelta(7 * week) for week in range(40))]

    def make_rows(*columns):
        choices = (
            [None, "x", "y"],
            [None, "prod"],
            [None, 2.0, 4.0],
            [8.0, 16.0],
            dates,
        )
        return [dict(zip(columns, map(rng.choice, choices))) for _ in range(n_rows)]

    servers = make_rows("os", "environment", "cores", "ram_gb", "created_at")
    inventory = make_rows(
        "os", "environment", "num_cores", "installed_ram_gb", "added_at"
    )
    return unmatched_records(estate(spark, server_list=servers, inventory=inventory))


def test_candidates_are_exactly_the_pairs_with_few_competing_matches(spark):
    records_df = nameless_records(spark, 80)
    expected = []
    servers, inventory = (
        records_df.filter(side).collect() for side in ("is_listed", "NOT is_listed")
    )
    for server, host in product(servers, inventory):
        matching_fields = [
            field
            for field in BLOCKING_FIELDS
            if server[field] is not None and server[field] == host[field]
        ]
        block = [
            row
            for row in inventory
            if all(row[field] == server[field] for field in matching_fields)
        ]
        start, end = server.created_at, host.created_at
        if start and end and start <= end:
            block = [
                row
                for row in block
                if row.created_at and start <= row.created_at <= end
            ]
        if len(matching_fields) > 1 and len(block) - 1 <= 3:
            expected.append((server.row_id, host.row_id))
    assert 200 < len(expected) < 2_000
    assert_rows(
        candidate_pairs(records_df, 3).select("list_row", "inventory_row"), *expected
    )


def test_candidate_count_grows_sublinearly_with_block_size(spark):
    n_small, n_large = (
        candidate_pairs(nameless_records(spark, n)).count() for n in (500, 5_000)
    )
    assert 0 < n_large < 10 * n_small


def test_candidates_cover_nearly_all_serial_number_matches(spark, sample_dir):
    records_df = unmatched_records(Estate.load(spark, sample_dir))
    positives_df = candidate_pairs(records_df).filter("label = 1")
    assert positives_df.count() > 0.95 * serial_pairs(records_df).count()


def test_candidates_are_built_without_broadcasting_exploded_rows(spark, monkeypatch):
    def broadcasts_exploded_rows(plan, is_broadcast=False):
        name, children = plan.nodeName(), plan.children()
        if name == "AdaptiveSparkPlan":
            return broadcasts_exploded_rows(plan.executedPlan())
        is_broadcast |= name == "BroadcastExchange"
        return (is_broadcast and name == "Generate") or any(
            broadcasts_exploded_rows(
                children.apply(n), is_broadcast and "Aggregate" not in name
            )
            for n in range(children.size())
        )

    def materialize_spy(df):
        broadcast_flags.append(
            broadcasts_exploded_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    records_df = nameless_records(spark, 50)
    broadcast_flags = []
    monkeypatch.setattr("fleetfold.models.record_links.materialize", materialize_spy)
    assert candidate_pairs(records_df).count() > 0
    assert broadcast_flags and not any(broadcast_flags)
