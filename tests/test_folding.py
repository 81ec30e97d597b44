"""Test that pre-aggregating hot join keys matches the row-level join with far fewer rows."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from math import ceil

import pytest

from fleetfold import STANDARD_POLICY, Estate, Fleet, Rule
from fleetfold.functions.numbers import Exact
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.folding import Need, patch_missing_collapsed
from fleetfold.operators.rules import extract_thresholds
from fleetfold.plans.consolidation import consolidation_plan, pool_census, size_plan
from fleetfold.policy import STANDARD_IMPORT
from tests.support import assert_rows, make_df, write_estate
from tests.test_scaling import generate_table


def test_rows_without_nulls_join_only_to_match_count(spark):
    primary = [
        (1, "a", 1.5),
        (2, "a", 2.25),
        (3, "a", None),
        (4, "a", None),
        (5, "alone", None),
    ]
    fallback = [
        (1, "a", 4.0),
        (2, "a", 0.1),
        (3, "a", 20.0),
        (4, "a", None),
        (5, "other", 1.0),
    ]
    collapsed_df = patch_missing_collapsed(
        make_df(spark, "p int, k string, size double", *primary),
        make_df(spark, "f int, k string, size double", *fallback),
        "k",
        {"size": Need(["size"], lambda size: [f"{size} > 10"], is_summed=True)},
        ("p", "f"),
    )
    assert_rows(
        collapsed_df.selectExpr(
            "p", "f", "size > 10", "_copies", Exact.stored("_total_size").rounded()
        ),
        (1, 1, False, 8, 15.0),
        (3, 1, False, 4, 8.2),
        (3, 3, True, 2, 40.0),
        (3, 4, None, 2, 0.0),
    )


@pytest.mark.parametrize(
    "condition, tests",
    [
        ("ram_gb > 1", []),
        ("CORES<=4.5 AND (cores != -1 OR NOT cores = 7)", ["!= -1", "<=4.5", "= 7"]),
        ("num_cores > ram_gb or cores > 2", ["> 2"]),
        ("cores > 2 * ram_gb", None),
        ("ram_gb / cores > 2", None),
        ("cores > 1e3", None),
        ("cores > 2 AND cores % 2 = 0", None),
        ("ceil(cores) > 2", None),
        ("-cores > 2", None),
    ],
)
def test_extracts_thresholds_only_from_simple_comparisons(condition, tests):
    assert extract_thresholds([Rule(condition, "any")], "cores") == tests


def test_hot_key_with_unique_sizes_aggregates_to_few_rows(spark):
    n_rows = 60_000
    server_exprs = {
        "system_name": "'template'",
        "purpose": "'job ' || id",
        "cores": "if(id % 4 < 2, 1 + id / 4096D, NULL)",
        "ram_gb": "if(id % 2 = 0, 8 + id / 1024D, NULL)",
    }
    inventory_exprs = {
        "hostname": "'Template'",
        "hostname__type": "'text'",
        "num_cores": "2 + id / 2048D",
        "installed_ram_gb": "700 + id / 256D",
    }
    fleet = Fleet.of(
        Estate.of(
            server_list=generate_table(spark, "server_list", n_rows, **server_exprs),
            inventory=generate_table(spark, "inventory", n_rows, **inventory_exprs),
            vm_servers=generate_table(spark, "vm_servers", 0),
            vm_hosts=generate_table(spark, "vm_hosts", 0),
        )
    )
    assert pool_census(fleet, STANDARD_POLICY).count() == 6

    servers = Counter()
    cores = Counter()
    max_low_ram_id = (768 - 700) * 256
    ids_by_target = {
        "DL360-10-low": range(max_low_ram_id + 1),
        "DL360-10-high": range(max_low_ram_id + 1, n_rows),
    }
    for null_pattern in range(4):
        server_cores = [1 + Fraction(n, 4096) for n in range(null_pattern, n_rows, 4)]
        for target, host_ids in (
            ids_by_target if null_pattern % 2 else {"DL360-10-low": range(n_rows)}
        ).items():
            fallback_cores = sum(2 + Fraction(n, 2048) for n in host_ids)
            servers[target] += len(server_cores) * len(host_ids)
            cores[target] += (
                sum(server_cores) * len(host_ids)
                if null_pattern < 2
                else len(server_cores) * fallback_cores
            )
    assert servers.total() == n_rows**2
    expected = [
        ("", "", "Many", t, float(cores[t]), servers[t], ceil(cores[t] / 48))
        for t in servers
    ]
    assert_rows(consolidation_plan(fleet, STANDARD_POLICY), *expected)


@pytest.fixture(scope="module")
def cloned_dir(tmp_path_factory):
    """Write data with hot keys in the server list, the inventory or both, in every null pattern."""
    rng = random.Random(0)
    cores = [None, None, 0.1, -2.7, 48 / 7, 48.0, 48.5, 97.0]
    ram = [None, None, 0.3, 768.0, 769.0, 1536.0, 2000.0]
    environments = [None, "prod", "PROD", "test"]

    def make_random_rows(count, **choices):
        return [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]

    return write_estate(
        tmp_path_factory.mktemp("cloned"),
        server_list=make_random_rows(
            150,
            system_name=["both", "both", "listed", "guest", "Both", None],
            purpose=[None, "CUSTOMER db", "a customer", "Old DRM", "drm", "web, "],
            data_center=["north", "NORTH, ", None],
            cores=cores,
            ram_gb=ram,
            environment=environments,
        ),
        inventory=make_random_rows(
            90,
            hostname=["both", "BOTH", "known"],
            hostname__type=["text", "text", "number"],
            num_cores=cores,
            installed_ram_gb=ram,
            environment=environments,
        ),
        vm_servers=[
            {"hostname": "BOTH", "cpu": 3.3, "environment": "prod"},
            {"hostname": "bOTH", "memory_gb": 900.0},
            {"hostname": "guest", "cpu": 50.0, "memory_gb": 9.0},
        ],
    )


def with_rules(*conditions):
    rules = [Rule(condition, "Oversize") for condition in conditions]
    return replace(STANDARD_POLICY, rules=[*STANDARD_POLICY.rules, *rules])


POLICIES = {
    "standard": STANDARD_POLICY,
    "arithmetic": with_rules("ram_gb > 16 * cores"),
    "shared text": with_rules(
        "environment = 'Prod' AND num_cores > 1", "purpose = 'Web, '"
    ),
    "chain across the sides": replace(
        STANDARD_POLICY,
        importing=replace(
            STANDARD_IMPORT, fallbacks={"cores": ("num_cores", "ram_gb", "cpu")}
        ),
    ),
}


@pytest.mark.parametrize("policy", POLICIES.values(), ids=POLICIES)
def test_preaggregated_plan_exactly_matches_row_level_plan(
    skewed_spark, cloned_dir, policy
):
    fleet = Fleet.load(skewed_spark, cloned_dir, policy)
    assert (
        sorted(fleet.hot_hosted) == ["'both'", "'known'"]
        and "'guest'" in fleet.hot_listed
    )
    expected_df = size_plan(
        derive_columns(fleet.classified(policy.rules), copies="1"), policy
    )
    assert sorted(consolidation_plan(fleet, policy).collect()) == sorted(
        expected_df.collect()
    )
