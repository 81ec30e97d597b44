from dataclasses import replace

import pytest

from fleetfold import STANDARD_POLICY, Fleet, Rule, Target
from fleetfold.jobs import planning
from fleetfold.operators.columns import derive_columns
from fleetfold.plans import consolidation, reconcile
from fleetfold.plans.scenarios import Scenarios, predicate_to_safe_sql
from fleetfold.policy import policy_from_json
from fleetfold.sources.tables import Estate, conform_to_schema
from tests.support import assert_rows, estate, make_df, write_estate

# (cores, ram_gb, consolidate, expected rules, expected target) on each side of every threshold.
BOUNDARIES = [
    (48, 768, "Many", "0", "DL360-10-low"),
    (48, 769, "Many", "1", "DL360-10-high"),
    (48, 1535, "Many", "1", "DL360-10-high"),
    (48, 1536, "Many", "", ""),
    (49, 1536, "Many", "2", "DL580-10-low"),
    (96, 64, "Many", "2", "DL580-10-low"),
    (8, 1537, "Many", "3", "DL580-10-high"),
    (97, 64, "Many", "2, 5", "Oversize"),
    (8, 64, "One", "0, 4", "DL580-10-high"),
    (97, 4096, "One", "3, 4, 5", "Oversize"),
    (None, 64, "Many", "", ""),
    (None, 2048, "Many", "3", "DL580-10-high"),
    (97, None, "Many", "5", "Oversize"),
    (None, None, "One", "4", "DL580-10-high"),
]
# Pool name -> (mode, target, cores per server, expected machine count).
POOLS = {
    "exact fit": ("Many", "DL360-10-low", [16, 16, 16], 1),
    "rounds up": ("Many", "DL360-10-low", [16, 16, 16.000001], 2),
    "pooled, not packed": ("Many", "DL360-10-low", [32, 32, 32], 2),
    "decimal fractions": ("Many", "DL360-10-low", [0.1] * 480, 1),
    "one each": ("One", "DL580-10-high", [8, 8, None], 3),
    "unsized": ("Many", "DL580-10-high", [None], 0),
    "no target": ("Many", "", [48], None),
}


def test_rule_boundaries(spark):
    schema = "cores double, ram_gb double, consolidate string"
    servers = make_df(spark, schema, *(case[:3] for case in BOUNDARIES))
    assert_rows(reconcile.classify_servers(servers, STANDARD_POLICY.rules), *BOUNDARIES)


def test_pool_sizing(spark):
    servers = make_df(
        spark,
        "data_center string, consolidate string, target string, cores double",
        *(
            (name, *pool[:2], cores)
            for name, pool in POOLS.items()
            for cores in pool[2]
        ),
    )
    plan = consolidation.size_plan(
        derive_columns(servers, app_tier="''", copies="1"), STANDARD_POLICY
    )
    expected = [(name, pool[3]) for name, pool in POOLS.items()]
    assert_rows(plan.select("data_center", "consolidated_count"), *expected)


def test_names_are_lowercased_only_after_join(spark):
    fleet = Fleet.of(
        estate(
            spark,
            server_list=[
                {"system_name": "a", "cores": float("nan")},
                {"system_name": "A"},
            ],
            inventory=[{"hostname": "A", "num_cores": 8.0}],
            vm_servers=[{"hostname": "a", "cpu": 4.0}],
        )
    )
    servers = fleet.reconciled().select(
        "list_row", "inventory_row", "guest_row", "cores"
    )
    assert_rows(servers, (1, 1, None, 8.0), (1, None, 1, 4.0), (2, None, None, None))


def test_purposes_are_matched_after_cleaning(spark):
    modes = {
        "CUSTOMER db": "One",
        "big Customer": "Many",
        "Billing DRM": "One",
        "DRM node": "Many",
    }
    fleet = Fleet.of(
        estate(spark, server_list=[{"purpose": purpose} for purpose in modes])
    )
    assert_rows(
        fleet.reconciled().select("list_row", "consolidate"),
        *enumerate(modes.values(), 1),
    )


def test_unknown_columns_pass_through_and_are_cleaned(spark):
    base = estate(
        spark, server_list=[{"system_name": "a"}], inventory=[{"hostname": "a"}]
    )
    extended = base.replacing(
        server_list=derive_columns(
            base["server_list"], **{"Market(s)": "string(NULL)"}
        ),
        inventory=derive_columns(
            base["inventory"], **{"Market(s)": "'NORTH, '", "# of Sockets.1": "2"}
        ),
    )
    server = Fleet.of(extended).classified(STANDARD_POLICY.rules).first()
    assert (server["Market(s)"], server["Num of Sockets.1"]) == ("North", 2)


def test_conform_to_schema_validates_casts_and_adds_optional_columns(spark):
    hosts = make_df(spark, "cpu int, row_id int, hostname string", (4, 1, "a"))
    with pytest.raises(ValueError, match="vm_hosts: memory_gb, hardware_model"):
        conform_to_schema(hosts, "vm_hosts")
    conformed = conform_to_schema(
        derive_columns(hosts, memory_gb="'64'", hardware_model="'T80'"), "vm_hosts"
    )
    assert_rows(conformed, (1, "a", 4.0, 64.0, "T80", None))


def test_strict_mode_raises_on_invalid_cpu_speed(spark, tmp_path):
    valid_dir = write_estate(tmp_path / "good", server_list=[{"cpu_speed": "2.13GHz"}])
    assert (
        planning.reconcile_servers(spark, valid_dir, strict=True).first().cpu_mhz
        == 2130
    )
    invalid_dir = write_estate(tmp_path / "bad", server_list=[{"cpu_speed": "3.00GHz"}])
    with pytest.raises(ValueError, match="'3.00GHz' in server_list row 1"):
        planning.reconcile_servers(spark, invalid_dir, strict=True)
    for job in (planning.consolidation_plan, planning.publish_reports):
        with pytest.raises(ValueError, match="3.00GHz"):
            job(spark, invalid_dir, tmp_path / "reports", strict=True)
    assert not (tmp_path / "reports").exists()


def test_policy_sets_fallbacks_speeds_and_dedicated_purposes(spark, tmp_path):
    policy = policy_from_json(
        """{"importing": {"fallbacks": {"cores": ["max_cores_used"]},
                          "known_speeds": {"3.00GHz": 3000}, "dedicated_purposes": ["Vault"]}}"""
    )
    data_dir = write_estate(
        tmp_path,
        server_list=[{"system_name": "a", "cpu_speed": "3.00GHz", "purpose": "vault"}],
        inventory=[{"hostname": "a", "num_cores": 8.0, "max_cores_used": 3.0}],
    )
    plan = planning.consolidation_plan(spark, data_dir, policy=policy, strict=True)
    assert_rows(plan, ("", "", "One", "DL580-10-high", 3.0, 1, 1))


def test_sixty_ratio_adjusted_cores_fill_exactly_one_machine(spark):
    fleet = Fleet.of(
        estate(
            spark,
            server_list=[{"system_name": "a", "cores": 1.0, "ram_gb": 1.0}] * 60,
            inventory=[{"hostname": "a", "server_model": "Gen9 G7"}],
        )
    )
    plan = consolidation.ratio_adjusted_plan(fleet, STANDARD_POLICY)
    assert_rows(plan.drop(*consolidation.PLAN_KEYS), (48.0, 2, 1))


def test_preaggregation_preserves_columns_used_by_custom_rules(skewed_spark, odd_dir):
    policy = replace(
        STANDARD_POLICY,
        targets=[Target("fast", 8, 64), Target("guest", 16, 64), Target("guest", 1, 1)],
        rules=[
            Rule("CPU_MHZ >= 2400 OR specint > 500", "fast"),
            Rule("hardware_abstraction = 'Vmguest' OR environment = 'Prod'", "guest"),
        ],
    )
    fleet = Fleet.of(Estate.load(skewed_spark, odd_dir))
    assert "'clone'" in fleet.hot_listed | fleet.hot_inventoried
    row_level_plan = consolidation.size_plan(
        derive_columns(fleet.classified(policy.rules), copies="1"), policy
    )
    assert_rows(
        consolidation.consolidation_plan(fleet, policy), *row_level_plan.collect()
    )


@pytest.mark.parametrize(
    "predicate",
    [
        "",
        "cores > 1 OR true",
        "cores > 1 AND",
        "cores > ram_gb",
        "app_tier = 'a' || 'b'",
        "cores > 1 AND raise_error('x')",
        "cores > 1\n",
    ],
)
def test_rejects_malformed_or_unsafe_predicates(predicate):
    assert predicate_to_safe_sql(predicate) is None


def test_predicate_string_literals_are_escaped(spark):
    condition = predicate_to_safe_sql(r"app_tier = 'a AND ${x}\' AND cores >= -1.5")
    servers = make_df(
        spark, "app_tier string, cores double", ("a AND ${x}\\", -1.5), ("a", 1)
    )
    assert servers.filter(condition).count() == 1


def test_invalid_scenario_rules_are_reported(spark):
    rules = [
        {"scenario": "s", "predicate": predicate, "target_name": target}
        for predicate, target in [
            ("cores > 1", "a"),
            ("cores >", "a"),
            ("cores > 2", "b"),
        ]
    ]
    targets = [{"target_name": "a"}]
    scenarios = Scenarios.of(
        estate(spark, scenario_rules=rules, scenario_targets=targets)
    )
    assert_rows(
        scenarios.findings_table(spark),
        (2, "s", "malformed_rule", "cores >"),
        (3, "s", "unknown_target", "b"),
    )
