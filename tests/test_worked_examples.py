"""Test job outputs against hand-calculated results for a small server estate.

The servers after enrichment and classification:

====  ======  ====  =====  ====  =============  ==========================================
name  site    tier  cores  GB    target         notes
====  ======  ====  =====  ====  =============  ==========================================
a     North   Web   32     700   DL360-10-low   peaks at 8 cores; the inventory lists 16
b     North   Web   8      700   DL360-10-low   cores from its VM row; moves to South
c     North   Db    20     64    DL360-10-low   cores and RAM from inventory; peaks at 60
D     South   Web   4      4000  DL580-10-high  dedicated; oversized; unmatched (uppercase)
e     South   Web   8      1536  none           in the gap between two rules
none  South   Web   none   8     none
====  ======  ====  =====  ====  =============  ==========================================
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from fleetfold.cli import get_all_jobs
from tests.support import assert_rows, to_multiset, write_estate

JOBS = get_all_jobs()
LOW = "DL360-10-low"
WIDE = "DL580-10-low"
HIGH = "DL580-10-high"
JANUARY = datetime(2025, 1, 15)
MARCH = datetime(2025, 3, 15)
NORTH_WEB = ("North", "Web", "Many", LOW)
NORTH_DB = ("North", "Db", "Many", LOW)
DEDICATED = ("South", "Web", "One", HIGH)
UNPLACED = ("South", "Web", "Many", "")


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


ESTATE = {
    "server_list": table(
        "system_name data_center app_tier cores ram_gb purpose target_data_center",
        ("a", "north", "web", 32, 700),
        ("b", "NORTH", "web", None, 700, None, "south"),
        ("c", "north", "db", None, None, None, " "),
        ("D", "south", "web", 4, 4000, "customer portal"),
        ("e", "south", "web", 8, 1536),
        (None, "south", "web", None, 8),
    ),
    "inventory": table(
        "hostname num_cores installed_ram_gb max_cores_used eosl os",
        ("a", 16, 700, 8, "2027-03-28", " Linux"),
        ("c", 20, 64, 60, "4/1/2027"),
        ("d", 4, None, None, "2026"),
    ),
    "vm_servers": table(
        "hostname cpu memory_gb parent_host", ("b", 8, 150, " H1"), ("g", 2, 30, "gone")
    ),
    "vm_hosts": table(
        "hostname cpu memory_gb cluster_name",
        ("h1", 4, 300, "one"),
        ("h2", None, 100, "ONE"),
        ("h3", 0, 60, "one"),
    ),
    "prod_master": table(
        "hostname application app_dependencies",
        ("a", "shop", "bank"),
        ("B", "shop"),
        ("b", "bank"),
        ("g.corp", "bank"),
    ),
    "server_edits": table(
        "row_id edit_kind modified_at received_at system_name data_center app_tier cores ram_gb",
        (1, "upsert", MARCH, MARCH, "a", "north", "web", 44, 700),
        (1, "upsert", JANUARY, MARCH, "a", "north", "web", 32, 700),
        (5, "delete", JANUARY, JANUARY),
    ),
    "scenario_targets": table(
        "target_name target_cores target_memory_gb",
        ("S", 24, 1024),
        ("L", 64, 2048),
        ("S", 1, 1),
    ),
    "scenario_rules": table(
        "scenario predicate target_name",
        ("lean", "cores <= 32", "S"),
        ("lean", "app_tier = 'Db' AND ram_gb < 100", "L"),
    ),
}

EXPECTED = {
    "demand_summary": [
        (*NORTH_WEB, 40, 2, False),
        (*NORTH_DB, 20, 1, False),
        (*DEDICATED, 4, 1, False),
        (*UNPLACED, 8, 2, False),
        ("Total", "", "", "", 72, 5, True),
    ],
    "memory_aware_plan": [
        (*NORTH_WEB, 1400, 1, 2, 1),
        (*NORTH_DB, 64, 1, 1, 0),
        (*DEDICATED, 4000, 1, 1, 0),
        (*UNPLACED, 1544, None, None, None),
    ],
    "peak_usage_plan": [
        (*NORTH_WEB, 16, 2, 1),
        ("North", "Db", "Many", WIDE, 60, 1, 1),
        (*DEDICATED, 4, 1, 1),
        (*UNPLACED, 8, 2, None),
    ],
    "site_move_plan": [
        (*NORTH_WEB, 32, 1, 1, 0, 0),
        ("South", "Web", "Many", LOW, 8, 1, 1, 1, 1),
        (*NORTH_DB, 20, 1, 1, 0, 0),
        (*DEDICATED, 4, 1, 1, 0, 0),
        (*UNPLACED, 8, 2, None, 0, 0),
    ],
    "pooling_savings": [
        ("site_tier", LOW, 2, 2, 36),
        ("tier", LOW, 2, 2, 36),
        ("site", LOW, 1, 2, 36),
        ("fleet", LOW, 1, 2, 36),
    ],
    "targets_first_seen": [
        (HIGH, 0, 0, "D", 96),
        (LOW, 1, 1, "A", 48),
        ("", 2, 4, "E", None),
    ],
    "placement_exceptions": [
        (4, None, None, None, "D", HIGH, 4, 4000, "memory", 0, 928),
        (5, None, None, None, "E", "", 8, 1536, "rule_gap", None, None),
        (6, None, None, None, "", "", None, 8, "missing_size", None, None),
    ],
    "end_of_support_outlook": [
        ("North", date(2027, 1, 1), 1, 32, 32),
        ("North", date(2027, 4, 1), 1, 20, 52),
        ("North", None, 1, 8, None),
        ("South", None, 3, 12, None),
    ],
    "fill_provenance": [
        ("North", "cores", "list", 1, 32),
        ("North", "cores", "vm", 1, 8),
        ("North", "cores", "inventory", 1, 20),
        ("North", "ram_gb", "list", 2, 1400),
        ("North", "ram_gb", "inventory", 1, 64),
        ("South", "cores", "list", 2, 12),
        ("South", "cores", "missing", 1, 0),
        ("South", "ram_gb", "list", 3, 5544),
    ],
    "source_conflicts": [
        ("a", "cores", 2, 2, 2, 16, 32),
        ("b", "ram_gb", 2, 2, 2, 150, 700),
    ],
    "unpatched_servers": [
        (4, "D", "case", False),
        (5, "e", "absent", False),
        (6, None, "no_name", True),
    ],
    "unlisted_hosts": [
        ("d", 1, 4, True, False),
        ("g", 1, 2, False, True),
        ("h1", 1, 4, False, False),
        ("h2", 1, None, False, False),
        ("h3", 1, 0, False, False),
    ],
    "golden_server_records": [
        ("a", "north", "web", None, "linux", 32, 700, 2),
        ("b", "north", "web", None, None, 8, 700, 2),
        ("c", "north", "db", None, None, 20, 64, 2),
        ("d", "south", "web", None, None, 4, 4000, 2),
        ("e", "south", "web", None, None, 8, 1536, 1),
    ],
    "scenario_target_moves": [
        ("lean", LOW, "S", 2, 1),
        ("lean", LOW, "L", 1, 0),
        ("lean", HIGH, "S", 1, 1),
        ("lean", "", "S", 1, 1),
        ("lean", "", "", 1, 0),
    ],
    "smallest_fitting_target": [
        (1, 1, None, None, "L", 32, 1348),
        (2, None, 1, None, "S", 16, 324),
        (3, 2, None, None, "S", 4, 960),
        (4, None, None, None, None, None, None),
        (5, None, None, None, "L", 56, 512),
        (6, None, None, None, None, None, None),
    ],
    "plan_drift": [
        (*NORTH_WEB, 2, 2, 40, 52, 1, 2, 1),
        (*UNPLACED, 2, 1, 8, 0, None, None, None),
    ],
    "server_history": [
        (1, 1, None, None, MARCH, "a", "north", "web", None, 32, 700),
        (1, 2, 1, MARCH, None, "a", "north", "web", None, 44, 700),
        (2, 1, None, None, None, "b", "NORTH", "web", None, None, 700),
        (3, 1, None, None, None, "c", "north", "db", None, None, None),
        (4, 1, None, None, None, "D", "south", "web", "customer portal", 4, 4000),
        (5, 1, None, None, JANUARY, "e", "south", "web", None, 8, 1536),
        (6, 1, None, None, None, None, "south", "web", None, None, 8),
    ],
    "monthly_core_demand": [
        *[(date(2025, month, 1), "north", 3, 32, 1400) for month in (1, 2)],
        (date(2025, 3, 1), "north", 3, 44, 1400),
        *[(date(2025, month, 1), "south", 2, 4, 4008) for month in (1, 2, 3)],
    ],
    "forecast_core_demand": [("north", 3, 44, 6, 36 + 13 * 6), ("south", 3, 4, 0, 4)],
    "host_overcommit": [
        ("h1", True, "one", 4, 300, 1, 8, 150, 2, 0.5),
        ("h2", True, "one", None, 100, 0, 0, 0, None, 0),
        ("h3", True, "one", 0, 60, 0, 0, 0, None, 0),
        ("gone", False, None, None, None, 1, 2, 30, None, None),
    ],
    "cluster_failover_headroom": [("one", 3, 460, 150, 10, 1)],
    "application_footprint": [("shop", 2, 2, 1, 1, 32), ("bank", 2, 1, 1, 1, 0)],
    "wave_delivery_schedule": [
        ("North", LOW, 0, 1, 8, 1, 1),
        ("North", LOW, 1, 1, 32, 1, 0),
        ("North", LOW, None, 1, 20, 2, 1),
        ("South", HIGH, None, 1, 4, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by job name. Jobs run concurrently, as one small job leaves most cores idle."""
    data_dir = write_estate(tmp_path_factory.mktemp("worked"), **ESTATE)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).collect(), JOBS[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXPECTED[name])


def test_fractional_core_pools_round_to_exactly_one_machine(spark, tmp_path):
    pools = {
        "Sevenths": (48 / 7, 7),
        "Thirds": (2 / 3, 72),
        "Tiny": (1e-13, 1),
        "X": (8 / 3, 18),
    }
    servers = [
        {"data_center": site, "cores": cores, "ram_gb": 1}
        for site, (cores, count) in pools.items()
        for _ in range(count)
    ]
    edit = {"edit_kind": "upsert", "modified_at": MARCH, "received_at": MARCH}
    edits = [
        server | edit | {"row_id": row_id}
        for row_id, server in enumerate(reversed(servers), 1)
    ]
    data_dir = write_estate(tmp_path, server_list=servers, server_edits=edits)
    for name in ("consolidation_plan", "stream_consolidation_plan"):
        plan_df = JOBS[name](spark, data_dir).select(
            "data_center", "consolidated_count"
        )
        assert_rows(plan_df, *((site, 1) for site in pools))


def test_jobs_handle_very_large_values(spark, tmp_path):
    tables = {
        "server_list": [ESTATE["server_list"][0] | {"cores": 1e26}],
        "server_edits": ESTATE["server_edits"][::2],
        "vm_servers": [ESTATE["vm_servers"][0] | {"memory_gb": 1e26}],
        "vm_hosts": [
            ESTATE["vm_hosts"][0] | {"memory_gb": 3e26},
            *ESTATE["vm_hosts"][1:],
        ],
    }
    data_dir = write_estate(tmp_path, **tables)

    def run_job(name, *columns):
        return JOBS[name](spark, data_dir).select(*columns)

    assert_rows(run_job("monthly_core_demand", "cores"), [1e26], [1e26], [44])
    assert_rows(
        run_job("forecast_core_demand", "monthly_growth", "forecast_cores"), (-5e25, 0)
    )
    assert_rows(
        run_job("cluster_failover_headroom", "*"), ("one", 3, 3e26, 1e26, -1e26, 0)
    )
    assert_rows(
        run_job("consolidation_plan", "cores", "consolidated_count"), (1e26, None)
    )
