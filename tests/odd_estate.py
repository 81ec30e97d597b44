"""A small synthetic estate for tests, in which nearly every value is an edge case."""

import random
from datetime import datetime, timedelta

from tests.support import write_estate

NAN = float("nan")
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        ".",
        ", ",
        "7",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "a, ",
        "a",
        "A",
    ),
    *(
        "évr-1",
        "ÉVR-1",
        "évr-1.corp.example",
        " évr-1",
        "evr-1",
        "évr-12",
        "🔧db",
        "🔧d",
    ),
]
SITES = [
    None,
    "",
    " ",
    "Total",
    "north",
    "NORTH",
    "North ",
    "North, ",
    "évrane/sud",
    'a "b", c',
]
TIERS = [None, "", "web", "WEB", "Db", " db", "total"]
PURPOSES = [
    *(
        None,
        "",
        "CUSTOMER db",
        "big Customer",
        "Billing DRM",
        "DRM node",
        "batch, ",
        "batch, , ",
    ),
    *("two\nlines", "ends in a break, \n", "#1\r\n\\"),
]
CORES = [None, NAN, -1.0, 0.0, 0.5, 1.0, 4.0, 32.0, 48.0, 49.0, 96.0, 97.0, 200.0]
MEMORY = [
    None,
    NAN,
    -1.0,
    0.0,
    3.75,
    64.0,
    768.0,
    769.0,
    1535.0,
    1536.0,
    1537.0,
    4096.0,
    524288.0,
]
SPEEDS = [
    *(
        None,
        "",
        "2.40GHz",
        "2.40ghz",
        "2.13GHz",
        "2600",
        " 2600",
        "2600\n",
        "2399.9",
        "-5",
        "1e3",
    ),
    *(
        "1234567890",
        "007",
        "2600 MHz",
        "x 1.2.3GHz 2.9999 gHz",
        "٢٤٠٠",
        "2400.",
        "unknown",
    ),
    "Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz",
]
MODELS = [
    None,
    "",
    "Vmware virtual platform",
    "VMWARE VIRTUAL PLATFORM",
    "R GEN9",
    "B4g7 Gen9",
]
ENVIRONMENTS = [None, "", "PROD", "test", "a\\b"]
SUPPORT_ENDS = [
    *(
        None,
        "",
        "TBD",
        "2027",
        " 2027-03-28 ",
        "3/1/2027",
        "12/31/2026",
        "02/31/2027",
        "1899",
    ),
    *(
        "2028-02-29",
        "2027-02-29",
        "2027-3-28",
        "2027-13-01",
        "0/1/2027",
        "9999",
        "2027\n",
    ),
]
PREDICATES = [
    *(
        "cores <= 48",
        "cores > 0.5 AND ram_gb < 1536",
        "cores = -1",
        "consolidate = 'One'",
    ),
    *("app_tier = 'Db' AND cores <= 32", "app_tier = ''", "environment = 'A\\b'"),
    *(
        "cores >",
        "cores > 1 OR true",
        "os = 'Linux'",
        "cores <> 4",
        "app_tier > 'A'",
        "",
    ),
]


def write_edge_case_estate(folder, seed=7):
    """Write the estate, with data skewed toward one name, record, host, cluster and application."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_name():
        return choice(
            [
                choice(EDGE_CASE_NAMES),
                "clone",
                *(f"srv{rng.randrange(90)}" for _ in "ab"),
            ]
        )

    def random_serial():
        return choice(
            [None, "", "0000", "srv1", *(f"SN{rng.randrange(150)} " for _ in "abc")]
        )

    def random_timestamp():
        return datetime(2024, 11, 30, 23) + timedelta(
            days=choice([0, 1, 31, 120]), hours=choice([0, 1])
        )

    def random_app():
        return choice([None, " ", "Core", *(f"app{rng.randrange(45)}" for _ in "abcd")])

    def make_server_list_fields():
        return {
            "system_name": random_name(),
            "data_center": choice(SITES),
            "app_tier": choice(TIERS),
            "purpose": choice(PURPOSES),
            "cores": choice(CORES),
            "ram_gb": choice(MEMORY),
        }

    def make_machine_fields():
        return {
            "hostname": random_name(),
            "hostname__type": choice(["text"] * 6 + ["number", "date", None]),
            "cpu": choice(CORES),
            "memory_gb": choice(MEMORY),
            "environment": choice(ENVIRONMENTS),
            "os": choice([None, "LINUX, "]),
            "serial_number": random_serial(),
        }

    def make_edit(
        edit_id, common_payloads=(make_server_list_fields(), make_server_list_fields())
    ):
        modified_at = random_timestamp()
        kind = choice(["upsert"] * 4 + ["delete", "restore"])
        return {
            "edit_id": edit_id,
            "row_id": choice([1, rng.randrange(150), rng.randrange(100, 150)]),
            "edit_kind": kind,
            "modified_at": modified_at,
            "received_at": modified_at
            + timedelta(hours=1, microseconds=choice([-1, 0, 1])),
            "modified_by": choice([None, "", "Sync ", "sync"]),
            **(
                {}
                if kind == "delete"
                else choice([*common_payloads, make_server_list_fields()])
            ),
        }

    edits = [make_edit(edit_id) for edit_id in rng.sample(range(500), 180)]
    return write_estate(
        folder,
        server_list=[
            make_machine_fields()
            | make_server_list_fields()
            | {
                "cpu_speed": choice([None, choice(SPEEDS), choice(SPEEDS)]),
                "cpu_model_alt": choice(SPEEDS),
                "server_model_alt": choice(MODELS),
                "target_data_center": choice(SITES),
                "created_at": choice([None, random_timestamp()]),
            }
            for _ in range(120)
        ],
        inventory=[
            make_machine_fields()
            | {
                "server_model": choice(MODELS),
                "cpu_model": choice([None, "Q7", "q7 "]),
                "hardware_abstraction": choice([None, "", " ", "Physical"]),
                "num_cores": choice(CORES),
                "installed_ram_gb": choice(MEMORY),
                "specint": choice([None, NAN, 0.0, 120.5, 900.0]),
                "max_cores_used": choice(CORES),
                "max_ram_used_gb": choice(MEMORY),
                "eosl": choice(SUPPORT_ENDS),
                "added_at": choice([None, random_timestamp()]),
                "remarks": choice(
                    [None, ' "quoted", \r\n 移設 ', "\\", "long 🔧 " * 300]
                ),
            }
            for _ in range(150)
        ],
        vm_servers=[
            make_machine_fields() | {"parent_host": random_name()} for _ in range(80)
        ],
        vm_hosts=[
            make_machine_fields()
            | {
                "hardware_model": choice(MODELS),
                "cluster_name": choice(["Big"] * 9 + SITES),
            }
            for _ in range(60)
        ],
        prod_master=[
            make_machine_fields()
            | {
                "application": random_app(),
                "app_dependencies": choice(
                    [None, f"{random_app()}, ,gone,{random_app()} "]
                ),
            }
            for _ in range(110)
        ],
        server_edits=edits + edits[:20] + edits[:1] * 30,
        scenario_targets=[
            {"target_name": model, "target_cores": cores, "target_memory_gb": memory}
            for model, cores, memory in [
                ("small", 32.0, 768.0),
                ("small", 1.0, 1.0),
                ("twin", 32.0, 768.0),
                ("large", 128.0, 4096.0),
                ("zero", 0.0, 0.0),
                ("pending", NAN, None),
                ("pending", 64.0, 64.0),
            ]
        ],
        scenario_rules=[
            {
                "scenario": choice(["a", "it's b"]),
                "predicate": predicate,
                "target_name": choice(
                    ["small", "large", "zero", "pending", "unheard of"]
                ),
            }
            for predicate in PREDICATES * 2
        ]
        + [{"scenario": "broken", "predicate": "cores", "target_name": "small"}],
    )
