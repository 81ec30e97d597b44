import json
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetfold import cli, workspace
from fleetfold.plans.reports import CROSSTABS
from fleetfold.policy import policy_from_json
from fleetfold.sources.sinks import write_partitioned, write_table
from tests.support import assert_rows, make_df, write_estate

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " a ",
        "007",
        "#x",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
    ),
    *(
        "null",
        "NaN",
        "\ufeffa",
        "\t",
        "\0",
        "🔧移",
        "A/../b=c",
        "a/../b=c",
        "x" * 30_000,
    ),
    *(None, "N", "\\N", "\\\\N", "\\N\n", "a\\N"),
]


def test_write_table_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "vm").mkdir()
    (tmp_path / "vm" / "hosts.xlsx").write_text("someone's only copy")
    for _ in range(2):
        with pytest.raises(FileExistsError, match="left alone"):
            write_table(spark.range(1), tmp_path, "vm")
    assert (tmp_path / "vm" / "hosts.xlsx").exists()


@given(st.lists(st.text(), max_size=20))
def test_csv_round_trip_is_lossless(spark, texts):
    rows = [
        (text, size, text)
        for text in texts + EDGE_CASE_STRINGS
        for size in (None, 0.1 + 0.2)
    ]
    df = make_df(spark, "site string, size double, remark string", *rows)
    assert Counter(write_table(df, None, "texts", "csv").collect()) == Counter(rows)


def test_write_partitioned_creates_one_directory_per_site(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_STRINGS))
    for _ in range(2):
        sites = make_df(spark, "no int, site string", *rows)
        stored = write_partitioned(sites, "site", tmp_path, "sites", "csv")
    assert_rows(stored, *rows)
    assert len(list((tmp_path / "sites").glob("folder=*"))) == len(rows)


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    rows = [(n, "large" if n >= 40 else f"small {n % 20}") for n in range(400)]
    sites = make_df(spark, "no int, site string", *rows)
    assert_rows(
        write_partitioned(sites, "site", tmp_path, "sites", large_values=["'large'"]),
        *rows,
    )
    small_site_files, large_site_files = (
        list(tmp_path.glob(f"sites/folder={s}-*/part-*")) for s in ("small", "large")
    )
    assert len(small_site_files) == 20
    assert len(large_site_files) >= min(spark.sparkContext.defaultParallelism, 2)


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_shared_folder_requires_checkpoint_dir(master, monkeypatch):
    monkeypatch.setenv(workspace.LOCAL_FOLDER_VARIABLE, "/only/on/this/machine")
    session = session_without_shared_folder(master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_shared_folder(session) == "hdfs:///shared"


def test_local_shared_folder_prefers_env_var_over_warehouse_dir(monkeypatch):
    session = session_without_shared_folder("local[2]")
    session.conf["spark.sql.warehouse.dir"] = "/warehouse"
    monkeypatch.delenv(workspace.LOCAL_FOLDER_VARIABLE, raising=False)
    assert workspace.get_shared_folder(session) == "/warehouse"
    monkeypatch.setenv(workspace.LOCAL_FOLDER_VARIABLE, "/scratch")
    assert workspace.get_shared_folder(session) == "/scratch"


def test_scratch_scope_cleans_up_tables_from_concurrent_actions(spark):
    with workspace.scratch_scope(spark):
        tables = workspace.run_concurrently(
            spark, workspace.materialize, [spark.range(1)] * 2
        )
        files = [file for table in tables for file in table.inputFiles()]
    assert files and not any(workspace.path_exists(spark, file) for file in files)


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    materialized = workspace.materialize(spark.range(5))
    files = materialized.inputFiles()
    workspace.release_tables(materialized)
    assert not any(workspace.path_exists(spark, file) for file in files)
    spark.range(5).write.parquet(f"{tmp_path}/own")
    with pytest.raises(KeyError):
        workspace.release_tables(spark.read.parquet(f"{tmp_path}/own"))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized, odd_count = workspace.materialize_counting(
        spark.range(5), "id % 2 = 1"
    )
    assert odd_count == 2
    folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert materialized.inputFiles() and all(
        folder in file for file in materialized.inputFiles()
    )


def test_cli_runs_jobs_with_policy_file(spark, tmp_path):
    data_dir = write_estate(
        tmp_path / "data", server_list=[{"cores": 10.0}, {"cores": 7.0}]
    )
    policy = {
        "targets": [{"name": "box", "cores": 8, "memory_gb": 64}],
        "rules": [{"condition": "cores > 0", "label": "box"}],
    }
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    for job in ("consolidation_plan", "rule_coverage"):
        cli.main(
            [job, data_dir, str(tmp_path), "--policy", str(tmp_path / "policy.json")]
        )
    assert pq.read_table(tmp_path / "consolidation_plan")[
        "consolidated_count"
    ].to_pylist() == [3]
    assert pq.read_table(tmp_path / "rule_coverage")["win_count"].to_pylist() == [2]


def test_unknown_policy_key_is_rejected():
    with pytest.raises(ValueError, match="Unknown policy parts: rule"):
        policy_from_json('{"rule": []}')


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_all_jobs()) <= set(capsys.readouterr().out.split())
