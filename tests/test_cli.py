import shlex

import pytest

from sendscope.cli import STREAMS, main
from sendscope.sources import schemas
from sendscope.sources.versions import VersionedTable
from tests.builders import account, make_delivery, lead, send, version, write_table
from tests.support import collect_rows

WINDOW_ARGS = "--start 2025-05-12 --end 2025-06-01"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for a small, valid warehouse. OUT expands to the output directory."""
    data_dir = tmp_path / "data"
    tables = {
        schemas.SENDS: [send("a", has_opportunity=True), send("b")],
        schemas.LEADS: [lead()],
        schemas.SENDERS: [account()],
        schemas.FEED: [version(1, "c")],
        schemas.DELIVERIES: [make_delivery(1, "new")],
        schemas.INTERNAL_RECIPIENTS: [],
        schemas.INDUSTRY_REVIEWS: [],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet" / "0.parquet", name, rows)
    for folder, name in (("feed", schemas.FEED), ("deliveries", schemas.DELIVERIES)):
        write_table(data_dir / "landing" / folder / "0.parquet", name, tables[name])
    output_dir = shlex.quote(str(tmp_path / "out"))
    return lambda command: main(
        [*shlex.split(command.replace("OUT", output_dir)), f"--data={data_dir}"]
    )


def test_analyze_uses_as_of_date_and_settings(spark, run, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"intent_sources": []}')
    assert (
        run(
            f"analyze sender_ranking --as-of 2025-06-02 --settings {settings_path} --output OUT"
        )
        == 0
    )
    output_table = VersionedTable(spark, tmp_path / "out")
    assert collect_rows(output_table.read(), "cohort_type", "emails_per_opp") == [
        ("prospecting", 2)
    ]
    assert run("analyze sender_ranking --as-of 2025-06-10 --output OUT") == 0
    assert output_table.read().isEmpty()


def test_analyze_accepts_thresholds_as_parameters(run, capsys):
    assert (
        run("""analyze top_cells --parameters '{"min_sends": 2, "min_opps": 1}'""") == 0
    )
    assert "platform_a" in capsys.readouterr().out


def test_sql_reads_stored_and_refreshed_cube(run, capsys):
    assert run("store-cube --output OUT") == run("refresh-cube --cube OUT") == 0
    statement = (
        "SELECT 1000 * sum(sends) FROM outreach_cube WHERE cohort_type = :cohort"
    )
    assert (
        run(f"""sql '{statement}' --parameters '{{"cohort": "intent"}}' --cube OUT""")
        == 0
    )
    assert "3000" in capsys.readouterr().out


@pytest.mark.parametrize("sync_first", [True, False])
def test_sync_and_refresh_are_order_independent(
    spark, run, tmp_path, capsys, sync_first
):
    merges = [f"{job} --output {tmp_path}/data" for job in ("sync", "import-leads")]
    refresh = ["refresh-cube --cube OUT"]
    steps = merges + refresh if sync_first else refresh + merges
    for command in ["store-cube --output OUT", *steps]:
        assert run(command) == 0
    assert collect_rows(VersionedTable(spark, tmp_path / "out").read(), "sends") == [
        (3,)
    ]
    assert run(f"unused-folders --keep 1 --output {tmp_path}/data/{schemas.SENDS}") == 0
    assert capsys.readouterr().out.count("send_date=2025-05-12") == (
        0 if sync_first else 1
    )


def test_analyze_applies_rule_flags(spark, run, tmp_path):
    output_table = VersionedTable(spark, tmp_path / "out")
    expected = {
        "--active-accounts": [(2,)],
        "--settle-days 7": [(0,)],
        "--whole-weeks": [],
    }
    for flags, sends in expected.items():
        assert (
            run(f"analyze rollup_metrics --as-of 2025-05-14 {flags} --output OUT") == 0
        )
        assert collect_rows(output_table.read(), "sends") == sends


def test_only_strict_checks_detect_stale_cube(run, tmp_path):
    assert run("store-cube --output OUT") == 0
    updated_sends = [send("a", has_opportunity=True), send("b", has_human_reply=True)]
    write_table(
        tmp_path / f"data/{schemas.SENDS}.parquet/0.parquet",
        schemas.SENDS,
        updated_sends,
    )
    reconcile_cmd = "reconcile --as-of 2025-06-02 --cube OUT --output OUT/audit"
    report_cmd = f"report {WINDOW_ARGS} --cube OUT --output OUT/report"
    assert (run(reconcile_cmd), run(f"{reconcile_cmd} --strict"), run(report_cmd)) == (
        0,
        1,
        1,
    )


def test_exit_code_reflects_reconciliation_result(run, tmp_path, capsys):
    assert run("reconcile --as-of 2025-06-02 --output OUT") == 0
    duplicate_path = tmp_path / "data" / f"{schemas.SENDS}.parquet" / "1.parquet"
    write_table(duplicate_path, schemas.SENDS, [send("a")])
    assert run("reconcile --as-of 2025-06-02 --output OUT") == 1
    assert run(f"report {WINDOW_ARGS} --output OUT/report") == 1
    assert "Duplicate send_ids" in capsys.readouterr().err
    assert not (tmp_path / "out" / "report").exists()


@pytest.mark.parametrize(
    "line",
    [
        "validate",
        "exclusions",
        "backfill",
        "restate",
        "remap --intent vendor",
        "sync",
        "sync --tag-internal",
        "sync-changes",
        "apply-internal-list",
        "repair",
        "stream cube --log-changes",
        "refresh-cube",
        "import-leads",
        "tag-internal",
        "by-month",
        "query build_cube",
        f"report {WINDOW_ARGS} --csv OUT/csv",
        f"""report {WINDOW_ARGS} --full --thresholds '{{"cell_sends": 1}}'""",
        f"report {WINDOW_ARGS} --settled --active-accounts --whole-weeks",
        f"sync-to-report {WINDOW_ARGS}",
        *(f"stream {job}" for job in STREAMS),
    ],
)
def test_each_job_commits_an_output_version(run, tmp_path, line):
    assert run(f"{line} --output OUT") == 0
    assert list((tmp_path / "out").rglob("_versions/*.json"))
