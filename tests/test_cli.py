"""End-to-end CLI tests, from sample data generation to rollback."""

from pathlib import Path

from ferrylane.cli import main
from ferrylane.plans.catalog import discover_jobs


def test_cli_runs_migration_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args, exit_code=0) -> str:
        assert main(["--quiet", *map(str, args)]) == exit_code
        return capsys.readouterr().out

    source_args = ("--source", tmp_path / "shop")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run_cli("sample", "--to", tmp_path / "shop")
    assert "email_invalid" in run_cli("assess", *source_args)
    run_cli(
        "full", *source_args, *warehouse_args, "--max-reject-percent", 1, exit_code=1
    )
    run_cli("phase", "load", *source_args, *warehouse_args, exit_code=1)
    run_cli("retry", *source_args, *warehouse_args)
    assert "unmapped_country" in run_cli("report", *warehouse_args)
    assert "not_null" in run_cli("constraints", *warehouse_args)
    published_dir = run_cli(
        "publish", *warehouse_args, "--to", tmp_path / "published"
    ).strip()
    assert spark.read.parquet(f"{published_dir}/orders").count() == 5797
    run_cli("cleanup", *warehouse_args, exit_code=1)
    run_cli("archive", *warehouse_args, "--to", tmp_path / "archive")
    dropped_dirs = run_cli("cleanup", *warehouse_args).split()
    assert len({Path(path).parent.name for path in dropped_dirs}) == 11
    assert set(dropped_dirs) < set(run_cli("unused", *warehouse_args).split())
    assert "orders: 5797 rows before, 5797 removed, 0 left" in run_cli(
        "rollback", *warehouse_args
    )


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []
