from pathlib import Path
from urllib.parse import urlparse

from chronomart.cli import EXIT_SUCCESS, EXIT_NEEDS_ATTENTION, EXIT_REJECTED, main
from chronomart.model import CUSTOMER
from chronomart.plans.warehouse import Warehouse
from chronomart.vault.views import StoredVault
from tests.support import (
    customer,
    day,
    read_parquet_as_text,
    to_sorted_tuples,
    write_sources,
)


def test_cli_end_to_end(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    sample_dir = str(tmp_path / "sample")
    customers_with_deletion = [
        customer(1, day(1)),
        customer(6, day(1)),
        customer(6, day(2)),
    ]
    initial_dir = write_sources(
        tmp_path / "first", src_customers=customers_with_deletion
    )
    conflicting_dir = write_sources(
        tmp_path / "clashing", src_customers=[customer(6, day(3), tier="gold")]
    )

    def run_cli(*args):
        return main(["--warehouse", warehouse_dir, "--now", "2024-04-01", *args])

    def read_printed_dirs():
        return {
            Path(urlparse(line).path) for line in capsys.readouterr().out.splitlines()
        }

    assert run_cli("check") == EXIT_REJECTED
    assert run_cli("run", initial_dir) == EXIT_SUCCESS
    late_dir = write_sources(tmp_path / "late", src_customers=[customer(1, day(0))])
    assert run_cli("run", late_dir) == EXIT_REJECTED
    assert (
        run_cli(
            "show",
            "SELECT concat('gone: ', customer_id) FROM dim_customer WHERE is_deleted",
        )
        == EXIT_SUCCESS
    )
    assert "gone: 1" in capsys.readouterr().out
    assert run_cli("repair") == EXIT_SUCCESS
    assert run_cli("check") == EXIT_SUCCESS
    assert run_cli("load-strict", conflicting_dir) == EXIT_NEEDS_ATTENTION

    assert run_cli("sample", sample_dir) == EXIT_SUCCESS
    sample_vault = StoredVault.open(spark, sample_dir)
    assert to_sorted_tuples(sample_vault.hub(CUSTOMER), "customer_bk") == [("6",)]
    assert (sample_vault.pit(CUSTOMER).count(), sample_vault.loads(CUSTOMER)) == (
        1,
        [day(1), day(2)],
    )

    assert run_cli("erase", "--deleted-before", "2024-03-03") == EXIT_NEEDS_ATTENTION
    dirs_with_pii = {
        file.parent
        for file, text in read_parquet_as_text(warehouse_dir).items()
        if "Customer 1" in text
    }
    assert dirs_with_pii and dirs_with_pii <= read_printed_dirs()
    assert run_cli("superseded") == EXIT_SUCCESS
    assert dirs_with_pii <= read_printed_dirs()

    assert run_cli("rollback", "--to", "2024-03-01") == EXIT_SUCCESS
    customers = to_sorted_tuples(
        Warehouse(spark, warehouse_dir).gold("dim_customer"),
        "customer_id",
        "full_name",
        "is_deleted",
    )
    assert customers == [("1", None, False), ("6", "Customer 6", False)]

    assert run_cli("backfill", late_dir) == run_cli("compact") == EXIT_SUCCESS
    vault = Warehouse(spark, warehouse_dir).vault()
    assert to_sorted_tuples(vault.details(CUSTOMER), "inserted_at", "full_name") == [
        (day(0), None),
        (day(1), "Customer 6"),
    ]
