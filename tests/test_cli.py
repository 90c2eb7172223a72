from __future__ import annotations

import json
import shutil
from datetime import datetime

import pytest
from tests.support.databases import create_embedded_database
from tillroll.cli import main
from tillroll.plans.categories import top_revenue_categories
from tillroll.sinks.table import Table
from tillroll.sources.schemas import SCHEMAS, declared_schema


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_shows_parameters_and_descriptions(run):
    assert (
        "shipping_cost_range first_month=2022-02 last_month=2023-06\n    monthly_shipping_cost for"
        in run("list")
    )


def test_analyses_read_tables_imported_from_csv(run, tmp_path):
    (tmp_path / "shop_orders_1.csv").write_text(
        "header\n1,1,shipped,,,\n2,1,shipped,,,\nbroken\n"
    )
    output = tmp_path / "out"
    assert run("stage", tmp_path, "--output", output) == "4 new lines\n"
    assert "bad_shape" in run(
        "run", "dataset_import", "--stored", output, "--output", output
    )
    assert "|shipped|           2|" in run(
        "run", "order_status_counts", "--stored", output
    )


def test_extract_reads_database_configured_by_env_vars(
    spark, run, tmp_path, monkeypatch
):
    database = create_embedded_database(
        spark, {"vendors (seller_id INT)": [(1,), (2,)]}
    )
    monkeypatch.setenv("DB_URL", database.url)
    monkeypatch.setenv("DB_USER", database.user)
    table_mapping_path = tmp_path / "names.json"
    table_mapping_path.write_text(json.dumps({"shop_sellers": "vendors"}))
    assert (
        run(
            "extract",
            "--tables",
            "shop_sellers",
            "--names",
            table_mapping_path,
            "--output",
            tmp_path,
        )
        == "shop_sellers: 2 rows\n"
    )


@pytest.mark.parametrize(
    ("job", "shown"),
    [
        ("status_counts", "delivered"),
        ("state_sales", "AA|"),
        ("order_balances", "false"),
        ("import_payments", "card"),
    ],
)
def test_stream_processes_available_data_and_terminates(
    run, awkward_shop, tmp_path, job, shown
):
    for table in SCHEMAS:
        (tmp_path / table).mkdir()
        shutil.copy(f"{awkward_shop}/{table}.parquet", tmp_path / table)
    assert shown in run(
        "stream",
        job,
        "--inbox",
        tmp_path,
        "--parquet",
        awkward_shop,
        "--output",
        tmp_path,
    )


def test_text_ids_are_imported_and_streamed_when_enabled(spark, run, tmp_path):
    (tmp_path / "shop_orders_1.csv").write_text("header\nab12,cd34,shipped,,,\n")
    output = tmp_path / "out"
    run("stage", tmp_path, "--output", output)
    assert "loaded" in run(
        "run", "dataset_import", "text_ids=true", "--stored", output, "--output", output
    )
    (tmp_path / "shop_orders_2.csv").write_text("header\nef56,cd34,created,,,\n")
    run("stage", tmp_path, "--output", output)
    import_stdout = run("run", "import_orders", "--stored", output)
    assert "ef56" in import_stdout and "ab12" not in import_stdout

    changes = [
        (
            day,
            "ab12",
            "update",
            datetime(2025, 1, day),
            None,
            None,
            status,
            None,
            None,
            None,
        )
        for day, status in [(1, "shipped"), (2, "delivered")]
    ]
    changes_df = spark.createDataFrame(
        changes, declared_schema("shop_order_changes", text_ids=True)
    )
    changes_df.write.parquet(str(tmp_path / "shop_order_changes"))
    assert "ab12" in run(
        "stream", "transit_times", "--text-ids", "--inbox", tmp_path, "--output", output
    )


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["run", "nothing"], "no job"),
        (["run", "monthly_sales"], "name the source"),
        (["run", "monthly_sales", "k=1"], "NAME=VALUE"),
        (["run", "top_revenue_categories", "k=ten"], "type int"),
        (["run", "score_freight"], "needs --output"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, words, message):
    with pytest.raises(SystemExit):
        main(words)
    assert message in capsys.readouterr().err
