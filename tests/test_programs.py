"""Test the pipelines end to end, along with reports on the warehouse they write."""

from __future__ import annotations

import datetime
import json
import re

import pytest

from tallyhouse.cli import main
from tallyhouse.definitions import get_sql_definition
from tallyhouse.errors import MissingTableError
from tallyhouse.features import clients, loans, panel
from tallyhouse.plans import gate
from tallyhouse.plans.dashboard import export_dashboard
from tallyhouse.plans.mining import run_mining
from tallyhouse.plans.queries import warehouse_update
from tallyhouse.plans.warehouse import (
    REQUIRED_TABLES,
    build_warehouse,
    compute_control_totals,
    load_star,
)
from tallyhouse.reports import cubes, summaries
from tallyhouse.reports.pivots import YEARLY_PIVOTS
from tallyhouse.reports.slicing import CubeView
from tallyhouse.sinks.versions import read_table, list_stored_tables
from tallyhouse.warehouse import details
from tallyhouse.warehouse.star import FACTS, DerivedStar, open_star
from tallyhouse.warehouse.stored import StoredStar
from tests.banks import (
    TINY_BANK,
    generate_dirty_bank,
    write_bank_parquet,
    write_bank_csv,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    connect,
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    stop,
)

WAREHOUSE_QUERIES = {
    "dim_date": lambda star: star.dimension("date"),
    "dim_district": lambda star: star.dimension("district"),
    "fact_trans": lambda star: star.fact("trans"),
    "fact_loan": lambda star: star.fact("loan"),
    "star_join_card": details.card_details,
    "trans_enriched": details.enriched_transactions,
    "client_card_pairs": details.cards_in_use,
    "pivot_trans_by_month": summaries.monthly_amounts,
    "trans_olap_cube": cubes.transaction_cube,
    "client_features": clients.segment_features,
    "loan_features": loans.loan_table,
    "forecast_features": panel.forecast_table,
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a stored warehouse from a CSV export of the dirty bank dataset."""
    root = tmp_path_factory.mktemp("programs")
    return build_warehouse(
        spark, write_bank_csv(root / "in", generate_dirty_bank()), f"{root}/warehouse"
    )


def read_latest_records(table_dir) -> list[dict]:
    latest_version = max(table_dir.glob("v*"))
    return [
        json.loads(line)
        for part_file in sorted(latest_version.glob("part-*"))
        for line in part_file.open()
    ]


@pytest.mark.parametrize("definition", WAREHOUSE_QUERIES)
def test_stored_star_queries_match_sql_on_source_tables(warehouse, messy, definition):
    assert_matches_sql(
        WAREHOUSE_QUERIES[definition](warehouse), get_sql_definition(definition), messy
    )


def test_rerun_replaces_warehouse_and_lists_empty_tables(spark, tmp_path):
    build_warehouse(
        spark, write_bank_csv(tmp_path / "first", TINY_BANK), f"{tmp_path}/out"
    )
    second_export_dir = write_bank_csv(tmp_path / "second", TINY_BANK | {"loan": []})
    assert collect_sorted_rows(
        compute_control_totals(
            build_warehouse(spark, second_export_dir, f"{tmp_path}/out")
        )
    ) == [
        ("dim_account", 3, None),
        ("dim_card", 2, None),
        ("dim_client", 3, None),
        ("dim_date", 425, None),
        ("dim_district", 3, None),
        ("fact_loan", 0, 0),
        ("fact_trans", 4, 250),
        ("pivot_by_year_card", 1, 150),
        ("pivot_by_year_district", 2, 220),
        ("pivot_loan_avarage_by_year_district", 0, 0),
        ("pivot_loan_by_year_district", 0, 0),
    ]


def test_update_refreshes_dimensions_facts_and_pivots_idempotently(spark, tmp_path):
    changed_at = datetime.datetime(1999, 1, 1)
    table_overrides = {
        "disp": [*TINY_BANK["disp"], (4, 200, 40)],
        "account_changes": [(1, changed_at, 40, 3, "M", 980402)],
        "trans_changes": [
            (1, changed_at, "I", 7, 40, 980411, "", "", 1000.0),
            (2, changed_at, "D", 1),
            (3, changed_at, "X", 2),
        ],
    }
    input_dir = write_bank_parquet(tmp_path / "in", TINY_BANK | table_overrides)
    for _ in range(2):
        totals = {
            row[0]: row[1:]
            for row in collect_sorted_rows(
                warehouse_update(spark, input_dir, f"{tmp_path}/out")
            )
        }
        assert len(totals) == 11
        assert (totals["dim_account"], totals["dim_date"]) == ((4, None), (466, None))
        assert (totals["fact_trans"], totals["pivot_by_year_district"]) == (
            (4, 1150),
            (3, 1120),
        )
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/out/quarantine/trans_changes").select("op")
    ) == [("X",)]


def test_incremental_updates_match_rebuild_with_moved_and_late_arriving_accounts(
    spark, tmp_path
):
    changed_at = datetime.datetime(1999, 1, 1)
    source_tables = TINY_BANK | {
        "disp": [*TINY_BANK["disp"], (4, 200, 99)],
        "loan": [*TINY_BANK["loan"], (3, 99, 980401, 500, 12)],
        "trans": [
            *TINY_BANK["trans"],
            *[(7, 99, 970301, "", "", 1.0)] * 2,
            (8, 99, 970301, "", "", 2.0),
        ],
    }
    corrected_trans = (2, 10, 980202, "", "", 55.0)
    inserted_trans = (9, 99, 980505, "", "", 3.0)
    moved_account = (10, 3, "M", 970101)
    new_account = (99, 2, "W", 970101)
    change_logs = [
        {
            "trans_changes": [
                (1, changed_at, "U", *corrected_trans),
                (2, changed_at, "I", *inserted_trans),
                (3, changed_at, "D", 8, 99),
            ]
        },
        {
            "account_changes": [
                (1, changed_at, *moved_account),
                (2, changed_at, *new_account),
            ]
        },
    ]
    for index, change_log in enumerate([*change_logs, change_logs[0] | change_logs[1]]):
        warehouse_update(
            spark,
            write_bank_parquet(tmp_path / f"in{index}", source_tables | change_log),
            f"{tmp_path}/out",
        )

    final_tables = {
        "account": [moved_account, *TINY_BANK["account"][1:], new_account],
        "trans": [
            corrected_trans,
            inserted_trans,
            *(row for row in source_tables["trans"] if row[0] not in (2, 8)),
        ],
    }
    rebuilt_star = open_star(
        spark, write_bank_parquet(tmp_path / "final", source_tables | final_tables)
    )
    updated_star = StoredStar(spark, f"{tmp_path}/out")
    for fact in FACTS:
        assert collect_sorted_rows(updated_star.fact(fact)) == collect_sorted_rows(
            rebuilt_star.fact(fact)
        )
    for pivot in YEARLY_PIVOTS:
        assert collect_sorted_rows(
            updated_star.table(pivot.table_name)
        ) == collect_sorted_rows(pivot.wide(rebuilt_star))


def test_incremental_update_matches_rebuild_on_generated_tables(
    spark, generated, tmp_path
):
    warehouse_update(spark, generated, f"{tmp_path}/out")
    bank = open_star(spark, generated).bank
    with connect(generated) as connection:
        for table, definition in (
            ("account", "dim_account_upsert"),
            ("trans", "corrected_postings"),
        ):
            connection.sql(get_sql_definition(definition)).write_parquet(
                f"{tmp_path}/{table}.parquet"
            )
            bank = bank.replacing(
                table,
                spark.read.parquet(f"{tmp_path}/{table}.parquet").drop(
                    "last_change_id"
                ),
            )
    for fact in FACTS:
        assert collect_sorted_rows(
            StoredStar(spark, f"{tmp_path}/out").fact(fact)
        ) == collect_sorted_rows(DerivedStar(bank).fact(fact))


@pytest.mark.parametrize("years", [[1997], [1996, None], []])
def test_year_filter_prunes_partitions(spark, warehouse, messy, years):
    view = CubeView("trans", by=("year",)).dice(year=years)
    assert collect_sorted_rows(view.table(warehouse)) == collect_sorted_rows(
        view.table(open_star(spark, messy))
    )
    assert not years or re.search(
        r"PartitionFilters: \[.*fact_year.*199",
        get_physical_plan(view.table(warehouse)),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "trans.csv: the file has no header"),
        ("trans_id,account_id\n1,10\n", "trans.csv: its header has no column trans_id"),
        (
            "trans_id;account_id;note;balance\n1;10;5;50;100\n",
            "trans.csv has more fields",
        ),
    ],
)
def test_malformed_source_is_rejected_without_modifying_warehouse(
    spark, warehouse, tmp_path, text, complaint
):
    # The malformed files are synthetic test data.
    export_dir = write_bank_csv(tmp_path, TINY_BANK)
    mtimes_before = get_file_mtimes(warehouse.folder)
    (tmp_path / "trans.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        build_warehouse(spark, export_dir, warehouse.folder)
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_only_valid_fully_loaded_delivery_replaces_warehouse(
    spark, tmp_path, monkeypatch
):
    # The malformed files are synthetic test data.
    header = "trans_id;account_id;amount\n"
    warehouse_dir = f"{tmp_path}/warehouse"

    def write_and_ingest(
        name: str, leave_out: tuple = (), **csv_overrides: str
    ) -> None:
        export_dir = write_bank_csv(tmp_path / name, TINY_BANK, leave_out)
        for table, text in csv_overrides.items():
            (tmp_path / name / f"{table}.csv").write_text(text)
        gate.ingest_delivery(spark, export_dir, warehouse_dir)

    write_and_ingest("missing", leave_out=("disp",), trans="")
    write_and_ingest(
        "lenient",
        trans=f"{header}1;10;2.5\n2;10;1,5\n3;20\n{header}",
        client="client_id\n100\nclient_id\n",
    )
    write_and_ingest("long", card="card_id\n1;2\n", loan="")
    write_and_ingest("void", loan="")
    write_and_ingest("commas", trans=header.replace(";", ","))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(gate, "refresh_pivots", stop)
        write_and_ingest("stopped", trans=header)
    assert collect_sorted_rows(gate.read_delivery_log(spark, warehouse_dir)) == [
        (1, "refused", "disp", "missing_file", 0, 0),
        (2, "published", None, None, 3, 2.5),
        (3, "refused", "card", "too_many_fields", 3, 2.5),
        (4, "refused", "loan", "no_header", 3, 2.5),
        (5, "refused", "trans", "missing_key", 3, 2.5),
    ]
    tables = gate.get_current_warehouse(spark, warehouse_dir).tables()
    assert (
        len(tables),
        tables["fact_trans"].count(),
        tables["dim_client"].count(),
    ) == (11, 3, 2)


def test_star_is_built_from_staged_parquet_files(spark, tmp_path, monkeypatch):
    captured_stars = []
    monkeypatch.setattr(
        StoredStar, "write", lambda _, star: captured_stars.append(star)
    )
    load_star(spark, write_bank_csv(tmp_path, TINY_BANK), f"{tmp_path}/out")
    assert all(
        file.endswith(".parquet")
        for name in REQUIRED_TABLES
        for file in captured_stars[0].bank[name].inputFiles()
    )
    assert captured_stars[0].fact("trans").count() == 4


def test_build_fails_before_writing_when_tables_are_missing(spark, tmp_path):
    export_dir = write_bank_csv(
        tmp_path / "in", TINY_BANK, leave_out=["client", "trans"]
    )
    with pytest.raises(MissingTableError, match="client, trans"):
        build_warehouse(spark, export_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_dashboard_export_writes_ordered_records_and_overview(spark, tmp_path):
    cells_df = export_dashboard(
        spark, write_bank_csv(tmp_path / "in", TINY_BANK | {"card": []}), str(tmp_path)
    )
    assert [
        list(record.items())
        for record in read_latest_records(tmp_path / "pivot_loan_amount")
    ] == [
        [("region", "Ash"), ("1997", 1200), ("1998", 0)],
        [("region", "Birch"), ("1997", 0), ("1998", 4800)],
    ]
    assert dict(cells_df.groupBy("report").count().collect()) == {
        "pivot_trans_by_district": 4,
        "pivot_loan_amount": 4,
        "pivot_loan_duration": 2,
    }
    overview = {
        record["table_name"]: record
        for record in read_latest_records(tmp_path / "overview")
    }
    assert len(overview) == 11
    assert overview["dim_date"]["row_count"] == 456
    assert [json.loads(row)["day"] for row in overview["dim_date"]["first_rows"]] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_mining_continues_when_some_tasks_have_no_data(spark, tmp_path):
    scores_df = run_mining(
        spark, write_bank_csv(tmp_path / "in", TINY_BANK | {"loan": []}), str(tmp_path)
    )
    metrics = {
        (task, model, metric): value
        for task, model, metric, value in scores_df.collect()
    }
    for task in ("task_loan_classification", "task_credit_dependency"):
        assert (
            metrics[task, "NoData", "accuracy"]
            == metrics[task, "NoData", "f1_score"]
            == 0
        )
    assert metrics["task_client_clustering", "KMeans", "clusters"] == 3
    # The only training row has a target of 100, while the test targets are 50 and 70.
    assert metrics["task_volume_forecast", "Linear Regression", "r2_score"] == -16
    assert metrics["task_volume_forecast", "Random Forest Regressor", "r2_score"] == -16
    assert len(metrics) == 10
    assert len(list_stored_tables(spark, f"{tmp_path}/reports")) == 5


def test_cli_runs_query_and_slice_commands(spark, tiny, warehouse, tmp_path, capsys):
    main(
        [
            "--save",
            f"{tmp_path}/saved",
            "query",
            "pivot_loan_amount",
            tiny,
            "--output",
            f"{tmp_path}/wide",
        ]
    )
    assert "Birch" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/saved").count() == 4
    assert read_table(spark, f"{tmp_path}/wide").count() == 2

    main(
        [
            "slice",
            warehouse.folder,
            "loan",
            "--where",
            "year",
            "1996",
            "1997",
            "--across",
            "year",
        ]
    )
    assert capsys.readouterr().out.splitlines()[1].replace(" ", "") == "|1996|1997|"


def test_cli_runs_inspect_and_stream_commands_and_reports_missing_tables(
    spark, tiny, tmp_path, capsys
):
    export_dir = write_bank_csv(
        tmp_path / "in", TINY_BANK, leave_out=set(TINY_BANK) - {"trans"} | {"order"}
    )
    main(["inspect", export_dir, "--types"])
    assert "k_symbol" in capsys.readouterr().out
    main(
        [
            "stream",
            "district-totals",
            tiny,
            export_dir,
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    assert "Birch" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="account, card"):
        main(["warehouse", export_dir, f"{tmp_path}/warehouse"])
