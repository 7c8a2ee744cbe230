"""End-to-end CLI tests, from load through export."""

import json

import pytest

from tests.helpers import read_csv_rows, make_raw_row, write_tables
from tillhouse.cli import main
from tillhouse.reports.charts import CHARTS
from tillhouse.schemas import SALES_COLUMNS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(command: str):
        main(command.split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_load_append_and_export(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_sales=[make_raw_row(1), make_raw_row(2, customer="C2")]
    )
    (tmp_path / "a.csv").write_text(
        ",".join(SALES_COLUMNS) + "\nO-1,3/1/2022" + "," * 11 + "NA\n"
    )
    warehouse_dir = tmp_path / "warehouse"
    out_dir = tmp_path / "out"

    load_counts = run(
        f"load {tmp_path}/a.csv {warehouse_dir} {out_dir} --strict --null-token NA"
    )
    assert load_counts["factsales"] == 1
    append_counts = run(
        f"append {data_dir}/raw_sales.parquet {warehouse_dir} --parquet --batch february"
    )
    assert append_counts["dimcustomer"] == 3
    analysis_counts = run(
        f"analyse {warehouse_dir} {out_dir}/analysis --database cli --as-of 2022-03-01"
    )
    assert analysis_counts["report_rfm_segments"] == 3
    chart_json = "".join(
        part.read_text() for part in sorted(out_dir.glob("analysis/chart_data/*.json"))
    )
    charts = [json.loads(line)["chart"] for line in chart_json.splitlines()]
    assert tuple(dict.fromkeys(charts)) == CHARTS
    assert run(f"query rfm_metrics {warehouse_dir} --out {out_dir}") == {
        "rfm_metrics": 3
    }
    assert run(f"export {warehouse_dir} {out_dir}") == {"flat_sales": 3}
    run(f"forecast {warehouse_dir} {out_dir}")
    assert len(read_csv_rows(out_dir / "forecast_output")) == 1 + 12


def test_refresh_from_csv_accounts_for_every_record(run, tmp_path):
    lines = ",".join(SALES_COLUMNS), "O-1,2022-01-03" + "," * 11, "", "cut short"
    (tmp_path / "a.csv").write_text("\n".join(lines))
    options = "--run-id 1 --database cli --date-pattern yyyy-MM-dd"
    counts = run(f"refresh {tmp_path}/a.csv {tmp_path}/out {options}")["load"]
    assert (counts["extracted"], counts["rejected"], counts["factsales"]) == (2, 1, 1)


def test_named_query_is_written_as_csv(run, sample_dir, tmp_path):
    assert run(f"query top_products {sample_dir} --out {tmp_path}") == {
        "top_products": 10
    }
    assert read_csv_rows(tmp_path / "top_products")[0][-1] == "total_revenue"


def test_stream_processes_available_files_and_stops(run, spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(
        ",".join(SALES_COLUMNS) + '\n"O\n1",2022-01-03' + "," * 11 + "NA"
    )
    options = "--multiline --null-token NA --date-pattern yyyy-MM-dd"
    run(f"stream csv {tmp_path}/landing {tmp_path}/job {options}")
    assert spark.read.parquet(f"{tmp_path}/job/ledger").first()[1:4] == (True, 1, 0)


def test_region_category_stream_requires_warehouse(run):
    with pytest.raises(SystemExit):
        run("stream region-category landing job")


def test_export_from_missing_warehouse_fails_without_writing_output(run, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        run(f"export {tmp_path}/nowhere {tmp_path}/out")
    assert not (tmp_path / "out").exists()
