import pytest
from pyspark.errors import AnalysisException

from tillwatch.cli import PLANS, main


def test_every_plan_has_subcommand_with_help_text(capsys):
    for name in PLANS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert PLANS[name].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_plan_and_does_not_overwrite_output(
    spark, data_dir, tmp_path
):
    args = [
        "defect_spike_ranking",
        data_dir,
        "--top",
        "2",
        "--output",
        str(tmp_path / "ranking"),
    ]
    main(args, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args, spark)
    assert spark.read.parquet(str(tmp_path / "ranking")).count() == 2


def test_streaming_job_writes_tables_to_specified_warehouse(
    spark, data_dir, warehouse, capsys
):
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    main(
        [
            "stream_dedupe_feed",
            data_dir,
            *warehouse_args,
            "--files-per-batch",
            "1",
            "--show",
            "1",
        ],
        spark,
    )
    assert "feed_id" in capsys.readouterr().out
    assert not warehouse.read("first_messages").isEmpty()
