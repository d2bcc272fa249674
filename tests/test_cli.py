import pytest

from deskwatch.cli import get_jobs, main
from tests.builders import write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_jobs())


def test_result_is_printed_or_written_to_parquet(spark, tiny_dir, tmp_path, capsys):
    main(["label_balance", tiny_dir])
    assert "balanced_weight" in capsys.readouterr().out
    main(["label_balance", tiny_dir, "--output", str(tmp_path / "balance")])
    assert spark.read.parquet(str(tmp_path / "balance")).count() == 2
