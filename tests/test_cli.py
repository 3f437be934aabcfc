"""The command-line runner."""

import tempfile

from adstream.__main__ import main
from tests.conftest import data_dir


def test_run_a_job_to_a_folder(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/report"
    main(["ctr_report", data_dir("sf0.01"), "--param", "as_of=2024-03-31 00:00:00",
          "--param", "show=0", "--output", out])
    assert spark.read.parquet(out).count() > 0
