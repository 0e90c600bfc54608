"""The command-line catalog lists every batch job and runs one."""

from __future__ import annotations

import tempfile

from tidemark.__main__ import main
from tidemark.plans.catalog import JOBS


def test_catalog_names_match_functions():
    for name, job in JOBS.items():
        assert job.__name__ == name


def test_cli_writes_a_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["hourly_login_outcomes", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
