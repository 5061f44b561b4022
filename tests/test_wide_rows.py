import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnwise.plans import jobs, modelling
from churnwise.session import for_wide_rows
from churnwise.sources.writers import write_report

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_long_methods_are_split_only_while_the_job_runs(spark):
    before = spark.conf.get(LIMIT)
    assert int(for_wide_rows(lambda s: s.conf.get(LIMIT))(spark)) == 8000 < int(before)
    with pytest.raises(ZeroDivisionError):
        for_wide_rows(lambda s: 1 / 0)(spark)
    assert spark.conf.get(LIMIT) == before


@pytest.mark.parametrize("module, job", [(modelling, "preprocess"), (jobs, "quality_drift_job")])
def test_jobs_over_all_columns_split_long_methods(spark, monkeypatch, module, job):
    class Reached(Exception):
        pass

    def read(session, *_):
        raise Reached(session.conf.get(LIMIT))

    monkeypatch.setattr(module, "read_table", read)
    with pytest.raises(Reached, match="8000"):
        getattr(module, job)(spark, "unused")


def test_a_report_is_computed_once_for_both_formats(spark, tmp_path):
    write_report(spark.range(3).coalesce(1).select("id", F.expr("uuid()").alias("drawn")), str(tmp_path))
    (table,), (records,) = (list(Path(tmp_path, kind).glob("part-*")) for kind in ("csv", "json"))
    with table.open() as rows:
        drawn = [row["drawn"] for row in csv.DictReader(rows)]
    assert drawn == [json.loads(line)["drawn"] for line in records.read_text().splitlines()]
