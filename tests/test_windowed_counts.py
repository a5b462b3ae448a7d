import re

from tessera.sources.tables import materialize, new_run_dir
from tessera.streaming import jobs
from tests.conftest import line_table


def test_open_windows_and_new_rows_are_summed_in_one_shuffle(spark, monkeypatch):
    plans = {}

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, name)

    monkeypatch.setattr(jobs, "materialize", watched)
    source = new_run_dir(spark, "window_source")
    line_table(spark, ["1,1", "1,1", "bad"]).write.parquet(source)
    log = jobs.stream_windowed_cell_counts(jobs.line_stream(spark, source, jobs.POINT_LINES_SCHEMA), new_run_dir(spark, "windows"))
    assert [r.point_count for r in jobs.windowed_counts(log).collect()] == [2]
    assert len(re.findall(r"hashpartitioning\([^)]*cell_id", plans["open-windows"])) == 1
