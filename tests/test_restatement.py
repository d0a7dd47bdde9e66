"""The fact kept by adding up deltas equals a rebuild, however the loads are cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise.plans import models, restatement
from dockwise.plans.restatement_sql import RESTATED_HOURS_SQL
from dockwise.sources import raw, store
from tests.compare import assert_same, normalize, spark_rows


def test_log_equals_reference_sql(spark, data_root):
    src = f"{data_root}/sf0.01"
    assert_same(restatement.run_restated_hours(spark, src), RESTATED_HOURS_SQL, src)


def test_sums_equal_a_rebuild_after_stops(spark, small, folder, monkeypatch):
    status = raw.status(spark, small)
    first = status.agg(F.min("loaded_at")).first()[0].replace(minute=0, second=0, microsecond=0, tzinfo=dt.timezone.utc)
    cuts = [first + dt.timedelta(hours=h) for h in (3, 4, 9)]
    restatement.revise_fact(spark, status, folder, until=cuts[0])
    upsert = store.upsert

    def stop_after(path):
        def stopping(session, new, to, *rest):
            upsert(session, new, to, *rest)
            if to.endswith(path):
                raise InterruptedError
        return stopping

    for cut, path in ((cuts[1], "restated_hours"), (cuts[2], "fact_sums")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(store, "upsert", stop_after(path))
            restatement.revise_fact(spark, status, folder, until=cut)
        restatement.revise_fact(spark, status, folder, until=cut)
    restatement.revise_fact(spark, status, folder)
    assert normalize(spark_rows(restatement.read_revised_fact(spark, folder))) == \
        normalize(spark_rows(models.hourly_fact(status)))
    assert_same(restatement.read_restatements(spark, folder), RESTATED_HOURS_SQL, small)


def test_a_run_reads_only_new_rows(spark, small, folder, monkeypatch):
    status = raw.status(spark, small)
    plans = []
    load_sums = restatement.load_sums
    monkeypatch.setattr(restatement, "load_sums", lambda rows: plans.append(rows) or load_sums(rows))
    restatement.revise_fact(spark, status, folder, until=dt.datetime(2026, 3, 2, 5, tzinfo=dt.timezone.utc))
    restatement.revise_fact(spark, status, folder)
    plan = plans[1]._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at," in plan
    with pytest.raises(ValueError):
        restatement.revise_fact(spark, status, folder, until=dt.datetime(2026, 3, 2, 5, 30))
