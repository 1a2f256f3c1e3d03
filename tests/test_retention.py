"""The at-risk list is complete, ranked and repeatable; the PIN queue survives restarts; a dead batch loses nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import make
from helpers import assert_same, sf_root
from sublife.plans import retention
from sublife.sources.tables import Tables
from sublife.streaming import counted_once, pin_queue


def test_risk_list_is_ranked_and_repeatable(spark, tmp_path):
    root, places = sf_root("sf0.01"), {"out_dir": str(tmp_path / "lists"), "models_dir": str(tmp_path / "models")}
    months = [202311, 202312]
    first = [tuple(r) for r in retention.postpaid_risk_list_job(spark, root, train_periods=months, **places).orderBy("rank").collect()]
    again = [tuple(r) for r in retention.postpaid_risk_list_job(spark, root, train_periods=months, **places).orderBy("rank").collect()]
    assert first == again
    assert [r[3] for r in first] == list(range(1, len(first) + 1))
    assert [(-r[2], r[0]) for r in first] == sorted((-r[2], r[0]) for r in first)
    t = Tables(spark, root)
    flags = retention.account_flags(t.subscriber_snapshot, t.line_records, retention.PERIOD).where("early_churn = 1")
    assert not {r[0] for r in first} & {r["subscriber_id"] for r in flags.collect()}
    assert len({r[0] for r in first}) == len(first) > 0


def test_pin_queue_goes_on_after_a_restart(spark, tmp_path):
    root = sf_root("odd")
    t, feed, out = Tables(spark, root), str(tmp_path / "feed"), str(tmp_path / "queue")
    parts = [t.port_requests.where(F.pmod(F.hash("msisdn", "created_at"), F.lit(3)) == i) for i in (2, 0, 1)]
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(feed)
    pin_queue.run_pin_queue(t, feed, out, max_files=1)
    for p in (parts[2], parts[0]):
        p.coalesce(1).write.mode("append").parquet(feed)
    assert assert_same(pin_queue.run_pin_queue(t, feed, out, max_files=1), pin_queue.PIN_RETENTION_QUEUE_SQL, root) > 0


def test_a_batch_that_dies_is_written_again(spark, tmp_path, monkeypatch):
    # Made-up requests: the batch fails once after its keys are stored, before its totals are.
    t, feed, out = Tables(spark, sf_root("odd")), str(tmp_path / "feed"), str(tmp_path / "groups")
    number = t.subscriber_snapshot.where("period = 202312 AND movement = 'PERMANECE'").first()["msisdn"]
    make(spark, "port_requests", [{"msisdn": number, "kind": "PIN", "created_at": "2024-01-02T03:04:05"}]).write.parquet(feed)
    publish, tries = counted_once.publish, []

    def fail_once(*args):
        tries.append(args)
        if len(tries) == 1:
            raise OSError("lost")
        publish(*args)

    monkeypatch.setattr(counted_once, "publish", fail_once)
    with pytest.raises(Exception, match="lost"):
        pin_queue.run_pin_queue(t, feed, out)
    assert [(r["msisdn"], r["pins"]) for r in pin_queue.run_pin_queue(t, feed, out).collect()] == [(number, 1)]
