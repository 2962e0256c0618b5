"""Landing, compaction, validation, snapshots, merges, refresh and the
streaming state table: round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES
from claimlens.plans import claims, ledgers, margins, marts, operations
from claimlens.plans.refresh import MART_ORDER, build_mart, refresh_marts
from claimlens.sources import landing, snapshots, storage
from claimlens.sources.tables import RAW_TABLES, MissingColumnError, Tables, read_table
from claimlens.sources.upsert import merge_batches, merge_by_key, read_merged
from claimlens.streaming.component_state import current_component_state, start_component_state


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_counts_and_rerun(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "landed")
    first = {r["table_name"]: r["rows_landed"] for r in landing.ingest_tables(spark, landing.parquet_reader(spark, sf001), target).collect()}
    con = duckdb.connect()
    for name in RAW_TABLES:
        raw = con.sql(f"SELECT count(*) FROM read_parquet('{sf001}/{name}.parquet')").fetchall()[0][0]
        assert first[name] == raw
    again = {r["table_name"]: r["rows_landed"] for r in landing.ingest_tables(spark, landing.parquet_reader(spark, sf001), target).collect()}
    assert again == first
    landed = spark.read.parquet(os.path.join(target, "recoveries"))
    assert rows_of(landed.select(*read_table(spark, sf001, "recoveries").columns)) == rows_of(read_table(spark, sf001, "recoveries"))


def test_ingest_fails_on_missing_column_and_collision(spark, scratch_dir):
    bad = spark.createDataFrame([(1,)], "claim_key bigint")
    with pytest.raises(MissingColumnError):
        landing.ingest_tables(spark, lambda n: bad, os.path.join(scratch_dir, "x"), tables=["claim_versions"])
    clash = spark.createDataFrame([(1, 2)], "`Claim Key` bigint, `claim_key` bigint")
    with pytest.raises(landing.ColumnCollisionError):
        landing.normalize_columns(clash)


def test_compaction_keeps_rows_and_sizes_files(spark, sf001, scratch_dir):
    src_path = os.path.join(scratch_dir, "many")
    jc = read_table(spark, sf001, "job_components")
    jc.repartition(40).write.parquet(src_path)
    out = landing.compact_table(spark, src_path, os.path.join(scratch_dir, "compact"), file_mb=1)
    assert out.columns == jc.columns
    assert out.schema == jc.schema
    assert rows_of(out) == rows_of(jc)
    files = glob.glob(os.path.join(scratch_dir, "compact", "*.parquet"))
    assert 1 <= len(files) < 40


def test_compaction_counts_files_by_what_it_writes(spark, scratch_dir):
    # Made-up rows of one repeated text: tiny files hold far more bytes than one file of all rows.
    source, target = os.path.join(scratch_dir, "tiny"), os.path.join(scratch_dir, "whole")
    spark.range(60_000).selectExpr("id", "sha2(cast(id % 700 as string), 512) AS mark").repartition(300).write.parquet(source)
    landing.compact_table(spark, source, target, file_mb=1)
    sizes = sorted(os.path.getsize(f) for f in glob.glob(os.path.join(target, "*.parquet")))
    assert len(sizes) == 1 or sizes[1] >= 512 * 1024
    assert spark.read.parquet(target).count() == 60_000


def test_job_financials_writes_its_mart(spark, sf001):
    out = jobs.job_financials(spark, sf001)
    (folder,) = {os.path.dirname(f) for f in out.inputFiles()}
    assert folder.endswith("/job_financials")
    assert rows_of(out) == rows_of(ledgers.job_financials(Tables(spark, sf001)))


def test_validation_counts_and_quarantine(spark, odd, scratch_dir):
    tabs = landing.landed_tables(spark, odd)
    report = {(r["table_name"], r["rule"]): r["bad_rows"] for r in landing.validate_landed(spark, tabs, scratch_dir).collect()}
    con = duckdb.connect()
    for name in RAW_TABLES:
        df = tabs[name]
        key = df.columns[0]
        path = f"{odd}/{name}.parquet"
        cols = ", ".join(df.columns)
        want = {
            "null_key": con.sql(f"SELECT count(*) FROM read_parquet('{path}') WHERE {key} IS NULL").fetchall()[0][0],
            "bad_flag": con.sql(f"SELECT count(*) FROM read_parquet('{path}') WHERE upper(trim(current_flag)) NOT IN ('Y','N') OR current_flag IS NULL").fetchall()[0][0],
            "repeated_row": con.sql(f"SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM read_parquet('{path}'))) FROM read_parquet('{path}')").fetchall()[0][0],
        }
        for rule, n in want.items():
            assert report.get((name, rule), 0) == n, (name, rule)
    clean = spark.read.parquet(os.path.join(scratch_dir, "clean", "tasks"))
    assert clean.filter(F.upper(F.trim("current_flag")).isin("Y", "N")).count() == clean.count()


def test_snapshot_rerun_replaces_only_that_day(spark, scratch_dir):
    root = os.path.join(scratch_dir, "snap")
    day1, day2 = dt.date(2024, 7, 2), dt.date(2024, 7, 3)
    a = spark.createDataFrame([(1,), (2,)], "x int")
    snapshots.snapshot_marts(spark, {"m": a}, root, day1)
    snapshots.snapshot_marts(spark, {"m": a}, root, day2)
    out = snapshots.snapshot_marts(spark, {"m": a.limit(1)}, root, day2)
    assert {(r["snapshot_date"], r["row_count"]) for r in out.collect()} == {(day1, 2), (day2, 1)}
    out = snapshots.snapshot_marts(spark, {"m": a.filter("x > 5")}, root, day2)
    assert {(r["snapshot_date"], r["row_count"]) for r in out.collect()} == {(day1, 2)}


def test_merge_by_key_is_idempotent_and_order_free(spark, sf001, scratch_dir):
    cv = read_table(spark, sf001, "claim_versions")
    year = F.year("transaction_date")
    batches = [cv.filter(year == y) for y in (2024, 2023, 2022, 2021, 2020, 2019)] + [cv.filter(year.isNull())]
    a = merge_batches(spark, os.path.join(scratch_dir, "a"), batches + batches[:2], ["claim_key"])
    b = merge_batches(spark, os.path.join(scratch_dir, "b"), list(reversed(batches)), ["claim_key"])
    assert rows_of(a) == rows_of(b) == rows_of(cv)
    merged_src = Tables(spark, frames={"claim_versions": a})
    assert rows_of(claims.current_claims(merged_src)) == rows_of(claims.current_claims(Tables(spark, sf001)))
    # A replacement row for an existing key wins.
    changed = cv.limit(1).withColumn("status_code", F.lit("CHANGED"))
    merge_by_key(spark, os.path.join(scratch_dir, "a"), changed, ["claim_key"])
    after = read_merged(spark, os.path.join(scratch_dir, "a"))
    assert after.count() == cv.count()
    assert after.filter(F.col("status_code") == "CHANGED").count() == 1


def test_refresh_writes_every_mart_and_reruns(spark, sf001, scratch_dir):
    src = Tables(spark, sf001)
    first = {r["mart_name"]: r["row_count"] for r in refresh_marts(src, scratch_dir).collect()}
    assert set(first) == set(MART_ORDER)
    for name, n in first.items():
        assert spark.read.parquet(os.path.join(scratch_dir, name)).count() == n
    # Marts built on the written claim profile and job financials equal the
    # ones built straight from the raw tables (first run: seed rates).
    fresh = Tables(spark, sf001)
    for name, build in (("margins", lambda t: margins.margins(t)), ("deployments", lambda t: marts.deployments(t)),
                        ("payments_report", lambda t: marts.payments_report(t))):
        written = spark.read.parquet(os.path.join(scratch_dir, name))
        assert rows_of(written) == rows_of(build(fresh).select(*written.columns)), name
    first_margins = spark.read.parquet(os.path.join(scratch_dir, "margins"))
    expected_rates = margins.wip_rates(first_margins)
    # Invoice lines are reduced to current ones once, not by each mart that needs them.
    for name in ("invoice_summary", "payments_report", "recovery_demands", "margins"):
        read = build_mart(name, src, DEFAULT_AS_OF, DEFAULT_RULES, None).inputFiles()
        assert read and not [f for f in read if "invoice_lines.parquet" in f], name
    second = {r["mart_name"]: r["row_count"] for r in refresh_marts(src, scratch_dir).collect()}
    assert second == first
    # The second run learns its work-in-progress rates from the first.
    rerun = spark.read.parquet(os.path.join(scratch_dir, "margins"))
    assert {r["repair_wip_rate"] for r in rerun.select("repair_wip_rate").distinct().collect()} == {expected_rates.repair}


def files_in(df):
    return set(df.inputFiles())


def test_merge_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    rows = spark.range(200).select("id", F.lit("old").alias("state"))
    assert merge_by_key(spark, target, rows, ["id"], parts=8) == list(range(8))
    before = files_in(read_merged(spark, target))
    touched = merge_by_key(spark, target, spark.createDataFrame([(5, "new"), (1000, "new")], "id long, state string"), ["id"])
    after = read_merged(spark, target)
    assert 1 <= len(touched) <= 2
    assert len(before & files_in(after)) == 8 - len(touched)
    assert after.where("state = 'new'").count() == 2 and after.count() == 201
    # Delivered again with its number, a batch changes nothing; neither does an empty one.
    kept = files_in(after)
    assert merge_by_key(spark, target, rows, ["id"], version=1) == []
    assert merge_by_key(spark, target, rows.limit(0), ["id"]) == []
    assert files_in(read_merged(spark, target)) == kept


def test_merge_that_fails_leaves_the_table(spark, scratch_dir, monkeypatch):
    target = os.path.join(scratch_dir, "t")
    merge_by_key(spark, target, spark.range(20).toDF("id"), ["id"], parts=4)
    before = files_in(read_merged(spark, target))

    def broken(*args):
        raise OSError("made up for this test")

    with monkeypatch.context() as m:
        m.setattr(storage, "rename", broken)
        with pytest.raises(OSError):
            merge_by_key(spark, target, spark.range(40).toDF("id"), ["id"])
    assert files_in(read_merged(spark, target)) == before


def test_stream_restart_matches_batch(spark, sf001, scratch_dir):
    jc = read_table(spark, sf001, "job_components")
    src_dir = os.path.join(scratch_dir, "src")
    parts = jc.randomSplit([1.0] * 6, seed=7)
    for p in parts[:3]:
        p.write.mode("append").parquet(src_dir)
    state = os.path.join(scratch_dir, "state")
    run = lambda: start_component_state(spark, src_dir, state, max_files_per_trigger=3, parts=4).awaitTermination()
    run()
    for p in parts[3:]:
        p.unionByName(parts[0].limit(50)).write.mode("append").parquet(src_dir)  # late repeats
    run()
    got = current_component_state(spark, state)
    newest = Window.partitionBy("job_component_id").orderBy(F.col("transaction_seq").desc(), F.col("component_txn_key").desc())
    want = (
        jc.withColumn("_r", F.row_number().over(newest))
        .filter("_r = 1")
        .select("job_component_id", "claim_id", F.upper(F.trim("status_description")).alias("status"),
                "transaction_seq", "transaction_date", "component_txn_key")
    )
    assert rows_of(got) == rows_of(want)
    before = files_in(got)
    run()  # nothing new: a restart changes nothing
    assert files_in(current_component_state(spark, state)) == before


def test_work_root_uses_session_setting(spark):
    root = storage.work_root(spark)
    assert root.endswith("/claimlens")
    assert spark.sparkContext.getConf().get("spark.checkpoint.dir") in root


def test_catalog_landing_buckets_by_claim(spark, sf001, scratch_dir):
    from claimlens.plans import ledgers, marts

    db = "landed_" + os.path.basename(scratch_dir).replace("-", "_")
    counts = {r["table_name"]: r["rows_landed"] for r in landing.ingest_to_catalog(
        spark, landing.parquet_reader(spark, sf001), db, os.path.join(scratch_dir, "cat"), buckets=8).collect()}
    assert counts["job_components"] == read_table(spark, sf001, "job_components").count()
    # A rerun replaces the tables in place.
    landing.ingest_to_catalog(spark, landing.parquet_reader(spark, sf001), db, os.path.join(scratch_dir, "cat"), buckets=8)
    bucketed, plain = Tables(spark, database=db), Tables(spark, sf001)
    assert rows_of(ledgers.job_financials(bucketed)) == rows_of(ledgers.job_financials(plain))
    assert rows_of(marts.claim_summary(bucketed)) == rows_of(marts.claim_summary(plain))
    plan = marts._version_profile(bucketed, ["claim_number"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(claim_id" not in plan


def test_failed_mart_keeps_previous_version(spark, sf001, scratch_dir, monkeypatch):
    from claimlens.plans import refresh

    src = Tables(spark, sf001)
    names = ("witnesses", "open_tasks", "reserve_lines")
    first = {r["mart_name"]: r["row_count"] for r in refresh.refresh_marts(src, scratch_dir, names=names).collect()}
    real = refresh.build_mart

    def flaky(name, *args):
        if name == "witnesses":
            raise ValueError("made-up failure for the test")
        return real(name, *args)

    monkeypatch.setattr(refresh, "build_mart", flaky)
    with pytest.raises(RuntimeError, match="witnesses"):
        refresh.refresh_marts(Tables(spark, sf001), scratch_dir, names=names)
    assert spark.read.parquet(os.path.join(scratch_dir, "witnesses")).count() == first["witnesses"]
    assert spark.read.parquet(os.path.join(scratch_dir, "open_tasks")).count() == first["open_tasks"]
