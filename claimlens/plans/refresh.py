"""Rebuild every mart from one input state and one reporting date.

Marts are written one by one in dependency order; each write goes to
staging and replaces the previous version only when it succeeded, so a failed
mart leaves its previous version in place.  The margins mart first reads the
previous margins (if any) to learn its work-in-progress rates.  No mart reads
the wall clock: ``as_of`` is the only time input.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimlens.plans import claims, funnels, invoices, ledgers, margins, marts, operations
from claimlens.sources import storage
from claimlens.sources.tables import Tables

MART_ORDER = (
    "claim_summary",
    "deployments",
    "payments_report",
    "complaints_report",
    "handler_spells",
    "third_parties",
    "recovery_demands",
    "reserve_lines",
    "invoice_summary",
    "witnesses",
    "job_financials",
    "margins",
    "open_tasks",
)


def build_mart(name: str, src: Tables, as_of: dt.datetime, rules: Rules, previous_margins: DataFrame | None) -> DataFrame:
    builders = {
        "claim_summary": lambda: marts.claim_summary(src, as_of, rules),
        "deployments": lambda: marts.deployments(src, as_of, rules),
        "payments_report": lambda: marts.payments_report(src, rules, as_of),
        "complaints_report": lambda: operations.complaints_report(src, as_of),
        "handler_spells": lambda: operations.handler_spells(src),
        "third_parties": lambda: operations.third_parties(src),
        "recovery_demands": lambda: marts.recovery_demands(src, rules, as_of),
        "reserve_lines": lambda: operations.reserve_lines(src),
        "invoice_summary": lambda: marts.invoice_summary(src),
        "witnesses": lambda: operations.witnesses(src),
        "job_financials": lambda: ledgers.job_financials(src, rules),
        "margins": lambda: margins.margins(src, as_of, rules, previous_margins),
        "open_tasks": lambda: operations.open_tasks(src, as_of, rules),
    }
    return builders[name]()


def refresh_marts(
    src: Tables,
    target_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    names: tuple[str, ...] = MART_ORDER,
    parallel: int = 4,
) -> DataFrame:
    """Write every mart below ``target_root``; one row per mart with the rows written.

    What several marts need (the claim profile, current components, invoice
    lines and parties) is written first and read back by them.
    Independent marts are then written by up to ``parallel`` concurrent Spark
    jobs (so small marts do not leave a large cluster idle); margins follow
    the job financials they are built on.  A mart whose write fails keeps its
    previous version; the run raises after the other marts are written.
    """
    spark = src.spark
    src.forget()
    root = target_root.rstrip("/")
    previous = None
    if storage.exists(spark, f"{root}/margins"):
        previous = spark.read.parquet(f"{root}/margins")
    shared = {
        marts.profile_key(as_of, rules): marts.claim_profile(src, as_of, rules),
        funnels.CURRENT_COMPONENTS: funnels.current_components(src),
        invoices.CURRENT_LINES: invoices.current_lines(src),
        claims.PARTY_BY_ID: claims.party_by_id(src),
    }

    def share(key: tuple) -> DataFrame:
        path = f"{root}/_work/{key[0]}-{storage.run_id()}"
        storage.materialize(shared[key], path, sort_within=["claim_id"])
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for key, df in zip(shared, pool.map(share, shared)):
            src.provide(key, df)

    def write(name: str) -> int:
        df = build_mart(name, src, as_of, rules, previous if name == "margins" else None)
        key = [c for c in ("claim_id",) if c in df.columns]
        return storage.materialize(df, f"{root}/{name}", sort_within=key or None)

    counts: dict[str, int] = {}
    failures: dict[str, BaseException] = {}
    first = [n for n in names if n != "margins"]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {pool.submit(write, n): n for n in first}
        for fut in as_completed(futures):
            name = futures[fut]
            try:
                counts[name] = fut.result()
            except Exception as exc:  # the other marts still complete
                failures[name] = exc
    if "margins" in names:
        if "job_financials" in counts:
            # Margins are built on the job financials just written.
            src.provide(("job_financials", repr(rules)), spark.read.parquet(f"{root}/job_financials"))
        try:
            counts["margins"] = write("margins")
        except Exception as exc:
            failures["margins"] = exc
    if failures:
        raise RuntimeError(f"marts not refreshed (previous versions kept): {sorted(failures)}") from next(
            iter(failures.values())
        )
    return spark.createDataFrame([(n, counts[n]) for n in names], "mart_name string, row_count bigint")
