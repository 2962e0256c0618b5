"""Hand-worked cases of claims that belong together. All values are made up."""

from __future__ import annotations

from claimlens.operators.graph import components
from claimlens.plans import links
from tests.helpers import claim, tables, ts


def groups(spark, *rows):
    src = tables(spark, claim_versions=[claim(i, claim_number=number, external_reference=reference) for i, number, reference in rows])
    return {r.claim_id: (r.group_id, r.group_size) for r in links.linked_claims(src).collect()}


def test_chains_loops_and_shared_numbers(spark):
    got = groups(
        spark,
        (9, "IC9", "ic8 "), (8, "IC8", "IC7"), (7, "IC7", None),  # a chain, cited in another case
        (5, "IC5", "IC6"), (6, "IC6", "IC5"),  # a loop
        (1, "IC1", "IC1"),  # cites itself only
        (2, "IC2", "SAME"), (3, "SAME", None), (4, "SAME", ""),  # two claims carry the cited number
        (10, "BOTH", None), (11, "BOTH", None),  # carry one number that nobody cites
        (12, "IC12", "NOWHERE"), (13, "IC13", "NOWHERE"),  # cite what no claim carries
    )
    assert got == {
        9: (7, 3), 8: (7, 3), 7: (7, 3), 5: (5, 2), 6: (5, 2), 1: (1, 1), 2: (2, 3), 3: (2, 3), 4: (2, 3),
        10: (10, 1), 11: (11, 1), 12: (12, 1), 13: (13, 1),
    }


def test_only_present_versions_link(spark):
    old = claim(1, key=1, seq=1, external_reference="IC000002", current_flag="N")
    src = tables(spark, claim_versions=[old, claim(1, key=2, seq=2), claim(2)])
    assert {r.group_size for r in links.linked_claims(src).collect()} == {1}


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(100, 140)] + [(7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(k, 100) for k in range(100, 141)}


def test_same_accident(spark):
    def link(key, claim_id, registration, **kw):
        return {"link_key": key, "claim_id": claim_id, "party_id": key, "nature": "THIRD_PARTY", "registration": registration, "current_flag": "Y"} | kw

    src = tables(
        spark,
        claim_versions=[
            claim(1, incident_date=ts(2023, 5, 1, 23, 59)), claim(2, incident_date=ts(2023, 5, 2, 0, 1), external_reference="IC000001"),
            claim(3, notification_date=ts(2023, 5, 3)), claim(4, incident_date=ts(2023, 5, 2)), claim(5),
        ],
        claim_parties=[
            link(1, 1, "AB12 CDE"), link(2, 2, "ab12cde"), link(3, 3, "AB12CDE "), link(4, 1, "XY1"), link(5, 2, "x y1", nature="POLICYHOLDER"),
            link(6, 4, " "), link(7, 4, "AB12CDE", current_flag="N"), link(8, 5, "AB12CDE"),
        ],
    )
    assert {tuple(r) for r in links.same_accident_claims(src).collect()} == {(1, 2, 2, 1, True), (2, 3, 1, 1, False)}
