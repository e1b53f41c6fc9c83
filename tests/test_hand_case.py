"""The hand-sized case end to end, with the expected rows of both presets and
the row counts after each stage."""

import pytest

import hand_case as H
from unicontact import COMPAT, CORRECTED
from unicontact.plans.consolidate import Consolidation, staged_feed


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.mark.parametrize(
    "preset,expected,counts",
    [(COMPAT, H.EXPECTED_COMPAT, (4, 7, 9, 8)), (CORRECTED, H.EXPECTED_CORRECTED, (5, 8, 10, 9))],
    ids=["compat", "corrected"],
)
def test_hand_case(spark, preset, expected, counts):
    feeds = {f: staged_feed(H.frame(spark, t, f), f, preset) for f, t in (("rapid", H.RAPID_CSV), ("crm", H.CRM_CSV), ("acme", H.ACME_CSV))}
    run = Consolidation(feeds["rapid"], feeds["crm"], feeds["acme"], preset)
    assert (run.deduped.count(), run.rapid_crm.count(), run.linked.count(), run.merged.count()) == counts
    got = sorted(tuple(_text(v) for v in r) for r in run.numbered.collect())
    want = sorted(tuple(v if v != "" else None for v in r.values()) for r in H.rows(expected))
    want = [tuple("N/A" if v is None else v for v in r) for r in want]
    assert got == want
