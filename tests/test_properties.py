"""Property tests: the latest version per line key against a brute-force
implementation of the stated order, on random small raw tables (values are
made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators.dedupe import TIE_BREAK_COLUMNS, latest_per_key
from salesmart.schemas import RAW_COLUMNS, RAW_SCHEMA

TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "B", "b", " a", "10", "9", "é"]))
STAMP = st.one_of(st.none(), st.sampled_from([dt.datetime(2026, 1, d) for d in (1, 2, 3)]))
ROW = st.tuples(
    st.sampled_from(["T1", "T2", None]),
    st.sampled_from(["P1", None]),
    STAMP,
    *[TEXT for _ in TIE_BREAK_COLUMNS],
)


def as_raw(t):
    tid, pid, stamp, *rest = t
    values = dict(zip(TIE_BREAK_COLUMNS, rest))
    values.update({"transaction_id": tid, "product_id": pid, "_extracted_at": stamp})
    return tuple(values[c] for c in RAW_COLUMNS)


def text_key(v):
    # NULL is below any value; strings compare by their UTF-8 bytes
    return (0, b"") if v is None else (1, v.encode("utf-8"))


def brute_force(rows):
    best = {}
    for r in rows:
        rec = dict(zip(RAW_COLUMNS, r))
        key = (rec["transaction_id"], rec["product_id"])
        rank = (
            (1, dt.datetime.max) if rec["_extracted_at"] is None else (0, rec["_extracted_at"]),
            *[text_key(rec[c]) for c in TIE_BREAK_COLUMNS],
        )
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_latest_per_key_matches_brute_force(spark, rows):
    raw = [as_raw(t) for t in rows]
    df = spark.createDataFrame(raw, RAW_SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in latest_per_key(df).collect()), key=repr)
    assert got == brute_force(raw)
