"""Keys that hold a third of all rows: results equal a plain reading of the rules,
and the plans never gather one key's rows into a window or a collected list."""

import datetime as dt
import hashlib
import random

from orderflow.operators import ledger as L
from orderflow.operators import merge as M

ATTEMPTS = "attempt_id bigint, state_hash string, ts timestamp_ntz"
LEDGER = "state_hash string, expires_at timestamp_ntz, requester string, used_at timestamp_ntz"
T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def expected_outcomes(attempts, ledger):
    rows = {h: (exp, used) for h, exp, _req, used in ledger}
    out = {}
    accepted = set()
    for attempt_id, h, ts in sorted(attempts, key=lambda a: (a[1], a[2], a[0])):
        if len(h) != 64 or h not in rows:
            out[attempt_id] = "invalid_state"
            continue
        exp, used = rows[h]
        if used is not None or h in accepted:
            out[attempt_id] = "state_already_used"
        elif exp is None or exp <= ts:
            out[attempt_id] = "state_expired"
        else:
            out[attempt_id] = "accepted"
            accepted.add(h)
    return out


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_redemption_with_a_hot_hash(spark):
    rng = random.Random(7)
    hot = sha("hot")
    cold = [sha(f"key-{i}") for i in range(40)]
    ledger = [(hot, T0 + dt.timedelta(minutes=10), "r", None)]
    ledger += [(h, T0 + dt.timedelta(minutes=rng.choice([-1, 5, 10])), "r", None) for h in cold[:30]]
    ledger.append((cold[30], T0 + dt.timedelta(minutes=10), "r", T0))  # already used when stored
    ledger.append((cold[31], None, "r", None))  # no expiry stored
    attempts = []
    aid = 0
    for _ in range(600):  # a third of all attempts share one hash
        aid += 1
        attempts.append((aid, hot, T0 + dt.timedelta(seconds=rng.randint(-30, 900))))
    for _ in range(1100):
        aid += 1
        attempts.append((aid, rng.choice(cold), T0 + dt.timedelta(seconds=rng.randint(-30, 900))))
    # Odd rows: equal times on one hash (attempt_id decides), an attempt exactly at
    # expiry, an upper-case copy of a known hash and a short hash.
    attempts += [(aid + 1, cold[0], T0 - dt.timedelta(hours=1)), (aid + 2, cold[0], T0 - dt.timedelta(hours=1)),
                 (aid + 3, cold[1], ledger[2][1]), (aid + 4, hot.upper(), T0), (aid + 5, "abc", T0)]

    got = L.redeem(spark.createDataFrame(attempts, ATTEMPTS), spark.createDataFrame(ledger, LEDGER))
    rows = {r["attempt_id"]: r["outcome"] for r in got.collect()}
    assert rows == expected_outcomes(attempts, ledger)
    assert sum(1 for a in attempts if a[1] == hot and rows[a[0]] == "accepted") == 1

    plan = plan_text(got)
    assert "Window" not in plan and "collect_list" not in plan


def test_collapse_with_a_hot_order(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        key = 1 if i % 3 == 0 else rng.randint(2, 200)  # order 1 holds a third of the rows
        value = None if i % 17 == 0 else f"v{i}"
        rows.append((key, rng.randint(1, 50), i, f"id{i}", value))
    df = spark.createDataFrame(rows, "order_id bigint, run_id bigint, pos int, first_v string, last_v string")
    got = M.collapse(df, keys=["order_id"], order=["run_id", "pos"], first_cols=["first_v"], last_cols=["last_v"])

    want = {}
    for key, run, pos, first_v, last_v in sorted(rows, key=lambda r: (r[1], r[2])):
        if key not in want:
            want[key] = [first_v, last_v, 0]
        want[key][1] = last_v
        want[key][2] += 1
    assert {r["order_id"]: [r["first_v"], r["last_v"], r["_rows"]] for r in got.collect()} == want

    plan = plan_text(got)
    assert "Window" not in plan and "collect_list" not in plan
    assert "partial_min_by" in plan or "partial_max_by" in plan
