"""Bank node jobs: SQL agreement, brute-force replays of the folds, and hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from quarry.operators import ledger as L
from quarry.plans import ledger_jobs as J

SQL_JOBS = [
    ("parse_commands", J.PARSE_COMMANDS_SQL),
    ("route_commands", J.ROUTE_COMMANDS_SQL),
    ("suggest_commands", J.SUGGEST_COMMANDS_SQL),
    ("recent_commands", J.RECENT_COMMANDS_SQL),
    ("bank_totals", J.BANK_TOTALS_SQL),
    ("greedy_cover", J.GREEDY_COVER_SQL),
    ("backup_accounts", J.BACKUP_ACCOUNTS_SQL),
    ("restore_accounts", J.RESTORE_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[n for n, _ in SQL_JOBS])
def test_job_matches_sql(spark, sf01, duck_tables, name, sql):
    assert_same(getattr(J, name)(spark, sf01), duck_tables(sf01), sql)


def _requests(rows):
    return [r for r in rows if r.line.strip() and len(r.line) <= 1024 and r.line.strip().upper() not in ("EXIT", "HISTORY")]


def _brute_rate_limit(rows, limit=60, window=dt.timedelta(seconds=60)):
    admitted_at: dict[str, list] = {}
    out = {}
    for r in sorted(rows, key=lambda r: r.seq):
        ip = r.client.rsplit(":", 1)[0]
        times = admitted_at.setdefault(ip, [])
        ok = sum(1 for t in times if t >= r.ts - window) < limit
        if ok:
            times.append(r.ts)
        out[r.seq] = ok
    return out


def test_rate_limit_matches_brute_force(spark, sf01):
    log = L.distinct_commands(J._log(spark, sf01))
    rows = _requests(log.collect())
    want = _brute_rate_limit(rows)
    got = {r.seq: r.admitted for r in J.rate_limit(spark, sf01).collect()}
    assert got == want


def test_rate_limit_example(spark):
    base = dt.datetime(2026, 3, 2)
    ts = [0, 1, 30, 60, 61]
    rows = [(i + 1, base + dt.timedelta(seconds=s), "10.0.0.9:1") for i, s in enumerate(ts)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, client string")
    got = [r.admitted for r in L.rate_limit(df, limit=2).orderBy("seq").collect()]
    assert got == [True, True, False, False, True]


def _brute_ledger(cmds, opening):
    """Replay admitted, parsed ledger commands in global seq order, written from the rule."""
    banks: dict[str, dict[str, Decimal]] = {}
    for (bank, acct), bal in opening.items():
        banks.setdefault(bank, {})[acct] = bal
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        if c["unreachable"]:
            out[c["seq"]] = ("unreachable", None, None)
            continue
        accts = banks.setdefault(c["bank"], {})
        code, acct, amt = c["code"], c["account"], c["amount"]
        if code == "AC":
            held = {int(a) for a in accts}
            free = next((n for n in range(10000, 100000) if n not in held), None)
            if free is None:
                out[c["seq"]] = ("refused", "bank_full", None)
            else:
                accts[str(free)] = Decimal("0.00")
                out[c["seq"]] = ("ok", None, Decimal("0.00"))
            continue
        if amt is not None and amt < 0:
            out[c["seq"]] = ("refused", "negative_amount", accts.get(acct))
        elif acct not in accts:
            out[c["seq"]] = ("refused", "no_account", None)
        elif code == "AD":
            accts[acct] += amt
            out[c["seq"]] = ("ok", None, accts[acct])
        elif code == "AW":
            if accts[acct] < amt:
                out[c["seq"]] = ("refused", "insufficient_funds", accts[acct])
            else:
                accts[acct] -= amt
                out[c["seq"]] = ("ok", None, accts[acct])
        elif code == "AB":
            out[c["seq"]] = ("ok", None, accts[acct])
        elif code == "AR":
            if accts[acct] != 0:
                out[c["seq"]] = ("refused", "not_empty", accts[acct])
            else:
                del accts[acct]
                out[c["seq"]] = ("ok", None, None)
    return out, banks


def test_ledger_matches_brute_force(spark, sf01):
    from quarry.sources.tables import Tables

    t = Tables(spark, sf01)
    chain = L.replay(t.command_log, t.bank_accounts)
    log = L.distinct_commands(t.command_log)
    requests = log.where(L.is_request(F.col("line")))
    cmds = [r.asDict() for r in L.ledger_commands(log, L.parse_commands(requests), L.rate_limit(requests)).collect()]
    opening = {}
    for r in t.bank_accounts.where("bank is not null").collect():
        key = (r.bank, r.account)
        opening[key] = max(opening.get(key, r.balance), r.balance)
    want, banks = _brute_ledger(cmds, opening)
    got = {r.seq: (r.outcome, r.reason, r.balance) for r in chain["commands"].collect()}
    assert got == want
    final = {(r.bank, r.account): r.balance for r in chain["final"].collect()}
    assert final == {(b, a): v for b, accts in banks.items() for a, v in accts.items()}
    assert all(v >= 0 for v in final.values())


def test_busy_bank_matches_brute_force(spark):
    """Made-up commands, half of them at one bank with few numbers in use, so that closed numbers are soon given out again."""
    draw = random.Random(4)
    rows = []
    for seq in range(3_000):
        code = draw.choice(["AC", "AD", "AW", "AR", "AR", "AB"])
        account = None if code == "AC" else str(10_000 + int(draw.expovariate(0.05)))
        amount = Decimal(draw.choice(["-1", "0", "2", "2"])) if code in ("AD", "AW") else None
        rows.append((seq, code, account, amount, draw.choice(["b1", "b1", "b2", "b3"])))
    opening = {("b1", str(n)): Decimal(n % 3) for n in range(10_000, 10_040, 2)} | {("b4", "10000"): Decimal(1)}
    names = ["seq", "code", "account", "amount", "bank"]
    want, banks = _brute_ledger([dict(zip(names, r), unreachable=False) for r in rows], opening)
    assert sum(code == "AR" and want[seq][0] == "ok" for seq, code, *_ in rows) > 100
    commands = spark.createDataFrame(rows, "seq long, code string, account string, amount decimal(38,2), bank string")
    start = spark.createDataFrame([(*k, v) for k, v in opening.items()], "bank string, account string, balance decimal(38,2)")
    out = L.run_ledger(commands, start).collect()
    assert {r.seq: (r.outcome, r.reason, r.balance) for r in out if r.kind == "command"} == want
    assert {(r.bank, r.account): r.balance for r in out if r.kind == "final"} == {(b, a): v for b, held in banks.items() for a, v in held.items()}


def test_a_full_bank_refuses(spark):
    start = spark.range(10_000, 100_000).selectExpr("'b' AS bank", "CAST(id AS string) AS account", "CAST(0 AS decimal(38,2)) AS balance")
    rows = [(1, "AC", None), (2, "AR", "77777"), (3, "AC", None), (4, "AC", None)]
    commands = spark.createDataFrame([(*r, None, "b") for r in rows], "seq long, code string, account string, amount decimal(38,2), bank string")
    out = L.run_ledger(commands, start).where("kind = 'command'").orderBy("seq").collect()
    assert [(r.account, r.reason) for r in out] == [(None, "bank_full"), ("77777", None), ("77777", None), (None, "bank_full")]


def test_fifty_deposits(spark):
    cmds = [(1, "AC", None, None, "10.0.0.1")] + [(i + 2, "AD", "10000", Decimal("10"), "10.0.0.1") for i in range(50)]
    df = spark.createDataFrame(cmds, "seq long, code string, account string, amount decimal(38,2), bank string")
    opening = spark.createDataFrame([], "bank string, account string, balance decimal(38,2)")
    out = L.run_ledger(df, opening)
    final = out.where("kind = 'final'").collect()
    assert [(r.account, r.balance) for r in final] == [("10000", Decimal("500.00"))]


def test_parse_examples(spark):
    # made-up command lines covering each parse error
    lines = [
        (1, "ad 10001/10.0.0.1 5"),
        (2, "AD  10001/10.0.0.1:70 5.25"),
        (3, "ADX 1"),
        (4, "AD 10001/10.0.0.1"),
        (5, "AB 9999/10.0.0.1"),
        (6, "AD 10001/10.0.0.1 1,5"),
        (7, "AD 10001/10.0.0.1 1.005"),
        (8, "BC extra args"),
        (9, "   "),
        (10, "A" * 1025),
    ]
    df = spark.createDataFrame(lines, "seq long, line string")
    got = {r.seq: (r.code, r.account, r.host, r.port, r.error_code) for r in L.parse_commands(df).collect()}
    assert got[1] == ("AD", "10001", "10.0.0.1", 65525, None)
    assert got[2] == ("AD", "10001", "10.0.0.1", 70, None)
    assert got[3][4] == "unknown_command"
    assert got[4][4] == "bad_arguments"
    assert got[5][4] == "bad_account"
    assert got[6][4] == "bad_amount" and got[7][4] == "bad_amount"
    assert got[8][4] is None
    assert 9 not in got and got[10][4] == "too_long"


def test_suggestion_example(spark):
    df = spark.createDataFrame([(1, "ACCC", "unknown_command"), (2, "ZZZZZZ", "unknown_command")], "seq long, code string, error_code string")
    got = {r.seq: (r.suggestion, r.distance) for r in L.suggest_commands(df).collect()}
    assert got == {1: ("AC", 2), 2: (None, None)}


def test_metrics_total_row(spark, sf001):
    m = J.command_metrics(spark, sf001)
    rows = {r.code: r for r in m.collect()}
    total = rows[None]
    assert total.requests == sum(r.requests for c, r in rows.items() if c is not None)
    assert total.success_rate == pytest.approx(100 * (1 - total.failures / total.requests))


def test_greedy_cover_order_and_stop(spark):
    # made-up bank totals: per-client ties broken by address as numbers (10.0.0.9 before 10.0.0.10)
    rows = [
        ("10.0.0.10", Decimal("300.00"), 3),
        ("10.0.0.9", Decimal("200.00"), 2),
        ("10.0.0.2", Decimal("500.00"), 1),
        ("10.0.0.5", Decimal("0.00"), 0),
        ("10.0.0.1", Decimal("900.00"), 1),
    ]
    totals = spark.createDataFrame(rows, "bank string, total_balance decimal(38,2), account_count long")
    got = [(r.rank, r.bank, r.cumulative, r.reached) for r in L.greedy_cover(totals, "650.00", exclude="10.0.0.1").collect()]
    got.sort()
    assert got == [
        (1, "10.0.0.5", Decimal("0.00"), True),
        (2, "10.0.0.2", Decimal("500.00"), True),
        (3, "10.0.0.9", Decimal("700.00"), True),
    ]
