"""Bank node command log: parsing, routing, rate limiting, the account ledger and its reports.

Parsing, routing and suggestions are built-in column expressions. Three steps are ordered folds
whose decisions depend on earlier decisions, so no window can express them:

- the rate limit (per client, a refused request uses no quota),
- the balance of an account (a refused command changes nothing), and
- the numbers that a bank gives out (the lowest one free at that moment).

They run as keyed folds: rows are hash-partitioned by the key, sorted by (key, seq) inside each
partition, and streamed through ``mapInPandas`` with the state of the current key carried from
one Arrow batch to the next. A key is never gathered in memory; the state is bounded (admitted
times of one client, one balance, at most 90,000 numbers).
"""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import with_running_totals
from quarry.session import ensure_checkpoint_dir

DEFAULT_PORT = 65525
MAX_LINE = 1024
# Command codes the node understands, in the order the protocol lists them.
KNOWN_CODES = (
    "BC", "BA", "BN", "AC", "AD", "AW", "AB", "AR", "RP", "HC", "LANG", "HELP", "BACKUP", "RESTORE", "EXIT", "HISTORY",
)
# Codes offered as suggestions for a mistyped command, in order (ties go to the earlier one).
SUGGESTION_CODES = ("BC", "BA", "BN", "AC", "AD", "AW", "AB", "AR", "RP", "HC", "LANG", "HELP", "BACKUP", "RESTORE")
# Arguments each code needs; extra arguments are ignored.
NEEDED_ARGS = {"AB": 1, "AR": 1, "AD": 2, "AW": 2, "RP": 1, "LANG": 1}
ACCOUNT_CODES = ("AD", "AW", "AB", "AR")
LEDGER_CODES = ("AC", "AD", "AW", "AB", "AR")
SESSION_CODES = ("EXIT", "HISTORY")
LOCAL_HOSTS = ("127.0.0.1", "localhost")
FIRST_ACCOUNT, LAST_ACCOUNT = 10000, 99999
RATE_LIMIT = 60
RATE_WINDOW_SECONDS = 60
MAX_SUGGESTION_DISTANCE = 2
MONEY = T.DecimalType(38, 2)

# The folds below run in Python workers; ship their code with the job so that executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

_ACCOUNT_RE = r"^([^/]*)/([^/]*)$"
_INT_RE = r"^\s*[+-]?[0-9]+\s*$"
_AMOUNT_RE = r"^-?[0-9]+(\.[0-9]{1,2})?$"


# ---------------------------------------------------------------- lines


def distinct_commands(log: DataFrame) -> DataFrame:
    """One row per seq (a re-shipped row occurs twice with the same content)."""
    return log.dropDuplicates(["seq"])


def stripped(line: Column) -> Column:
    """The line without surrounding white space."""
    return F.regexp_replace(line, r"(?U)^\s+|\s+\z", "")


def tokens(line: Column) -> Column:
    """The stripped line split on single spaces, empty tokens dropped (a tab is not a separator)."""
    return F.filter(F.split(stripped(line), " "), lambda t: t != "")


def first_code(line: Column) -> Column:
    return F.upper(F.get(tokens(line), 0))


def is_blank(line: Column) -> Column:
    return stripped(line) == ""


def is_request(line: Column) -> Column:
    """Lines that reach the command chain: not blank, not over-long, not EXIT or HISTORY."""
    return ~is_blank(line) & (F.length(line) <= MAX_LINE) & ~F.upper(stripped(line)).isin(*SESSION_CODES)


def host_port(address: Column) -> tuple[Column, Column]:
    """Host and port of an 'ip:port' address (split at the last ':')."""
    host = F.regexp_extract(address, r"^(.*):[^:]*$", 1)
    port = F.regexp_extract(address, r":([^:]*)$", 1)
    return F.when(F.instr(address, ":") > 0, host).otherwise(address), port.try_cast("int")


# ---------------------------------------------------------------- parsing


def parse_commands(log: DataFrame, default_port: int = DEFAULT_PORT, keep: Sequence[str] = ()) -> DataFrame:
    """Typed commands with the first parse error, or a null ``error_code``.

    Checks in order: 'too_long', 'unknown_command', 'bad_arguments', 'bad_account' (not
    number/host[:port] with number 10000–99999), 'bad_amount' (not a plain decimal with at most two
    fraction digits). Blank lines give no row. The columns ``keep`` of the log stay.
    """
    toks = tokens(F.col("line"))
    df = log.where(~is_blank(F.col("line"))).withColumn("__t", toks).withColumn("code", F.upper(F.get("__t", 0)))
    n_args = F.size("__t") - 1
    needed = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in NEEDED_ARGS.items() for x in (F.lit(k), F.lit(v))]), F.col("code")),
        F.lit(0),
    )
    has_account = F.col("code").isin(*ACCOUNT_CODES)
    acct_arg = F.when(has_account, F.get("__t", 1))
    number = F.regexp_extract(acct_arg, _ACCOUNT_RE, 1)
    address = F.regexp_extract(acct_arg, _ACCOUNT_RE, 2)
    colon_parts = F.split(address, ":")
    has_colon = F.instr(address, ":") > 0
    port_text = F.when(has_colon, F.get(colon_parts, 1))
    host = F.when(has_colon, F.get(colon_parts, 0)).otherwise(address)
    number_val = F.when(number.rlike(_INT_RE), F.trim(number).try_cast("long"))
    port_val = F.when(port_text.rlike(_INT_RE), F.trim(port_text).try_cast("int"))
    account_ok = (
        acct_arg.rlike(_ACCOUNT_RE)
        & number_val.between(FIRST_ACCOUNT, LAST_ACCOUNT)
        & (~has_colon | ((F.size(colon_parts) == 2) & port_val.isNotNull()))
    )
    amount_arg = F.when(F.col("code").isin("AD", "AW"), F.get("__t", 2)).when(F.col("code") == "RP", F.get("__t", 1))
    # An amount with more digits than money has room for is as bad as one that is no number.
    amount_ok = amount_arg.rlike(_AMOUNT_RE) & amount_arg.try_cast(MONEY).isNotNull()
    error = (
        F.when(F.length("line") > MAX_LINE, F.lit("too_long"))
        .when(~F.col("code").isin(*KNOWN_CODES), F.lit("unknown_command"))
        .when(n_args < needed, F.lit("bad_arguments"))
        .when(has_account & ~F.coalesce(account_ok, F.lit(False)), F.lit("bad_account"))
        .when(amount_arg.isNotNull() & ~F.coalesce(amount_ok, F.lit(False)), F.lit("bad_amount"))
    )
    ok_account = has_account & F.coalesce(account_ok, F.lit(False))
    return df.select(
        "seq",
        "code",
        F.when(ok_account, number).alias("account"),
        F.when(ok_account, host).alias("host"),
        F.when(ok_account, F.coalesce(port_val, F.lit(default_port))).cast("int").alias("port"),
        F.when(amount_ok, amount_arg.try_cast(MONEY)).alias("amount"),
        error.alias("error_code"),
        *keep,
    )


def route_commands(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """For error-free account commands: whether the account lives on another node, and its bank.

    Local only when the account's host is 127.0.0.1, localhost or the node's own host (exact
    text) and its port is the node's port.
    """
    node = log.select("seq", "node")
    node_host, node_port = host_port(F.col("node"))
    cmds = parsed.where(F.col("error_code").isNull() & F.col("code").isin(*ACCOUNT_CODES)).join(node, "seq")
    local = (F.col("host").isin(*LOCAL_HOSTS) | (F.col("host") == node_host)) & (F.col("port") == node_port)
    return cmds.select(
        "seq",
        F.when(local, node_host).otherwise(F.col("host")).alias("bank"),
        (~F.coalesce(local, F.lit(False))).alias("is_remote"),
    )


def suggest_commands(parsed: DataFrame, max_distance: int = MAX_SUGGESTION_DISTANCE) -> DataFrame:
    """The nearest suggestion code by Levenshtein distance (at most ``max_distance``) for unknown codes.

    The vocabulary is a fixed list of 14 codes, so each row is compared with every code inside one
    expression; ties go to the earlier code.
    """
    unknown = parsed.where(F.col("error_code") == "unknown_command")
    cand = F.array(
        *[
            F.struct(F.levenshtein(F.col("code"), F.lit(c)).alias("d"), F.lit(i).alias("i"), F.lit(c).alias("c"))
            for i, c in enumerate(SUGGESTION_CODES)
        ]
    )
    best = F.array_min(cand)
    return unknown.select(
        "seq",
        "code",
        F.when(best["d"] <= max_distance, best["c"]).alias("suggestion"),
        F.when(best["d"] <= max_distance, best["d"]).cast("int").alias("distance"),
    )


def recent_commands(log: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` requests of each session, numbered 1 (oldest kept) to n (newest).

    ``row_number() <= n`` plans as a per-group limit applied before the shuffle, so a busy session
    sends at most n rows per input partition.
    """
    req = log.where(is_request(F.col("line")))
    newest = Window.partitionBy("session_id").orderBy(F.desc("seq"))
    last = req.withColumn("__r", F.row_number().over(newest)).where(F.col("__r") <= n)
    oldest = Window.partitionBy("session_id").orderBy("seq")
    return last.select("session_id", F.row_number().over(oldest).cast("int").alias("n"), "seq", "line")


# ---------------------------------------------------------------- rate limit


RATE_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("admitted", T.BooleanType()),
])


def admit(admitted: list[int], time: int, limit: int = RATE_LIMIT, window_us: int = RATE_WINDOW_SECONDS * 1_000_000) -> bool:
    """Whether a client's request at ``time`` is admitted; ``admitted`` holds its latest admitted times in order, and is kept so."""
    if len(admitted) - bisect.bisect_left(admitted, time - window_us) >= limit:
        return False
    # A request is refused exactly if the limit-th latest admission is in its window.
    bisect.insort(admitted, time)
    del admitted[:-limit]
    return True


def _rate_fold(limit: int, window_us: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, admitted = None, []
        for b in batches:
            out = []
            clients = b["client_ip"].tolist()
            seqs = b["seq"].tolist()
            times = b["__us"].tolist()
            for c, s, t in zip(clients, seqs, times):
                if c != client:
                    client, admitted = c, []
                out.append((s, c, admit(admitted, t, limit, window_us)))
            yield pd.DataFrame(out, columns=["seq", "client_ip", "admitted"])

    return fold


def clock_micros(ts: Column) -> Column:
    """Microseconds of a time without a zone, the same in every session time zone."""
    seconds = F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return (seconds * 1_000_000 + F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def rate_limit(
    requests: DataFrame,
    limit: int = RATE_LIMIT,
    window_seconds: int = RATE_WINDOW_SECONDS,
    partitions: int | None = None,
) -> DataFrame:
    """Admit each request if its client has fewer than ``limit`` earlier admitted requests with a
    time at or after its own time minus the window; refused requests use no quota.

    ``requests`` has seq, ts and client ('ip:port'; the client is the part before the last ':').
    """
    ip, _ = host_port(F.col("client"))
    rows = requests.select("seq", ip.alias("client_ip"), clock_micros(F.col("ts")).alias("__us"))
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(n, "client_ip").sortWithinPartitions("client_ip", "seq")
    return ordered.mapInPandas(_rate_fold(limit, window_seconds * 1_000_000), RATE_OUT)


# ---------------------------------------------------------------- ledger


LEDGER_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("bank", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("balance", MONEY),
])
NUMBERS_OUT = "seq long, bank string, account string"


class Numbers:
    """The account numbers of one bank that are taken, and the lowest free one."""

    def __init__(self):
        self.held: set[int] = set()
        self.freed: list[int] = []
        self.next_fresh = FIRST_ACCOUNT

    def take(self, account: str) -> None:
        if account.isdecimal():
            self.held.add(int(account))

    def release(self, account: str) -> None:
        if account.isdecimal() and int(account) in self.held:
            self.held.discard(int(account))
            heapq.heappush(self.freed, int(account))

    def give(self) -> str | None:
        """Take the lowest free number; none if all are taken."""
        while self.freed and self.freed[0] in self.held:
            heapq.heappop(self.freed)
        while self.next_fresh <= LAST_ACCOUNT and self.next_fresh in self.held:
            self.next_fresh += 1
        lowest = min([*self.freed[:1], self.next_fresh])
        if lowest > LAST_ACCOUNT:
            return None
        self.held.add(lowest)
        return str(lowest)


def apply_command(balance: Decimal | None, code: str, amount: Decimal | None) -> tuple[str, str | None, Decimal | None]:
    """(outcome, reason, balance after) of a command on an account with ``balance``, null where it isn't open."""
    if amount is not None and amount < 0:
        return "refused", "negative_amount", balance
    if balance is None:
        return "refused", "no_account", None
    if code == "AD":
        return "ok", None, balance + amount
    if code == "AW":
        return ("refused", "insufficient_funds", balance) if balance < amount else ("ok", None, balance - amount)
    if code == "AR":
        return ("refused", "not_empty", balance) if balance else ("ok", None, None)
    return "ok", None, balance


def _fold_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give a number to each opening; rows without a code are accounts open from the start."""
    bank, numbers = None, Numbers()
    for rows in batches:
        given = []
        for name, seq, code, account in zip(*(rows[c].tolist() for c in ("bank", "seq", "code", "account"))):
            if name != bank:
                bank, numbers = name, Numbers()
            if code == "AC":
                given.append((seq, name, numbers.give()))
            elif code == "AR":
                numbers.release(account)
            else:
                numbers.take(account)
        yield pd.DataFrame(given, columns=["seq", "bank", "account"])


def _fold_accounts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the commands of each account; rows without a code hold its balance at the start."""
    key, balance = None, None
    final = lambda: [] if balance is None else [("final", None, *key, None, None, None, balance)]
    for rows in batches:
        out = []
        for bank, account, seq, code, amount, start in zip(*(rows[c].tolist() for c in ("bank", "account", "seq", "code", "amount", "balance"))):
            if (bank, account) != key:
                out += final()
                key, balance = (bank, account), None
            if code is None:
                balance = start
                continue
            if code == "AC":
                outcome, reason, balance = "ok", None, Decimal("0.00")
            else:
                outcome, reason, balance = apply_command(balance, code, amount)
            out.append(("command", seq, bank, account, code, outcome, reason, balance))
        yield pd.DataFrame(out, columns=LEDGER_OUT.fieldNames())
    yield pd.DataFrame(final(), columns=LEDGER_OUT.fieldNames())


def opening_accounts(snapshot: DataFrame) -> DataFrame:
    """Accounts with a bank, one row per (bank, account) holding its largest balance."""
    return snapshot.where(F.col("bank").isNotNull()).groupBy("bank", "account").agg(F.max("balance").alias("balance"))


def run_ledger(commands: DataFrame, opening: DataFrame, partitions: int | None = None) -> DataFrame:
    """Apply ledger commands (seq, bank, code, account, amount) in seq order, each account on its own.

    ``opening`` (bank, account, balance) is the state before the first command. Returns one 'command' row per
    command (outcome, reason, balance after) and one 'final' row per account open at the end.

    Opening an account takes the lowest free number of its bank, so it depends on which closings succeeded there
    before, and these depend on balances. The two are worked out in turns: numbers are given out as if the closings
    of the last turn were right, then the accounts that someone asks to close are followed alone. A turn
    settles every closing up to the first that was wrong before, so the turns end; closings rarely hang on one another,
    and few are needed. Only openings and successful closings of a bank ever meet in one task.
    """
    ensure_checkpoint_dir(commands.sparkSession)
    n = partitions or int(commands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["bank", "account"]
    commands = commands.select("seq", *key, "code", F.col("amount").cast(MONEY).alias("amount")).checkpoint()
    start = opening.where("balance IS NOT NULL").select(F.lit(-1).cast("long").alias("seq"), *key, F.lit(None).cast("string").alias("code"), "balance")
    openings, others = commands.where("code = 'AC'").drop("account"), commands.where("code <> 'AC'")

    def numbered(closed: DataFrame) -> DataFrame:
        events = openings.withColumn("account", F.lit(None).cast("string")).unionByName(closed, True).unionByName(start, True)
        events = events.select("bank", "seq", "code", "account").repartition(n, "bank").sortWithinPartitions("bank", "seq")
        return events.mapInPandas(_fold_numbers, NUMBERS_OUT).withColumn("code", F.lit("AC"))

    def followed(given: DataFrame, rows: DataFrame, balances: DataFrame) -> DataFrame:
        events = given.where("account IS NOT NULL").unionByName(rows, True).unionByName(balances, True)
        return events.repartition(n, *key).sortWithinPartitions(*key, "seq").mapInPandas(_fold_accounts, LEDGER_OUT)

    asked = others.where("code = 'AR'").select(key).distinct()
    only = lambda rows: rows.join(asked, key, "left_semi")
    closable, closable_start = only(others).checkpoint(), only(start)
    closed = others.where("false").select("seq", *key, "code")
    while True:
        found = followed(only(numbered(closed)), closable, closable_start).where("code = 'AR' AND outcome = 'ok'")
        found = found.select("seq", *key, "code").checkpoint()
        changed = found.select("seq").exceptAll(closed.select("seq")).union(closed.select("seq").exceptAll(found.select("seq")))
        if changed.isEmpty():
            break
        closed = found
    given = numbered(closed).checkpoint()
    full = given.where("account IS NULL").select(
        F.lit("command").alias("kind"), "seq", "bank", "account", "code", F.lit("refused").alias("outcome"), F.lit("bank_full").alias("reason"),
        F.lit(None).cast(MONEY).alias("balance"),
    )
    return followed(given, others, start).unionByName(full)


def ledger_commands(log: DataFrame, parsed: DataFrame, admitted: DataFrame) -> DataFrame:
    """Admitted, error-free ledger commands with the bank that applies them.

    AC opens at the receiving node's bank. Account commands go to the bank that routing picks;
    an account port other than the default marks the command unreachable.
    """
    ok = parsed.where(F.col("error_code").isNull() & F.col("code").isin(*LEDGER_CODES))
    ok = ok.join(admitted.where("admitted").select("seq"), "seq", "left_semi")
    return ok.join(log.select("seq", "node"), "seq").select("seq", "code", "account", "amount", *ledger_bank(F.col("node")))


def ledger_bank(node: Column) -> tuple[Column, Column]:
    """The bank that applies a parsed ledger command received by ``node``, and whether the command can't reach it."""
    node_host, node_port = host_port(node)
    local = (F.col("host").isin(*LOCAL_HOSTS) | (F.col("host") == node_host)) & (F.col("port") == node_port)
    opening = F.col("code") == "AC"
    return F.when(opening | local, node_host).otherwise(F.col("host")).alias("bank"), (~opening & (F.col("port") != DEFAULT_PORT)).alias("unreachable")


def replay(log: DataFrame, snapshot: DataFrame) -> dict[str, DataFrame]:
    """The whole chain: distinct seqs, rate limit, parse, route, ledger fold.

    Returns ``requests`` (distinct log rows that reach the chain), ``admitted``, ``parsed``,
    ``commands`` (ledger outcomes incl. unreachable) and ``final`` (open accounts at the end).
    """
    distinct = distinct_commands(log)
    requests = distinct.where(is_request(F.col("line")))
    # Both folds feed several branches (ledger, outcomes, final state), so their outputs are
    # checkpointed rather than folded again per branch.
    ensure_checkpoint_dir(log.sparkSession)
    admitted = rate_limit(requests).checkpoint()
    parsed = parse_commands(requests)
    cmds = ledger_commands(distinct, parsed, admitted)
    folded = run_ledger(cmds.where(~F.col("unreachable")), opening_accounts(snapshot)).checkpoint()
    unreachable = cmds.where("unreachable").select(
        "seq", "bank", "account", "code", F.lit("unreachable").alias("outcome"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast(MONEY).alias("balance"),
    )
    outcomes = folded.where(F.col("kind") == "command").select(*unreachable.columns).unionByName(unreachable)
    final = folded.where(F.col("kind") == "final").select("bank", "account", "balance")
    return {"requests": requests, "admitted": admitted, "parsed": parsed, "commands": outcomes, "final": final}


def account_statements(opening: DataFrame, chain: dict[str, DataFrame]) -> DataFrame:
    """Opening balance, deposits, withdrawals, refused commands and closing balance of every account that was ever open.

    ``chain`` is the result of ``replay`` from the accounts ``opening``. The closing balance is null for an
    account that is closed at the end; a number given out again is still the same account.
    """
    keys = ["bank", "account"]
    done = chain["commands"].where("account IS NOT NULL").join(chain["parsed"].select("seq", "amount"), "seq")
    ok = F.col("outcome") == "ok"
    total = lambda code: F.sum(F.when(ok & (F.col("code") == code), F.col("amount"))).cast(MONEY)
    moved = done.groupBy(keys).agg(
        total("AD").alias("deposits"), total("AW").alias("withdrawals"), F.count_if(F.col("outcome") == "refused").alias("refused"),
        F.bool_or(ok & (F.col("code") == "AC")).alias("opened"),
    )
    rows = opening.select(*keys, F.col("balance").alias("opening")).join(moved, keys, "full").where("opening IS NOT NULL OR opened")
    rows = rows.join(chain["final"].select(*keys, F.col("balance").alias("closing")), keys, "left")
    zero = lambda c: F.coalesce(c, F.lit(0).cast(MONEY)).alias(c)
    return rows.select(*keys, *map(zero, ["opening", "deposits", "withdrawals"]), F.coalesce("refused", F.lit(0)).alias("refused"), "closing")


def node_outcomes(log: DataFrame, chain: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct seq: status, reason and success of the bank node's handling."""
    distinct = distinct_commands(log)
    base = distinct.select(
        "seq", "line", F.when(~is_blank(F.col("line")), first_code(F.col("line"))).alias("code")
    )
    adm = chain["admitted"].select("seq", "admitted")
    err = chain["parsed"].select("seq", "error_code")
    led = chain["commands"].select("seq", F.col("outcome").alias("__outcome"), F.col("reason").alias("__reason"))
    j = base.join(adm, "seq", "left").join(err, "seq", "left").join(led, "seq", "left")
    skipped = ~is_request(F.col("line"))
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(~F.col("admitted"), F.lit("rate_limited"))
        .when(F.col("error_code").isNotNull(), F.lit("error"))
        .when(F.col("__outcome").isNotNull(), F.col("__outcome"))
        .otherwise(F.lit("ok"))
    )
    reason = F.when(F.col("error_code").isNotNull() & ~skipped & F.col("admitted"), F.col("error_code")).otherwise(
        F.col("__reason")
    )
    out = j.select("seq", "code", status.alias("status"), reason.alias("reason"))
    success = (
        F.when(F.col("status") == "skipped", F.lit(None))
        .when(F.col("status").isin("rate_limited", "error", "refused", "unreachable"), F.lit(False))
        .otherwise(F.lit(True))
    )
    return out.withColumn("reason", F.when(F.col("status") == "rate_limited", F.lit(None)).otherwise(F.col("reason"))).withColumn(
        "success", success.cast("boolean")
    )


def command_metrics(outcomes: DataFrame) -> DataFrame:
    """Requests, failures and success rate per code plus a total row (code null)."""
    counted = outcomes.where(F.col("status") != "skipped")
    aggs = [F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("success")).alias("failures")]
    per_code = counted.groupBy("code").agg(*aggs)
    total = counted.agg(*aggs).select(F.lit(None).cast("string").alias("code"), "requests", "failures")
    return with_success_rate(per_code.unionByName(total))


def with_success_rate(counts: DataFrame) -> DataFrame:
    rate = F.when(F.col("requests") == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.col("failures") / F.col("requests"))
    )
    return counts.select(
        "code", F.col("requests").cast("bigint"), F.col("failures").cast("bigint"), rate.cast("double").alias("success_rate")
    )


# ---------------------------------------------------------------- account reports


def bank_totals(accounts: DataFrame) -> DataFrame:
    """Total balance and account count per bank (one row per distinct (bank, account))."""
    return opening_accounts(accounts).groupBy("bank").agg(
        F.sum("balance").cast(MONEY).alias("total_balance"), F.count(F.lit(1)).alias("account_count")
    )


def ip_sort_key(address: Column) -> Column:
    """Sort key of a dotted address compared as four numbers (non-numeric parts sort first)."""
    parts = F.split(address, r"\.")
    return F.struct(*[F.get(parts, i).try_cast("long").alias(f"o{i}") for i in range(4)], address.alias("text"))


def greedy_cover(totals: DataFrame, target, exclude: str | None = None) -> DataFrame:
    """Take whole banks, richest per client first (zero-client banks first, ties by address), while
    the sum already taken is below ``target``; the caller's own bank is left out.
    """
    banks = totals.select(
        "bank", F.col("total_balance").cast(MONEY).alias("total"), F.col("account_count").cast("long").alias("clients")
    )
    if exclude is not None:
        banks = banks.where(F.col("bank") != exclude)
    ratio = F.when(F.col("clients") > 0, F.col("total") / F.col("clients"))
    keyed = banks.withColumn("__zero", (F.col("clients") == 0).cast("int")).withColumn("__ratio", ratio).withColumn(
        "__ip", ip_sort_key(F.col("bank"))
    )
    order = [F.desc("__zero"), F.desc("__ratio"), F.asc("__ip")]
    running = with_running_totals(keyed.withColumn("__one", F.lit(1).cast("long")), order, ["total", "__one"], suffix="_cum")
    target_col = F.lit(target).cast(MONEY)
    taken = running.where((F.col("total_cum") - F.col("total")) < target_col)
    final = taken.agg(F.coalesce(F.max("total_cum"), F.lit(0).cast(MONEY)).alias("__sum"))
    return taken.crossJoin(F.broadcast(final)).select(
        F.col("__one_cum").cast("int").alias("rank"),
        "bank",
        "total",
        "clients",
        F.col("total_cum").cast(MONEY).alias("cumulative"),
        (F.col("__sum") >= target_col).alias("reached"),
    )


def duplicate_keys(backup: DataFrame) -> DataFrame:
    """Keys present in more than one row: (bank, account), rows without a bank by account alone."""
    return backup.groupBy(F.col("bank"), F.col("account")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
