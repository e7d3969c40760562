"""Bank node jobs over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

The command log is replayed through the node's chain (rate limit, parser, routing, ledger). Jobs
that write (snapshots, metrics, restores) publish into a fresh folder under the shared checkpoint
directory. The SQL constants state, for DuckDB over the same tables, what the matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ledger as L
from quarry.sources import accounts as A
from quarry.sources import snapshots as S
from quarry.sources.tables import Tables

COVER_TARGET = "5000000.00"
COVER_EXCLUDE = "10.200.0.1"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).command_log


def parse_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_commands(L.distinct_commands(_log(spark, tables_dir)))


_DISTINCT_SQL = "(SELECT DISTINCT ON (seq) * FROM command_log)"
_TOKENS = "list_filter(string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ' '), lambda t: t <> '')"
PARSE_COMMANDS_SQL = f"""
WITH d AS (SELECT seq, line, {_TOKENS} AS t FROM {_DISTINCT_SQL} WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''),
c AS (SELECT seq, line, t, upper(t[1]) AS code, len(t) - 1 AS nargs,
        CASE WHEN upper(t[1]) IN ('AD', 'AW', 'AB', 'AR') THEN t[2] END AS acct,
        CASE WHEN upper(t[1]) IN ('AD', 'AW') THEN t[3] WHEN upper(t[1]) = 'RP' THEN t[2] END AS amt FROM d),
a AS (SELECT *, regexp_matches(coalesce(acct, ''), '^[^/]*/[^/]*$') AS shape,
        regexp_extract(acct, '^([^/]*)/([^/]*)$', 1) AS num, regexp_extract(acct, '^([^/]*)/([^/]*)$', 2) AS addr FROM c),
b AS (SELECT *, contains(addr, ':') AS has_colon,
        CASE WHEN contains(addr, ':') THEN string_split(addr, ':')[1] ELSE addr END AS host,
        CASE WHEN contains(addr, ':') THEN string_split(addr, ':')[2] END AS port_text,
        CASE WHEN regexp_matches(num, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(num) AS BIGINT) END AS num_val FROM a),
e AS (SELECT *, CASE WHEN regexp_matches(coalesce(port_text, ''), '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(port_text) AS INTEGER) END AS port_val FROM b),
f AS (SELECT *, shape AND num_val BETWEEN 10000 AND 99999
               AND (NOT has_colon OR (len(string_split(addr, ':')) = 2 AND port_val IS NOT NULL)) AS acct_ok,
        regexp_matches(coalesce(amt, 'x'), '^-?[0-9]+(\\.[0-9]{{1,2}})?$') AS amt_ok FROM e)
SELECT seq, code,
  CASE WHEN code IN ('AD', 'AW', 'AB', 'AR') AND coalesce(acct_ok, false) THEN num END AS account,
  CASE WHEN code IN ('AD', 'AW', 'AB', 'AR') AND coalesce(acct_ok, false) THEN host END AS host,
  CASE WHEN code IN ('AD', 'AW', 'AB', 'AR') AND coalesce(acct_ok, false) THEN coalesce(port_val, 65525) END::INTEGER AS port,
  CASE WHEN amt_ok THEN amt::DECIMAL(38,2) END AS amount,
  CASE WHEN length(line) > 1024 THEN 'too_long'
       WHEN code NOT IN ('BC','BA','BN','AC','AD','AW','AB','AR','RP','HC','LANG','HELP','BACKUP','RESTORE','EXIT','HISTORY') THEN 'unknown_command'
       WHEN nargs < (CASE code WHEN 'AB' THEN 1 WHEN 'AR' THEN 1 WHEN 'AD' THEN 2 WHEN 'AW' THEN 2 WHEN 'RP' THEN 1 WHEN 'LANG' THEN 1 ELSE 0 END) THEN 'bad_arguments'
       WHEN code IN ('AD', 'AW', 'AB', 'AR') AND NOT coalesce(acct_ok, false) THEN 'bad_account'
       WHEN amt IS NOT NULL AND NOT amt_ok THEN 'bad_amount'
  END AS error_code
FROM f
"""


def route_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = L.distinct_commands(_log(spark, tables_dir))
    return L.route_commands(L.parse_commands(log), log)


ROUTE_COMMANDS_SQL = f"""
WITH p AS ({PARSE_COMMANDS_SQL}),
n AS (SELECT seq, regexp_extract(node, '^(.*):[^:]*$', 1) AS nh, TRY_CAST(regexp_extract(node, ':([^:]*)$', 1) AS INTEGER) AS np
      FROM {_DISTINCT_SQL}),
j AS (SELECT p.seq, p.host, p.port, n.nh, n.np,
        (p.host IN ('127.0.0.1', 'localhost') OR p.host = n.nh) AND p.port = n.np AS local
      FROM p JOIN n USING (seq) WHERE p.error_code IS NULL AND p.code IN ('AD', 'AW', 'AB', 'AR'))
SELECT seq, CASE WHEN local THEN nh ELSE host END AS bank, NOT coalesce(local, false) AS is_remote FROM j
"""


def suggest_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.suggest_commands(parse_commands(spark, tables_dir))


SUGGEST_COMMANDS_SQL = f"""
WITH p AS ({PARSE_COMMANDS_SQL}),
u AS (SELECT seq, code FROM p WHERE error_code = 'unknown_command'),
v AS (SELECT * FROM (VALUES ('BC', 0), ('BA', 1), ('BN', 2), ('AC', 3), ('AD', 4), ('AW', 5), ('AB', 6), ('AR', 7),
        ('RP', 8), ('HC', 9), ('LANG', 10), ('HELP', 11), ('BACKUP', 12), ('RESTORE', 13)) v(c, i)),
d AS (SELECT u.seq, u.code, v.c, v.i, levenshtein(u.code, v.c) AS dist FROM u, v),
b AS (SELECT seq, code, arg_min(c, (dist, i)) AS c, min(dist) AS dist FROM d GROUP BY seq, code)
SELECT seq, code, CASE WHEN dist <= 2 THEN c END AS suggestion, CASE WHEN dist <= 2 THEN dist END::INTEGER AS distance FROM b
"""


def recent_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.recent_commands(L.distinct_commands(_log(spark, tables_dir)))


RECENT_COMMANDS_SQL = f"""
WITH r AS (SELECT session_id, seq, line FROM {_DISTINCT_SQL}
           WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> '' AND length(line) <= 1024
             AND upper(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) NOT IN ('EXIT', 'HISTORY')),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) AS rn FROM r) WHERE rn <= 10)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY seq)::INTEGER AS n, seq, line FROM k
"""


def rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = L.distinct_commands(_log(spark, tables_dir))
    return L.rate_limit(log.where(L.is_request(F.col("line"))))


def _chain(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return L.replay(t.command_log, t.bank_accounts)


def replay_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir)["commands"]


def open_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers given to admitted account-opening requests, in seq order at their bank."""
    cmds = _chain(spark, tables_dir)["commands"]
    return cmds.where(F.col("code") == "AC").select(
        "seq", "bank", "account", F.when(F.col("account").isNotNull(), F.lit(0).cast(L.MONEY)).alias("balance")
    )


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every account received, paid and holds after the whole command log."""
    opening = L.opening_accounts(Tables(spark, tables_dir).bank_accounts)
    return L.account_statements(opening, _chain(spark, tables_dir))


def final_bank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    final = _chain(spark, tables_dir)["final"]
    return final.groupBy("bank").agg(
        F.sum("balance").cast(L.MONEY).alias("total_balance"), F.count(F.lit(1)).alias("account_count")
    )


def bank_node_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole command log; publish the final accounts, metrics and outcome log together."""
    t = Tables(spark, tables_dir)
    chain = L.replay(t.command_log, t.bank_accounts)
    outcomes = L.node_outcomes(t.command_log, chain)
    root = S.new_snapshot(spark, "bank-node")
    S.publish(
        spark,
        root,
        {
            "outcomes": outcomes,
            "accounts": chain["final"].select("account", "balance", "bank"),
            "ledger": chain["commands"],
        },
    )
    stored = spark.read.parquet(f"{root}/outcomes")
    metrics = L.command_metrics(stored)
    metrics.write.mode("errorifexists").parquet(f"{root}/metrics")
    return stored


def command_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.command_metrics(L.node_outcomes(t.command_log, L.replay(t.command_log, t.bank_accounts)))


def bank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bank_totals(Tables(spark, tables_dir).bank_accounts)


BANK_TOTALS_SQL = """
WITH a AS (SELECT bank, account, max(balance) AS balance FROM bank_accounts WHERE bank IS NOT NULL GROUP BY bank, account)
SELECT bank, sum(balance)::DECIMAL(38,2) AS total_balance, count(*)::BIGINT AS account_count FROM a GROUP BY bank
"""


def greedy_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.greedy_cover(bank_totals(spark, tables_dir), COVER_TARGET, COVER_EXCLUDE)


GREEDY_COVER_SQL = f"""
WITH t AS ({BANK_TOTALS_SQL}),
o AS (SELECT bank, total_balance AS total, account_count AS clients,
        row_number() OVER (ORDER BY (account_count = 0) DESC,
          CASE WHEN account_count > 0 THEN total_balance / account_count END DESC,
          TRY_CAST(string_split(bank, '.')[1] AS BIGINT), TRY_CAST(string_split(bank, '.')[2] AS BIGINT),
          TRY_CAST(string_split(bank, '.')[3] AS BIGINT), TRY_CAST(string_split(bank, '.')[4] AS BIGINT), bank) AS pos
      FROM t WHERE bank <> '{COVER_EXCLUDE}'),
c AS (SELECT *, sum(total) OVER (ORDER BY pos) AS cumulative FROM o),
k AS (SELECT * FROM c WHERE cumulative - total < {COVER_TARGET})
SELECT row_number() OVER (ORDER BY pos)::INTEGER AS rank, bank, total::DECIMAL(38,2) AS total, clients,
       cumulative::DECIMAL(38,2) AS cumulative, (SELECT max(cumulative) FROM k) >= {COVER_TARGET} AS reached
FROM k
"""


def backup_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the account table as a JSON snapshot in a new folder and return it read back."""
    root = S.new_snapshot(spark, "accounts-backup")
    A.write_accounts(Tables(spark, tables_dir).bank_accounts, f"{root}/backup")
    return A.read_accounts(spark, f"{root}/backup")


BACKUP_ACCOUNTS_SQL = "SELECT account, balance, bank FROM bank_accounts"


def restore_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the live account table from a JSON backup of bank_accounts, refusing duplicate keys.

    The live table starts as the accounts that have a bank; it is replaced (not merged) only when
    the backup has no duplicate key.
    """
    t = Tables(spark, tables_dir)
    root = S.new_snapshot(spark, "accounts-live")
    live = f"{root}/live-0"
    A.write_accounts(t.bank_accounts.where(F.col("bank").isNotNull()), live)
    backup_dir = f"{root}/backup"
    A.write_accounts(t.bank_accounts, backup_dir)
    report = A.restore(spark, A.read_accounts(spark, backup_dir), root, current=live)
    return report


RESTORE_ACCOUNTS_SQL = """
WITH d AS (SELECT bank, account FROM bank_accounts GROUP BY bank, account HAVING count(*) > 1)
SELECT (SELECT count(*) FROM d) = 0 AS restored, (SELECT count(*) FROM bank_accounts)::BIGINT AS rows,
       (SELECT count(*) FROM d)::BIGINT AS duplicate_keys
"""
