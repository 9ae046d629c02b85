"""SQL statements (DuckDB dialect) of the jobs in ``jobs.py`` at their default parameters.

Each constant is a complete query over views named after the input tables
(``evm_transfers``, ``solana_transfers``, ``prices``, ``token_specs``,
``pnl_bands``). They restate what each job returns in plain SQL, with exact
percentiles by row number, so a test can compare a job with an independent
formulation. Times are compared as UTC wall-clock timestamps.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-02-25 12:00:00'"
ZERO = "'0x" + "0" * 40 + "'"


def _specs(tokens: tuple[str, ...] | None) -> str:
    chosen = "" if tokens is None else "AND token_symbol IN (" + ", ".join(f"'{t}'" for t in tokens) + ")"
    return f"""
specs AS (
  SELECT token_symbol, chain_name, evm_contract, sol_mint, price_symbol, lookback_days, min_active_days,
         CAST(min_net_flow_usd AS DOUBLE) AS min_net_flow_usd,
         {AS_OF} - to_days(lookback_days) AS cutoff
  FROM token_specs
  WHERE ((chain_name = 'ethereum' AND regexp_full_match(evm_contract, '0x[0-9a-fA-F]{{40}}') AND sol_mint IS NULL)
      OR (chain_name = 'solana' AND length(sol_mint) > 0 AND evm_contract IS NULL))
    AND lookback_days > 0 AND min_active_days > 0 AND min_net_flow_usd >= 0 {chosen}
)"""


def _scans(window: str, deliveries: str) -> str:
    return f"""
evm_scan AS (
  SELECT s.token_symbol, s.chain_name, t.tx_hash, t.evt_index, t.bt AS block_time, CAST(t.bt AS DATE) AS d,
         t."from", t."to", t.amount, coalesce(t.amount_usd, 0.0) AS amount_usd
  FROM (SELECT *, timezone('UTC', block_time) AS bt FROM evm_transfers WHERE {deliveries}) t
  JOIN specs s ON s.chain_name = 'ethereum' AND t.blockchain = 'ethereum'
   AND t.contract_address = unhex(substr(s.evm_contract, 3)) AND {window}
  QUALIFY row_number() OVER (PARTITION BY s.token_symbol, t.tx_hash, t.evt_index ORDER BY t.ingested_at DESC) = 1
),
sol_scan AS (
  SELECT s.token_symbol, s.chain_name, t.tx_id, t.instruction_index, t.bt AS block_time, CAST(t.bt AS DATE) AS d,
         t.from_owner, t.to_owner, t.amount, coalesce(t.amount_usd, 0.0) AS amount_usd
  FROM (SELECT *, timezone('UTC', block_time) AS bt FROM solana_transfers WHERE {deliveries}) t
  JOIN specs s ON s.chain_name = 'solana' AND t.token_mint_address = s.sol_mint
   AND {window}
  QUALIFY row_number() OVER (PARTITION BY s.token_symbol, t.tx_id, t.instruction_index ORDER BY t.ingested_at DESC) = 1
),
evm_legs AS (
  SELECT token_symbol, chain_name, d, '0x' || lower(hex("to")) AS address_key, amount AS flow_token,
         amount_usd AS flow_usd FROM evm_scan WHERE "to" IS NOT NULL
  UNION ALL
  SELECT token_symbol, chain_name, d, '0x' || lower(hex("from")), 0.0 - amount, 0.0 - amount_usd
  FROM evm_scan WHERE "from" IS NOT NULL
),
sol_legs AS (
  SELECT token_symbol, chain_name, d, to_owner AS address_key, amount AS flow_token, amount_usd AS flow_usd
  FROM sol_scan WHERE to_owner IS NOT NULL
  UNION ALL
  SELECT token_symbol, chain_name, d, from_owner, 0.0 - amount, 0.0 - amount_usd FROM sol_scan WHERE from_owner IS NOT NULL
),
legs AS (SELECT * FROM evm_legs UNION ALL SELECT * FROM sol_legs),
ledger_all AS (
  SELECT token_symbol, chain_name, address_key, d,
         sum(CASE WHEN flow_token > 0 THEN flow_token ELSE 0.0 END) AS buy_token_day,
         sum(CASE WHEN flow_usd > 0 THEN flow_usd ELSE 0.0 END) AS buy_usd_day,
         0.0 - sum(CASE WHEN flow_token < 0 THEN flow_token ELSE 0.0 END) AS sell_token_day,
         0.0 - sum(CASE WHEN flow_usd < 0 THEN flow_usd ELSE 0.0 END) AS sell_usd_day,
         sum(flow_token) AS net_token_day, sum(flow_usd) AS net_usd_day
  FROM legs GROUP BY token_symbol, chain_name, address_key, d
),
ledger AS (SELECT * FROM ledger_all WHERE NOT (chain_name = 'ethereum' AND address_key = {ZERO})),
running AS (
  SELECT token_symbol, chain_name, address_key, d,
         net_token_day AS net_flow_token_daily, net_usd_day AS net_flow_usd_daily,
         sum(net_token_day) OVER w AS net_flow_token_to_date, sum(net_usd_day) OVER w AS net_flow_usd_to_date,
         count(*) OVER w AS active_days_to_date
  FROM ledger
  WINDOW w AS (PARTITION BY token_symbol, address_key ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
eligible_daily AS (
  SELECT r.* FROM running r JOIN specs s USING (token_symbol)
  WHERE r.active_days_to_date >= s.min_active_days AND r.net_flow_usd_to_date > 0
),
daily_thresholds AS (
  SELECT token_symbol, chain_name, d,
         max(CASE WHEN rn = ceil(0.8 * n) THEN net_flow_usd_to_date END) AS p80_net_flow_usd_to_date,
         max(n) AS eligible_address_count
  FROM (SELECT *, row_number() OVER (PARTITION BY token_symbol, d ORDER BY net_flow_usd_to_date) AS rn,
               count(*) OVER (PARTITION BY token_symbol, d) AS n FROM eligible_daily)
  GROUP BY token_symbol, chain_name, d
),
daily_candidates AS (
  SELECT e.token_symbol, e.chain_name, e.address_key, e.d, e.net_flow_token_to_date, e.net_flow_usd_to_date,
         e.active_days_to_date, t.p80_net_flow_usd_to_date
  FROM eligible_daily e JOIN daily_thresholds t USING (token_symbol, d) JOIN specs s USING (token_symbol)
  WHERE e.net_flow_usd_to_date >= t.p80_net_flow_usd_to_date AND e.net_flow_usd_to_date >= s.min_net_flow_usd
),
positions AS (
  SELECT token_symbol, chain_name, address_key, max(d) AS as_of_date, count(*) AS active_days,
         min(CASE WHEN buy_token_day > 0 THEN d END) AS first_buy_day,
         sum(net_token_day) AS net_position_token, sum(net_usd_day) AS net_flow_usd,
         sum(buy_token_day) AS buy_token_sum, sum(buy_usd_day) AS buy_usd_sum
  FROM ledger GROUP BY token_symbol, chain_name, address_key
),
snapshot AS (
  SELECT p.token_symbol, p.chain_name, p.address_key, l.last_d AS as_of_date, p.active_days, p.first_buy_day,
         p.net_position_token, p.net_flow_usd, p.buy_token_sum, p.buy_usd_sum
  FROM positions p JOIN (SELECT token_symbol, max(d) AS last_d FROM ledger_all GROUP BY token_symbol) l USING (token_symbol)
),
activity AS (
  SELECT token_symbol, chain_name, address_key, min(d) AS first_active_day, max(d) AS last_active_day,
         count(*) AS active_days, sum(net_token_day) AS net_position_token, sum(net_usd_day) AS net_flow_usd,
         sum(buy_token_day) AS buy_token_sum, sum(buy_usd_day) AS buy_usd_sum
  FROM ledger GROUP BY token_symbol, chain_name, address_key
),
holders AS (
  SELECT p.* FROM positions p JOIN specs s USING (token_symbol)
  WHERE p.active_days >= s.min_active_days AND p.net_flow_usd > 0 AND p.net_position_token > 0 AND p.buy_token_sum > 0
),
snapshot_holders AS (
  SELECT p.* FROM snapshot p JOIN specs s USING (token_symbol)
  WHERE p.active_days >= s.min_active_days AND p.net_flow_usd > 0 AND p.net_position_token > 0 AND p.buy_token_sum > 0
),
cohort_threshold AS (
  SELECT token_symbol, chain_name, max(n) AS eligible_holder_count,
         max(CASE WHEN rn = ceil(0.8 * n) THEN net_flow_usd END) AS p80_net_flow_usd
  FROM (SELECT *, row_number() OVER (PARTITION BY token_symbol ORDER BY net_flow_usd) AS rn,
               count(*) OVER (PARTITION BY token_symbol) AS n FROM holders)
  GROUP BY token_symbol, chain_name
),
cohort_candidates AS (
  SELECT h.*, t.p80_net_flow_usd FROM holders h JOIN cohort_threshold t USING (token_symbol) JOIN specs s USING (token_symbol)
  WHERE h.net_flow_usd >= t.p80_net_flow_usd AND h.net_flow_usd >= s.min_net_flow_usd
),
latest_price AS (
  SELECT s.token_symbol, s.chain_name, q.minute AS price_minute, q.price AS token_price_usd
  FROM specs s LEFT JOIN (
    SELECT s2.token_symbol, timezone('UTC', p.minute) AS minute, p.price
    FROM prices p JOIN specs s2 ON p.symbol = s2.price_symbol
    WHERE p.price IS NOT NULL AND timezone('UTC', p.minute) >= s2.cutoff AND timezone('UTC', p.minute) <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY s2.token_symbol ORDER BY timezone('UTC', p.minute) DESC, p.price DESC) = 1
  ) q USING (token_symbol)
),
valued AS (
  SELECT c.token_symbol, c.chain_name, c.as_of_date, c.address_key, c.active_days, c.first_buy_day,
         CAST(date_diff('day', c.first_buy_day, c.as_of_date) AS BIGINT) AS hold_days_est,
         c.net_position_token, c.net_flow_usd, c.buy_token_sum, c.buy_usd_sum,
         c.buy_usd_sum / nullif(c.buy_token_sum, 0) AS avg_buy_price_usd, lp.token_price_usd,
         c.net_position_token * (c.buy_usd_sum / nullif(c.buy_token_sum, 0)) AS position_cost_usd_est,
         c.net_position_token * lp.token_price_usd AS position_value_usd
  FROM cohort_candidates c LEFT JOIN latest_price lp USING (token_symbol)
),
unrealized_pnl AS (
  SELECT *, position_value_usd - position_cost_usd_est AS unrealized_pnl_usd,
         (position_value_usd - position_cost_usd_est) / nullif(position_cost_usd_est, 0) AS unrealized_pnl_pct,
         (100 * (position_value_usd - position_cost_usd_est)) / nullif(position_cost_usd_est, 0) AS unrealized_pnl_pct_100
  FROM valued
)"""


WINDOW = f"t.bt >= s.cutoff AND t.bt <= {AS_OF}"
SCANS = _scans(WINDOW, "true")


def with_ctes(tokens: tuple[str, ...] | None, body: str, scans: str = SCANS) -> str:
    return f"WITH {_specs(tokens)},{scans}\n{body}"


UNREALIZED_PNL_COLUMNS = (
    "token_symbol, chain_name, as_of_date, address_key, active_days, first_buy_day, hold_days_est, "
    "net_position_token, net_flow_usd, buy_token_sum, buy_usd_sum, avg_buy_price_usd, token_price_usd, "
    "position_cost_usd_est, position_value_usd, unrealized_pnl_usd, unrealized_pnl_pct, unrealized_pnl_pct_100"
)

EVM_TRANSFER_SCAN_SQL = with_ctes(None, "SELECT * FROM evm_scan")
SOLANA_TRANSFER_SCAN_SQL = with_ctes(None, "SELECT * FROM sol_scan")
EVM_SIGNED_FLOWS_SQL = with_ctes(None, "SELECT token_symbol, chain_name, d, address_key, flow_token, flow_usd FROM evm_legs")
SOLANA_SIGNED_FLOWS_SQL = with_ctes(None, "SELECT token_symbol, chain_name, d, address_key, flow_token, flow_usd FROM sol_legs")
DAILY_LEDGER_SQL = with_ctes(None, "SELECT * FROM ledger")
DAILY_NET_FLOW_SQL = with_ctes(
    None,
    "SELECT token_symbol, chain_name, address_key, d, net_token_day AS net_flow_token_daily, "
    "net_usd_day AS net_flow_usd_daily FROM ledger",
)
ADDRESS_POSITIONS_SQL = with_ctes(None, "SELECT * FROM positions")
ADDRESS_ACTIVITY_SQL = with_ctes(None, "SELECT * FROM activity")
SNAPSHOT_POSITIONS_SQL = with_ctes(None, "SELECT * FROM snapshot")
RUNNING_NET_FLOW_SQL = with_ctes(None, "SELECT * FROM running")
ELIGIBLE_DAILY_SQL = with_ctes(None, "SELECT * FROM eligible_daily")
DAILY_THRESHOLDS_SQL = with_ctes(None, "SELECT * FROM daily_thresholds")
DAILY_CANDIDATES_SQL = with_ctes(None, "SELECT * FROM daily_candidates")
ELIGIBLE_HOLDERS_SQL = with_ctes(None, "SELECT * FROM holders")
COHORT_THRESHOLD_SQL = with_ctes(None, "SELECT * FROM cohort_threshold")
COHORT_CANDIDATES_SQL = with_ctes(None, "SELECT * FROM cohort_candidates")
_LEDGER_KEY = "CASE WHEN blockchain = 'ethereum' THEN lower(address_key) ELSE address_key END"
WALLET_ONLY_COHORT_SQL = with_ctes(
    None,
    f"""SELECT token_symbol, chain_name, address_key, excluded_as, net_flow_usd, wallet_p80_net_flow_usd, in_cohort, in_wallet_cohort
FROM (
  SELECT *, net_flow_usd >= min_net_flow_usd AND net_flow_usd >= p80 AS in_cohort,
         coalesce(excluded_as IS NULL AND net_flow_usd >= min_net_flow_usd AND net_flow_usd >= wallet_p80_net_flow_usd, false)
           AS in_wallet_cohort
  FROM (
    SELECT h.*, s.min_net_flow_usd, t.p80_net_flow_usd AS p80,
           max(CASE WHEN h.excluded_as IS NULL AND h.rn = ceil(0.8 * h.n) THEN h.net_flow_usd END)
             OVER (PARTITION BY h.token_symbol) AS wallet_p80_net_flow_usd
    FROM (
      SELECT *, row_number() OVER (PARTITION BY token_symbol, excluded_as IS NULL ORDER BY net_flow_usd) AS rn,
             count(*) OVER (PARTITION BY token_symbol, excluded_as IS NULL) AS n
      FROM holders LEFT JOIN (
        SELECT blockchain AS chain_name, {_LEDGER_KEY} AS address_key, min(category) AS excluded_as FROM address_labels
        WHERE category IN ('exchange', 'contract', 'bridge') GROUP BY ALL
      ) USING (chain_name, address_key)
    ) h JOIN cohort_threshold t USING (token_symbol) JOIN specs s USING (token_symbol)
  )
) WHERE in_cohort OR in_wallet_cohort""",
)
CROSS_CHAIN_COHORT_OVERLAP_SQL = with_ctes(
    None,
    f"""SELECT family, owner_id, token_symbol, chain_name, address_key, net_flow_usd,
       sum(net_flow_usd) OVER (PARTITION BY family, owner_id) AS owner_net_flow_usd
FROM cohort_candidates JOIN token_families USING (token_symbol) JOIN (
  SELECT DISTINCT blockchain AS chain_name, {_LEDGER_KEY} AS address_key, owner_id FROM address_owners
) USING (chain_name, address_key)
QUALIFY count(DISTINCT chain_name) OVER (PARTITION BY family, owner_id) = 2""",
)
LATEST_PRICE_SQL = with_ctes(None, "SELECT * FROM latest_price")
UNREALIZED_PNL_SQL = with_ctes(None, f"SELECT {UNREALIZED_PNL_COLUMNS} FROM unrealized_pnl")

CANDIDATE_TENURE_SQL = with_ctes(
    None,
    """SELECT token_symbol, chain_name, address_key, min(d) AS first_candidate_day, max(d) AS last_candidate_day,
       count(*) AS candidate_days, arg_max(net_flow_usd_to_date, d) AS last_net_flow_usd_to_date
FROM daily_candidates GROUP BY token_symbol, chain_name, address_key""",
)

COHORT_TURNOVER_SQL = with_ctes(
    None,
    """, days AS (
  SELECT token_symbol, chain_name, d, lag(d) OVER (PARTITION BY token_symbol ORDER BY d) AS previous_d
  FROM daily_thresholds
),
flags AS (
  SELECT dy.token_symbol, dy.chain_name, dy.d, dy.previous_d,
         (SELECT count(*) FROM daily_candidates c WHERE c.token_symbol = dy.token_symbol AND c.d = dy.d) AS now_n,
         (SELECT count(*) FROM daily_candidates c WHERE c.token_symbol = dy.token_symbol AND c.d = dy.d
            AND EXISTS (SELECT 1 FROM daily_candidates p WHERE p.token_symbol = c.token_symbol
                        AND p.address_key = c.address_key AND p.d = dy.previous_d)) AS stayed_n,
         (SELECT count(*) FROM daily_candidates p WHERE p.token_symbol = dy.token_symbol AND p.d = dy.previous_d)
           AS before_n
  FROM days dy
)
SELECT token_symbol, chain_name, d, previous_d, now_n AS candidate_count, now_n - stayed_n AS entered_count,
       stayed_n AS stayed_count, before_n - stayed_n AS left_count,
       CASE WHEN previous_d IS NOT NULL THEN CAST(stayed_n AS DOUBLE) / nullif(before_n, 0) END AS retention_rate
FROM flags""",
)

CANDIDATE_COUNTERPARTIES_SQL = with_ctes(
    None,
    """, inflows AS (
  SELECT token_symbol, chain_name, '0x' || lower(hex("to")) AS address_key,
         CASE WHEN "from" IS NOT NULL THEN '0x' || lower(hex("from")) END AS counterparty_key, amount, amount_usd
  FROM evm_scan WHERE "to" IS NOT NULL
  UNION ALL
  SELECT token_symbol, chain_name, to_owner, from_owner, amount, amount_usd FROM sol_scan WHERE to_owner IS NOT NULL
),
pairs AS (
  SELECT i.token_symbol, i.chain_name, i.address_key, i.counterparty_key, sum(i.amount) AS inflow_token,
         sum(i.amount_usd) AS inflow_usd, count(*) AS inflow_transfers, max(c.buy_usd_sum) AS buy_usd
  FROM inflows i JOIN cohort_candidates c USING (token_symbol, address_key)
  GROUP BY i.token_symbol, i.chain_name, i.address_key, i.counterparty_key
)
SELECT token_symbol, chain_name, address_key,
       CAST(row_number() OVER (PARTITION BY token_symbol, address_key
            ORDER BY inflow_usd DESC NULLS LAST, counterparty_key ASC NULLS LAST) AS INTEGER) AS rank_in_address,
       counterparty_key, inflow_token, inflow_usd, inflow_transfers, inflow_usd / nullif(buy_usd, 0) AS share_of_buy_usd
FROM pairs QUALIFY rank_in_address <= 5""",
)

TOKEN_DAILY_FLOW_SUMMARY_SQL = with_ctes(
    None,
    """SELECT token_symbol, chain_name, d, count(*) AS active_addresses,
       count(*) FILTER (WHERE buy_token_day > 0) AS buying_addresses, sum(buy_usd_day) AS buy_usd,
       sum(sell_usd_day) AS sell_usd, sum(net_usd_day) AS net_usd, sum(buy_token_day) AS buy_token,
       sum(sell_token_day) AS sell_token
FROM ledger GROUP BY token_symbol, chain_name, d""",
)

RUNNING_COST_BASIS_SQL = with_ctes(
    None,
    """SELECT *, cumulative_buy_usd / nullif(cumulative_buy_token, 0) AS running_buy_price_usd FROM (
  SELECT token_symbol, chain_name, address_key, d, buy_token_day, buy_usd_day, sell_token_day, sell_usd_day,
         net_token_day, net_usd_day,
         sum(net_token_day) OVER w AS position_token_eod, sum(net_usd_day) OVER w AS cumulative_net_flow_usd_eod,
         sum(buy_token_day) OVER w AS cumulative_buy_token, sum(buy_usd_day) OVER w AS cumulative_buy_usd
  FROM ledger
  WINDOW w AS (PARTITION BY token_symbol, address_key ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
)

_ABOVE_FLOOR = """above_floor AS (
  SELECT a.* FROM activity a JOIN specs s USING (token_symbol)
  WHERE a.active_days >= s.min_active_days AND a.net_flow_usd >= s.min_net_flow_usd
    AND a.net_position_token > 0 AND a.buy_token_sum > 0
),
tiers AS (
  SELECT token_symbol, chain_name, max(n) AS eligible_count,
         max(CASE WHEN rn = ceil(0.5 * n) THEN net_flow_usd END) AS p50_net_flow_usd,
         max(CASE WHEN rn = ceil(0.8 * n) THEN net_flow_usd END) AS p80_net_flow_usd
  FROM (SELECT *, row_number() OVER (PARTITION BY token_symbol ORDER BY net_flow_usd) AS rn,
               count(*) OVER (PARTITION BY token_symbol) AS n FROM above_floor)
  GROUP BY token_symbol, chain_name
),
tiered AS (
  SELECT a.*, t.eligible_count,
         CASE WHEN a.net_flow_usd >= t.p80_net_flow_usd THEN 'p80_plus'
              WHEN a.net_flow_usd >= t.p50_net_flow_usd THEN 'p50_to_p80' ELSE 'below_p50' END AS net_flow_tier
  FROM above_floor a JOIN tiers t USING (token_symbol)
)"""


def _with_floor(tokens, body):
    return with_ctes(tokens, f", {_ABOVE_FLOOR}\n{body}")


ELIGIBLE_ABOVE_FLOOR_SQL = _with_floor(None, "SELECT * FROM above_floor")
TIER_THRESHOLDS_SQL = _with_floor(None, "SELECT * FROM tiers")
NET_FLOW_TIERS_SQL = _with_floor(
    None, "SELECT token_symbol, chain_name, address_key, net_flow_usd, net_flow_tier FROM tiered"
)


def _audit(tokens):
    return _with_floor(
        tokens,
        """SELECT l.token_symbol, l.chain_name, l.d, l.address_key, t.first_active_day, t.last_active_day, t.active_days,
       t.net_flow_tier, l.buy_token_day, l.buy_usd_day, l.sell_token_day, l.sell_usd_day, l.net_token_day,
       l.net_usd_day,
       sum(l.net_token_day) OVER w AS position_token_eod, sum(l.net_usd_day) OVER w AS cumulative_net_flow_usd_eod,
       sum(l.buy_token_day) OVER w AS cumulative_buy_token, sum(l.buy_usd_day) OVER w AS cumulative_buy_usd,
       (sum(l.buy_usd_day) OVER w) / nullif(sum(l.buy_token_day) OVER w, 0) AS running_buy_price_usd,
       t.eligible_count AS fet_candidate_count_kpi, t.net_position_token AS address_net_position_token_lookback,
       t.net_flow_usd AS address_net_flow_usd_lookback,
       t.buy_usd_sum / nullif(t.buy_token_sum, 0) AS address_avg_buy_price_usd_lookback
FROM ledger l JOIN tiered t USING (token_symbol, address_key)
WINDOW w AS (PARTITION BY l.token_symbol, l.address_key ORDER BY l.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY l.token_symbol, address_net_flow_usd_lookback DESC, l.address_key, l.d""",
    )


COST_BASIS_AUDIT_REPORT_SQL = _audit(("FET",))
CROSS_CHAIN_AUDIT_REPORT_SQL = _audit(None)


def _cost_basis(tokens, n):
    return with_ctes(
        tokens,
        f"""SELECT {UNREALIZED_PNL_COLUMNS} FROM unrealized_pnl
QUALIFY row_number() OVER (PARTITION BY token_symbol ORDER BY position_cost_usd_est DESC NULLS LAST, address_key) <= {n}
ORDER BY token_symbol, position_cost_usd_est DESC NULLS LAST, address_key""",
    )


COST_BASIS_REPORT_SQL = _cost_basis(("FET",), 300)
CROSS_CHAIN_COST_BASIS_REPORT_SQL = _cost_basis(None, 300)

TOP_POSITIONS_SQL = with_ctes(
    None,
    """SELECT token_symbol, CAST(row_number() OVER (PARTITION BY token_symbol
         ORDER BY position_cost_usd_est DESC NULLS LAST, address_key) AS INTEGER) AS rank_in_token,
       address_key, position_cost_usd_est, position_value_usd, unrealized_pnl_usd, unrealized_pnl_pct_100
FROM unrealized_pnl QUALIFY rank_in_token <= 5""",
)

_BUCKETED = """snap_candidates AS (
  SELECT h.* FROM snapshot_holders h JOIN cohort_threshold t USING (token_symbol) JOIN specs s USING (token_symbol)
  WHERE h.net_flow_usd >= t.p80_net_flow_usd AND h.net_flow_usd >= s.min_net_flow_usd
),
snap_valued AS (
  SELECT c.token_symbol, c.chain_name, c.address_key, c.as_of_date,
         CAST(date_diff('day', c.first_buy_day, c.as_of_date) AS BIGINT) AS hold_days_est,
         c.net_position_token * (c.buy_usd_sum / nullif(c.buy_token_sum, 0)) AS position_cost_usd_est,
         c.net_position_token * lp.token_price_usd AS position_value_usd
  FROM snap_candidates c LEFT JOIN latest_price lp USING (token_symbol)
),
bucketed AS (
  SELECT v.*, v.position_value_usd - v.position_cost_usd_est AS unrealized_pnl_usd,
         (100 * (v.position_value_usd - v.position_cost_usd_est)) / nullif(v.position_cost_usd_est, 0)
           AS unrealized_pnl_pct_100
  FROM snap_valued v
),
banded AS (
  SELECT b.*, coalesce(
           (SELECT min(bucket_order) FROM pnl_bands p WHERE b.unrealized_pnl_pct_100 IS NOT NULL
              AND (p.lower_pct IS NULL OR b.unrealized_pnl_pct_100 >= p.lower_pct)
              AND (p.upper_pct IS NULL OR b.unrealized_pnl_pct_100 < p.upper_pct)),
           (SELECT max(bucket_order) FROM pnl_bands)) AS bucket_order
  FROM bucketed b
)"""


def _with_bands(tokens, body):
    return with_ctes(tokens, f", {_BUCKETED}\n{body}")


PNL_BUCKETS_SQL = _with_bands(
    None,
    """SELECT b.token_symbol, b.chain_name, b.address_key, b.as_of_date, b.hold_days_est, b.position_cost_usd_est,
       b.position_value_usd, b.unrealized_pnl_usd, b.unrealized_pnl_pct_100, p.pnl_bucket, b.bucket_order
FROM banded b JOIN pnl_bands p USING (bucket_order)""",
)


def _pnl_snapshot(tokens):
    return _with_bands(
        tokens,
        """, stats AS (
  SELECT token_symbol, bucket_order, count(*) AS address_count, avg(unrealized_pnl_pct_100) AS avg_pnl_pct_100,
         sum(coalesce(position_cost_usd_est, 0)) AS total_position_cost_usd,
         sum(coalesce(position_value_usd, 0)) AS total_position_value_usd,
         sum(coalesce(unrealized_pnl_usd, 0)) AS total_unrealized_pnl_usd, avg(hold_days_est) AS avg_hold_days
  FROM banded GROUP BY token_symbol, bucket_order
),
medians AS (
  SELECT token_symbol, bucket_order, max(CASE WHEN rn = ceil(0.5 * n) THEN unrealized_pnl_pct_100 END) AS p50_pnl_pct_100
  FROM (SELECT *, row_number() OVER (PARTITION BY token_symbol, bucket_order ORDER BY unrealized_pnl_pct_100) AS rn,
               count(*) OVER (PARTITION BY token_symbol, bucket_order) AS n
        FROM banded WHERE unrealized_pnl_pct_100 IS NOT NULL)
  GROUP BY token_symbol, bucket_order
),
totals AS (
  SELECT token_symbol, count(*) AS total_count, sum(unrealized_pnl_usd) AS group_total_unrealized_pnl_usd,
         CAST((100 * count(*) FILTER (WHERE unrealized_pnl_pct_100 >= 0)) // count(*) AS BIGINT) AS group_win_rate_pct_100,
         max(as_of_date) AS as_of_date
  FROM banded GROUP BY token_symbol
)
SELECT s.token_symbol, s.chain_name, t.as_of_date, p.pnl_bucket, p.bucket_order, p.bucket_label, p.bucket_color_hex,
       coalesce(st.address_count, 0) AS address_count,
       CAST(coalesce(st.address_count, 0) AS DOUBLE) / t.total_count AS address_share,
       100 * (CAST(coalesce(st.address_count, 0) AS DOUBLE) / t.total_count) AS address_share_pct_100,
       st.avg_pnl_pct_100, m.p50_pnl_pct_100,
       coalesce(st.total_position_cost_usd, 0.0) AS total_position_cost_usd,
       coalesce(st.total_position_value_usd, 0.0) AS total_position_value_usd,
       coalesce(st.total_unrealized_pnl_usd, 0.0) AS total_unrealized_pnl_usd, st.avg_hold_days,
       t.group_total_unrealized_pnl_usd, t.group_win_rate_pct_100
FROM specs s CROSS JOIN pnl_bands p
LEFT JOIN stats st ON st.token_symbol = s.token_symbol AND st.bucket_order = p.bucket_order
LEFT JOIN medians m ON m.token_symbol = s.token_symbol AND m.bucket_order = p.bucket_order
LEFT JOIN totals t ON t.token_symbol = s.token_symbol
ORDER BY s.token_symbol, p.bucket_order""",
    )


PNL_SNAPSHOT_REPORT_SQL = _pnl_snapshot(("FET",))
CROSS_CHAIN_PNL_SNAPSHOT_REPORT_SQL = _pnl_snapshot(None)


COHORT_FLOW_TREND_SQL = with_ctes(
    None,
    """SELECT token_symbol, chain_name, d, active_candidates, buy_token, sell_token, net_token, buy_usd, sell_usd, net_usd,
       sum(net_token) OVER w AS cohort_position_token_eod, sum(net_usd) OVER w AS cohort_net_flow_usd_to_date
FROM (
  SELECT l.token_symbol, l.chain_name, l.d, count(*) AS active_candidates,
         sum(l.buy_token_day) AS buy_token, sum(l.sell_token_day) AS sell_token, sum(l.net_token_day) AS net_token,
         sum(l.buy_usd_day) AS buy_usd, sum(l.sell_usd_day) AS sell_usd, sum(l.net_usd_day) AS net_usd
  FROM ledger l
  WHERE EXISTS (SELECT 1 FROM cohort_candidates c WHERE c.token_symbol = l.token_symbol AND c.address_key = l.address_key)
  GROUP BY l.token_symbol, l.chain_name, l.d
)
WINDOW w AS (PARTITION BY token_symbol ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY token_symbol, d""",
)


TOKEN_KPI_OVERVIEW_SQL = with_ctes(
    None,
    f""", {_ABOVE_FLOOR}, {_BUCKETED},
cohort AS (
  SELECT token_symbol, count(*) AS candidate_count, sum(position_cost_usd_est) AS cost,
         sum(position_value_usd) AS value, sum(unrealized_pnl_usd) AS pnl,
         count(*) FILTER (WHERE unrealized_pnl_pct_100 >= 0) AS wins, avg(hold_days_est) AS avg_hold_days
  FROM bucketed GROUP BY token_symbol
),
floor_counts AS (SELECT token_symbol, count(*) AS n FROM above_floor GROUP BY token_symbol),
last_day AS (SELECT token_symbol, max(d) AS as_of_date FROM ledger_all GROUP BY token_symbol),
pool_last AS (
  SELECT t.token_symbol, t.d, t.eligible_address_count, t.p80_net_flow_usd_to_date,
         (SELECT count(*) FROM daily_candidates c WHERE c.token_symbol = t.token_symbol AND c.d = t.d) AS candidates
  FROM daily_thresholds t
  QUALIFY row_number() OVER (PARTITION BY t.token_symbol ORDER BY t.d DESC) = 1
)
SELECT s.token_symbol, s.chain_name, l.as_of_date, lp.token_price_usd,
       coalesce(ct.eligible_holder_count, 0) AS eligible_holder_count, ct.p80_net_flow_usd,
       coalesce(c.candidate_count, 0) AS candidate_count, coalesce(f.n, 0) AS above_floor_count,
       CASE WHEN c.candidate_count IS NULL THEN 0.0 ELSE c.cost END AS total_position_cost_usd,
       CASE WHEN c.candidate_count IS NULL THEN 0.0 ELSE c.value END AS total_position_value_usd,
       CASE WHEN c.candidate_count IS NULL THEN 0.0 ELSE c.pnl END AS total_unrealized_pnl_usd,
       (100 * c.pnl) / nullif(c.cost, 0) AS unrealized_pnl_pct_100,
       CAST((100 * c.wins) // c.candidate_count AS BIGINT) AS win_rate_pct_100,
       c.avg_hold_days,
       p.d AS pool_last_day, p.eligible_address_count AS pool_eligible_count, p.candidates AS pool_candidate_count,
       p.p80_net_flow_usd_to_date AS pool_p80_net_flow_usd_to_date
FROM specs s
LEFT JOIN last_day l USING (token_symbol)
LEFT JOIN latest_price lp USING (token_symbol)
LEFT JOIN cohort_threshold ct USING (token_symbol)
LEFT JOIN cohort c USING (token_symbol)
LEFT JOIN floor_counts f USING (token_symbol)
LEFT JOIN pool_last p USING (token_symbol)
ORDER BY s.token_symbol""",
)


def _candidate_pool(tokens):
    return with_ctes(
        tokens,
        f""", price_daily AS (
  SELECT CAST(timezone('UTC', minute) AS DATE) AS d, symbol, avg(price) AS avg_price_usd
  FROM prices
  WHERE price IS NOT NULL AND timezone('UTC', minute) >= (SELECT min(cutoff) FROM specs)
    AND timezone('UTC', minute) <= {AS_OF}
  GROUP BY 1, 2
),
per_day AS (
  SELECT token_symbol, d, count(*) AS c, sum(net_flow_token_to_date) AS tok, sum(net_flow_usd_to_date) AS usd
  FROM daily_candidates GROUP BY token_symbol, d
)
SELECT t.token_symbol, t.chain_name, t.d, t.p80_net_flow_usd_to_date, t.eligible_address_count,
       f.avg_price_usd AS fet_price_usd, r.avg_price_usd AS rndr_price_usd, o.avg_price_usd AS token_price_usd,
       coalesce(pd.c, 0) AS candidate_count_daily, coalesce(pd.tok, 0.0) AS candidate_net_flow_token_sum_daily,
       coalesce(pd.usd, 0.0) AS candidate_net_flow_usd_sum_daily, pd.usd / pd.c AS candidate_avg_net_flow_usd_daily,
       avg(t.p80_net_flow_usd_to_date) OVER (PARTITION BY t.token_symbol ORDER BY t.d
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS p80_net_flow_usd_to_date_ma7
FROM daily_thresholds t JOIN specs s USING (token_symbol)
LEFT JOIN per_day pd ON pd.token_symbol = t.token_symbol AND pd.d = t.d
LEFT JOIN price_daily f ON f.d = t.d AND f.symbol = 'FET'
LEFT JOIN price_daily r ON r.d = t.d AND r.symbol = 'RNDR'
LEFT JOIN price_daily o ON o.d = t.d AND o.symbol = s.price_symbol
ORDER BY t.d DESC, t.token_symbol""",
    )


CANDIDATE_POOL_REPORT_SQL = _candidate_pool(("FET", "RNDR_SOL"))
CANDIDATE_POOL_ALL_TOKENS_SQL = _candidate_pool(None)

PRICE_SCAN_SQL = with_ctes(
    None,
    f"""SELECT timezone('UTC', minute) AS minute, blockchain, contract_address, symbol, decimals, price,
       CAST(timezone('UTC', minute) AS DATE) AS d
FROM prices
WHERE symbol IN (SELECT price_symbol FROM specs)
  AND timezone('UTC', minute) >= {AS_OF} - to_days((SELECT max(lookback_days) FROM specs))
  AND timezone('UTC', minute) <= {AS_OF}""",
)

DAILY_PRICES_SQL = f"""SELECT d, symbol, avg(price) AS avg_price_usd, count(*) AS quote_count
FROM ({PRICE_SCAN_SQL}) WHERE price IS NOT NULL GROUP BY d, symbol"""

PRICE_COVERAGE_CHECK_SQL = with_ctes(
    None,
    f""", days AS (
  SELECT token_symbol, price_symbol, CAST(unnest(generate_series(CAST(cutoff AS DATE), CAST({AS_OF} AS DATE),
         INTERVAL 1 DAY)) AS DATE) AS d, cutoff FROM specs
),
quotes AS (
  SELECT s.token_symbol, CAST(timezone('UTC', p.minute) AS DATE) AS d, count(*) AS c
  FROM prices p JOIN specs s ON p.symbol = s.price_symbol
  WHERE p.price IS NOT NULL AND timezone('UTC', p.minute) >= s.cutoff AND timezone('UTC', p.minute) <= {AS_OF}
  GROUP BY 1, 2
)
SELECT d.token_symbol, d.price_symbol, d.d, coalesce(q.c, 0) AS quote_count, coalesce(q.c, 0) > 0 AS has_price
FROM days d LEFT JOIN quotes q USING (token_symbol, d)""",
)

TOKEN_SPEC_VALIDATION_SQL = """SELECT token_symbol, chain_name,
  coalesce(((chain_name = 'ethereum' AND regexp_full_match(evm_contract, '0x[0-9a-fA-F]{40}') AND sol_mint IS NULL)
      OR (chain_name = 'solana' AND length(sol_mint) > 0 AND evm_contract IS NULL))
    AND lookback_days > 0 AND min_active_days > 0 AND min_net_flow_usd >= 0, false) AS is_valid,
  CASE WHEN regexp_full_match(evm_contract, '0x[0-9a-fA-F]{40}') THEN unhex(substr(evm_contract, 3)) END AS contract_bytes
FROM token_specs"""

DAILY_LEDGER_BACKFILL_SQL = with_ctes(
    None, "SELECT * FROM ledger", _scans("t.bt <= TIMESTAMP '2024-03-01 00:00:00'", "true")
)
DAILY_LEDGER_UPSERT_SQL = with_ctes(
    None, "SELECT * FROM ledger", _scans("true", "timezone('UTC', ingested_at) <= TIMESTAMP '2024-03-08 00:00:00'")
)

EVM_TRANSFER_INGEST_SQL = """SELECT * FROM evm_transfers
QUALIFY row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at DESC) = 1"""
SOLANA_TRANSFER_INGEST_SQL = """SELECT * FROM solana_transfers
QUALIFY row_number() OVER (PARTITION BY tx_id, instruction_index ORDER BY ingested_at DESC) = 1"""
PRICE_INGEST_SQL = """SELECT DISTINCT *, CAST(timezone('UTC', minute) AS DATE) AS d FROM prices WHERE price IS NOT NULL"""


def _quality(source: str, table: str, key: str, columns: str) -> str:
    return f"""SELECT '{source}' AS source, block_date, sum(c) AS delivered_rows, count(*) AS distinct_events,
       sum(c) - sum(v) AS repeated_rows, count(*) FILTER (WHERE v > 1) AS corrected_events,
       sum(late) AS late_rows, sum(nu) AS null_usd_rows
FROM (SELECT block_date, {key}, count(*) AS c, count(DISTINCT struct_pack({columns})) AS v,
             count(*) FILTER (WHERE ingested_at > block_time + INTERVAL 1 HOUR) AS late,
             count(*) FILTER (WHERE amount_usd IS NULL) AS nu
      FROM {table} GROUP BY block_date, {key})
GROUP BY block_date"""


INGEST_QUALITY_REPORT_SQL = (
    _quality(
        "evm", "evm_transfers", "blockchain, tx_hash, evt_index",
        "blockchain, block_date, block_time, block_number, tx_hash, evt_index, contract_address, symbol, "
        '"from", "to", amount_raw, amount, amount_usd, ingested_at',
    )
    + "\nUNION ALL\n"
    + _quality(
        "solana", "solana_transfers", "tx_id, instruction_index",
        "block_date, block_time, block_slot, tx_id, instruction_index, token_mint_address, symbol, from_owner, "
        "to_owner, amount, amount_usd, ingested_at",
    )
)

LEDGER_RECONCILIATION_SQL = with_ctes(
    None,
    """, unbalanced AS (
  SELECT token_symbol, count(*) FILTER (WHERE amount + (0.0 - amount) <> 0) AS n FROM evm_scan
  WHERE "from" IS NOT NULL AND "to" IS NOT NULL AND amount IS NOT NULL GROUP BY token_symbol
  UNION ALL
  SELECT token_symbol, count(*) FILTER (WHERE amount + (0.0 - amount) <> 0) FROM sol_scan
  WHERE from_owner IS NOT NULL AND to_owner IS NOT NULL AND amount IS NOT NULL GROUP BY token_symbol
),
laws AS (
  SELECT token_symbol, count(*) AS ledger_rows,
         count(*) FILTER (WHERE net_token_day IS NOT NULL AND abs(buy_token_day - sell_token_day - net_token_day)
           > 1e-9 * greatest(buy_token_day + sell_token_day, abs(net_token_day))) AS mismatches
  FROM ledger GROUP BY token_symbol
),
last_rows AS (
  SELECT token_symbol, address_key, d,
         sum(net_token_day) OVER w AS pos, sum(net_usd_day) OVER w AS usd,
         sum(buy_token_day) OVER w AS bt, sum(buy_usd_day) OVER w AS bu
  FROM ledger
  WINDOW w AS (PARTITION BY token_symbol, address_key ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
running_bad AS (
  SELECT l.token_symbol, count(*) FILTER (WHERE
      (l.pos IS NULL) <> (a.net_position_token IS NULL)
      OR abs(l.pos - a.net_position_token) > 1e-9 * greatest(abs(l.pos), abs(a.net_position_token))
      OR abs(l.usd - a.net_flow_usd) > 1e-9 * greatest(abs(l.usd), abs(a.net_flow_usd))
      OR abs(l.bt - a.buy_token_sum) > 1e-9 * greatest(abs(l.bt), abs(a.buy_token_sum))
      OR abs(l.bu - a.buy_usd_sum) > 1e-9 * greatest(abs(l.bu), abs(a.buy_usd_sum))) AS n
  FROM last_rows l JOIN activity a ON a.token_symbol = l.token_symbol AND a.address_key = l.address_key
   AND l.d = a.last_active_day
  GROUP BY l.token_symbol
)
SELECT s.token_symbol, coalesce(laws.ledger_rows, 0) AS ledger_rows, coalesce(u.n, 0) AS unbalanced_transfers,
       coalesce(laws.mismatches, 0) AS ledger_rows_buy_sell_mismatch, coalesce(r.n, 0) AS running_total_mismatch
FROM specs s LEFT JOIN laws USING (token_symbol) LEFT JOIN unbalanced u USING (token_symbol)
LEFT JOIN running_bad r USING (token_symbol)""",
)

# Queries whose SQL states the job's full result, keyed by job name.
QUERIES = {
    "token_spec_validation": TOKEN_SPEC_VALIDATION_SQL,
    "evm_transfer_scan": EVM_TRANSFER_SCAN_SQL,
    "solana_transfer_scan": SOLANA_TRANSFER_SCAN_SQL,
    "price_scan": PRICE_SCAN_SQL,
    "evm_signed_flows": EVM_SIGNED_FLOWS_SQL,
    "solana_signed_flows": SOLANA_SIGNED_FLOWS_SQL,
    "daily_ledger": DAILY_LEDGER_SQL,
    "daily_net_flow": DAILY_NET_FLOW_SQL,
    "address_positions": ADDRESS_POSITIONS_SQL,
    "address_activity": ADDRESS_ACTIVITY_SQL,
    "snapshot_positions": SNAPSHOT_POSITIONS_SQL,
    "token_daily_flow_summary": TOKEN_DAILY_FLOW_SUMMARY_SQL,
    "running_net_flow": RUNNING_NET_FLOW_SQL,
    "running_cost_basis": RUNNING_COST_BASIS_SQL,
    "eligible_daily": ELIGIBLE_DAILY_SQL,
    "daily_thresholds": DAILY_THRESHOLDS_SQL,
    "daily_candidates": DAILY_CANDIDATES_SQL,
    "candidate_tenure": CANDIDATE_TENURE_SQL,
    "cohort_turnover": COHORT_TURNOVER_SQL,
    "candidate_counterparties": CANDIDATE_COUNTERPARTIES_SQL,
    "daily_prices": DAILY_PRICES_SQL,
    "latest_price": LATEST_PRICE_SQL,
    "price_coverage_check": PRICE_COVERAGE_CHECK_SQL,
    "eligible_holders": ELIGIBLE_HOLDERS_SQL,
    "cohort_threshold": COHORT_THRESHOLD_SQL,
    "cohort_candidates": COHORT_CANDIDATES_SQL,
    "wallet_only_cohort": WALLET_ONLY_COHORT_SQL,
    "cross_chain_cohort_overlap": CROSS_CHAIN_COHORT_OVERLAP_SQL,
    "unrealized_pnl": UNREALIZED_PNL_SQL,
    "top_positions": TOP_POSITIONS_SQL,
    "pnl_buckets": PNL_BUCKETS_SQL,
    "eligible_above_floor": ELIGIBLE_ABOVE_FLOOR_SQL,
    "tier_thresholds": TIER_THRESHOLDS_SQL,
    "net_flow_tiers": NET_FLOW_TIERS_SQL,
    "candidate_pool_report": CANDIDATE_POOL_REPORT_SQL,
    "candidate_pool_all_tokens": CANDIDATE_POOL_ALL_TOKENS_SQL,
    "cost_basis_report": COST_BASIS_REPORT_SQL,
    "cross_chain_cost_basis_report": CROSS_CHAIN_COST_BASIS_REPORT_SQL,
    "cost_basis_audit_report": COST_BASIS_AUDIT_REPORT_SQL,
    "cross_chain_audit_report": CROSS_CHAIN_AUDIT_REPORT_SQL,
    "pnl_snapshot_report": PNL_SNAPSHOT_REPORT_SQL,
    "cross_chain_pnl_snapshot_report": CROSS_CHAIN_PNL_SNAPSHOT_REPORT_SQL,
    "daily_ledger_backfill": DAILY_LEDGER_BACKFILL_SQL,
    "daily_ledger_upsert": DAILY_LEDGER_UPSERT_SQL,
    "evm_transfer_ingest": EVM_TRANSFER_INGEST_SQL,
    "solana_transfer_ingest": SOLANA_TRANSFER_INGEST_SQL,
    "price_ingest": PRICE_INGEST_SQL,
    "ingest_quality_report": INGEST_QUALITY_REPORT_SQL,
    "ledger_reconciliation": LEDGER_RECONCILIATION_SQL,
    "token_kpi_overview": TOKEN_KPI_OVERVIEW_SQL,
    "cohort_flow_trend": COHORT_FLOW_TREND_SQL,
}
