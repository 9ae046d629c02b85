"""SQL (DuckDB) that states what the transfer jobs return at their default parameters, over views named after the tables."""

from __future__ import annotations

from wallet_flows.plans.duckdb_sql import AS_OF, ZERO

_VALUED = f"""
WITH specs AS (SELECT *, {AS_OF} - to_days(lookback_days) AS cutoff FROM token_specs),
deliveries AS (
  SELECT s.token_symbol, s.chain_name, s.price_symbol, '0x' || lower(hex(t.tx_hash)) AS transfer_id, t.evt_index AS event_index,
         timezone('UTC', t.block_time) AS block_time, '0x' || lower(hex(t."from")) AS from_key, '0x' || lower(hex(t."to")) AS to_key,
         t.amount, t.amount_usd, t.ingested_at, s.cutoff
  FROM evm_transfers t JOIN specs s ON s.chain_name = 'ethereum' AND t.blockchain = 'ethereum'
   AND t.contract_address = unhex(substr(s.evm_contract, 3))
  UNION ALL
  SELECT s.token_symbol, s.chain_name, s.price_symbol, t.tx_id, t.instruction_index, timezone('UTC', t.block_time), t.from_owner,
         t.to_owner, t.amount, t.amount_usd, t.ingested_at, s.cutoff
  FROM solana_transfers t JOIN specs s ON s.chain_name = 'solana' AND t.token_mint_address = s.sol_mint
),
tracked AS (
  SELECT * FROM deliveries WHERE block_time BETWEEN cutoff AND {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY token_symbol, transfer_id, event_index ORDER BY ingested_at DESC) = 1
),
quotes AS (
  SELECT symbol, timezone('UTC', minute) AS minute, max(price) AS price FROM prices WHERE price IS NOT NULL GROUP BY ALL
),
quoted AS (
  SELECT t.*, q.minute AS quote_minute, q.price AS quote_price_usd, t.amount * q.price AS worth
  FROM tracked t ASOF LEFT JOIN quotes q ON t.price_symbol = q.symbol AND t.block_time >= q.minute
),
valued AS (
  SELECT *, CASE value_source WHEN 'reported' THEN amount_usd WHEN 'quoted' THEN worth END AS value_usd
  FROM (SELECT *, CASE WHEN worth > 1e12 THEN 'implausible' WHEN amount_usd IS NOT NULL THEN 'reported'
                       WHEN worth IS NOT NULL THEN 'quoted' ELSE 'none' END AS value_source FROM quoted)
)"""

_LEGS = f"""{_VALUED},
legs AS (
  SELECT * FROM (
    SELECT token_symbol, chain_name, to_key AS address_key, block_time, coalesce(amount, 0) AS flow FROM valued WHERE value_source != 'implausible'
    UNION ALL
    SELECT token_symbol, chain_name, from_key, block_time, -coalesce(amount, 0) FROM valued WHERE value_source != 'implausible'
  ) WHERE address_key IS NOT NULL AND NOT (chain_name = 'ethereum' AND address_key = {ZERO})
),
days AS (
  SELECT token_symbol, unnest(generate_series(CAST(cutoff AS DATE), CAST({AS_OF} AS DATE), INTERVAL 1 DAY))::DATE AS d FROM specs
),
positions AS (
  SELECT l.token_symbol, l.chain_name, d.d, l.address_key, sum(l.flow) AS position
  FROM days d JOIN legs l ON l.token_symbol = d.token_symbol AND CAST(l.block_time AS DATE) <= d.d
  GROUP BY ALL HAVING round(sum(l.flow), 6) > 0
)"""

TRANSFER_VALUATION = f"""{_VALUED}
SELECT token_symbol, chain_name, transfer_id, event_index, block_time, amount, amount_usd, quote_minute, quote_price_usd, value_source,
       value_usd FROM valued"""

HOLDER_CONCENTRATION_TREND = f"""{_LEGS}
SELECT token_symbol, chain_name, d, count(*) AS holder_count, sum(position) AS held_token,
       sum(CASE WHEN place <= 10 THEN position END) / sum(position) AS top10_share,
       sum(position * position) / (sum(position) * sum(position)) AS hhi
FROM (SELECT *, row_number() OVER (PARTITION BY token_symbol, d ORDER BY position DESC) AS place FROM positions)
GROUP BY token_symbol, chain_name, d"""

EXCHANGE_FLOW_ALERTS = f"""{_VALUED},
exchanges AS (
  SELECT DISTINCT blockchain AS chain_name, CASE blockchain WHEN 'ethereum' THEN lower(address_key) ELSE address_key END AS address_key
  FROM address_labels WHERE category = 'exchange'
),
moved AS (
  SELECT v.token_symbol, CAST(block_time AS DATE) AS d, coalesce(amount, 0) AS amount,
         (chain_name, from_key) IN (SELECT (chain_name, address_key) FROM exchanges) AS from_exchange,
         (chain_name, to_key) IN (SELECT (chain_name, address_key) FROM exchanges) AS to_exchange
  FROM valued v WHERE value_source != 'implausible' AND from_key IS NOT NULL AND to_key IS NOT NULL
   AND NOT (chain_name = 'ethereum' AND {ZERO} IN (from_key, to_key))
),
daily AS (
  SELECT s.token_symbol, s.chain_name, s.d, coalesce(sum(amount) FILTER (to_exchange AND NOT from_exchange), 0.0) AS to_exchange_token,
         coalesce(sum(amount) FILTER (from_exchange AND NOT to_exchange), 0.0) AS from_exchange_token
  FROM (SELECT token_symbol, chain_name,
               unnest(generate_series(CAST(cutoff AS DATE), CAST({AS_OF} AS DATE), INTERVAL 1 DAY))::DATE AS d FROM specs) s
  LEFT JOIN moved m ON m.token_symbol = s.token_symbol AND m.d = s.d
  GROUP BY ALL
),
usual AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(to_exchange_token) OVER w END AS usual_to_exchange_token FROM daily
  WINDOW w AS (PARTITION BY token_symbol ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, to_exchange_token / nullif(usual_to_exchange_token, 0) AS deposit_ratio,
       coalesce(to_exchange_token / nullif(usual_to_exchange_token, 0) >= 3, false) AS is_alert FROM usual"""

QUERIES = {
    "transfer_valuation": TRANSFER_VALUATION,
    "holder_concentration_trend": HOLDER_CONCENTRATION_TREND,
    "exchange_flow_alerts": EXCHANGE_FLOW_ALERTS,
}
