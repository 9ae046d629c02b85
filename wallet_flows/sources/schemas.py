"""Declared schemas of the input tables."""

from pyspark.sql import types as T

EVM_TRANSFERS = T.StructType(
    [
        T.StructField("blockchain", T.StringType()),
        T.StructField("block_date", T.DateType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("tx_hash", T.BinaryType()),
        T.StructField("evt_index", T.IntegerType()),
        T.StructField("contract_address", T.BinaryType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("from", T.BinaryType()),
        T.StructField("to", T.BinaryType()),
        T.StructField("amount_raw", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
EVM_EVENT_KEY = ["blockchain", "tx_hash", "evt_index"]

SOLANA_TRANSFERS = T.StructType(
    [
        T.StructField("block_date", T.DateType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("block_slot", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("instruction_index", T.IntegerType()),
        T.StructField("token_mint_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("from_owner", T.StringType()),
        T.StructField("to_owner", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SOLANA_EVENT_KEY = ["tx_id", "instruction_index"]

PRICES = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("blockchain", T.StringType()),
        T.StructField("contract_address", T.BinaryType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

TOKEN_SPECS = T.StructType(
    [
        T.StructField("token_symbol", T.StringType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("evm_contract", T.StringType()),
        T.StructField("sol_mint", T.StringType()),
        T.StructField("price_symbol", T.StringType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("min_active_days", T.IntegerType()),
        T.StructField("min_net_flow_usd", T.IntegerType()),
    ]
)

PNL_BANDS = T.StructType(
    [
        T.StructField("bucket_order", T.IntegerType()),
        T.StructField("pnl_bucket", T.StringType()),
        T.StructField("bucket_label", T.StringType()),
        T.StructField("bucket_color_hex", T.StringType()),
        T.StructField("lower_pct", T.DoubleType()),
        T.StructField("upper_pct", T.DoubleType()),
    ]
)

def _links(*columns: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("address_key", T.StringType()), T.StructField("blockchain", T.StringType()), *columns])


ADDRESS_OWNERS = _links(T.StructField("owner_id", T.LongType()))
ADDRESS_LABELS = _links(T.StructField("category", T.StringType()), T.StructField("label", T.StringType()))
TOKEN_FAMILIES = T.StructType([T.StructField("token_symbol", T.StringType()), T.StructField("family", T.StringType())])

SCHEMAS = {
    "evm_transfers": EVM_TRANSFERS,
    "solana_transfers": SOLANA_TRANSFERS,
    "prices": PRICES,
    "token_specs": TOKEN_SPECS,
    "pnl_bands": PNL_BANDS,
    "address_owners": ADDRESS_OWNERS,
    "address_labels": ADDRESS_LABELS,
    "token_families": TOKEN_FAMILIES,
}

# The signed-leg frame every flow operator produces.
LEGS = T.StructType(
    [
        T.StructField("token_symbol", T.StringType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("d", T.DateType()),
        T.StructField("address_key", T.StringType()),
        T.StructField("flow_token", T.DoubleType()),
        T.StructField("flow_usd", T.DoubleType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("token_symbol", T.StringType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("address_key", T.StringType()),
        T.StructField("d", T.DateType()),
        T.StructField("buy_token_day", T.DoubleType()),
        T.StructField("buy_usd_day", T.DoubleType()),
        T.StructField("sell_token_day", T.DoubleType()),
        T.StructField("sell_usd_day", T.DoubleType()),
        T.StructField("net_token_day", T.DoubleType()),
        T.StructField("net_usd_day", T.DoubleType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
