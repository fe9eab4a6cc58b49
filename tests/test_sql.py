"""Tests that compare query results with reference SQL run by DuckDB on the same tables."""

import pytest

from abiloom.queries import (
    abis,
    chain,
    events,
    exports,
    markets,
    proxies,
    sql,
    streams,
    usage,
)
from tests.support.checks import assert_matches_sql

SQL_BY_QUERY = {
    exports.export_contract_logs: sql.EXPORTED_CONTRACT_LOGS,
    abis.apply_abi_edits: sql.EDITED_REGISTRY,
    proxies.resolve_proxies: sql.RESOLVED_PROXIES,
    proxies.proxy_upgrade_history: sql.UPGRADE_HISTORY,
    chain.audit_block_completeness: sql.INCOMPLETE_BLOCKS,
    events.token_transfers: sql.TOKEN_TRANSFERS,
    markets.token_balances: sql.TOKEN_BALANCES,
    markets.daily_balance_history: sql.BALANCE_HISTORY,
    markets.top_token_holders: sql.TOP_HOLDERS,
    markets.sender_net_flows: sql.SENDER_NET_FLOWS,
    markets.open_allowances: sql.OPEN_ALLOWANCES,
    markets.collectible_owners: sql.COLLECTIBLE_OWNERS,
    markets.pool_price_candles: sql.PRICE_CANDLES,
    markets.swaps_with_prior_reserves: sql.SWAPS_WITH_RESERVES,
    abis.missing_abis: sql.MISSING_ABIS,
    abis.fill_abi_cache: sql.FILLED_REGISTRY,
    proxies.inherit_proxy_abis: sql.INHERITED_REGISTRY,
    proxies.follow_proxy_chains: sql.PROXY_CHAINS,
    events.decode_indexed_arguments: sql.ROUTED_EVENTS,
    events.decode_static_arguments: sql.CONFIGURED_EVENTS,
    events.flatten_struct_arguments: sql.MATCHED_EVENTS,
    events.decode_wide_integers: sql.WIDE_AMOUNTS,
    markets.daily_token_flows: sql.DAILY_FLOWS,
    markets.approx_busiest_accounts: sql.BUSIEST_ACCOUNTS,
    markets.trace_watched_funds: sql.TRACED_FUNDS,
    markets.sandwich_swaps: sql.SANDWICHES,
    usage.daily_contract_activity: sql.DAILY_ACTIVITY,
    usage.sender_retention: sql.SENDER_RETENTION,
    streams.stream_dedup_logs: sql.DISTINCT_LOGS,
    streams.stream_attach_senders: sql.LOGS_WITH_SENDERS,
    streams.stream_abi_edits: sql.EDITED_REGISTRY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
