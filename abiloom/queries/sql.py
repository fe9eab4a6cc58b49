"""The queries that plain SQL can state, in DuckDB's dialect over the input tables.

They say what a query returns without saying how, and the tests hold each query to its SQL.
"""

from abiloom.operators.proxies import PROXY_SLOTS
from abiloom.schema import ZERO_ADDRESS

# Topic hashes of the events that these queries read. DuckDB has no Keccak-256.
_TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
_APPROVAL_TOPIC = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
_SWAPPED_TOPIC = "0x75a5f7b63b274d9856cec6c3a9ce725cc6060c722c5d182edeccd66a17133275"
_RESERVES_TOPIC = "0x1a155ce35557fc6443937e9a0d2793cfaf2f8c7ae16de025cfc0d808bfe08593"
_UPGRADED_TOPIC = "0xbc7cd75a20ee27fd9adebab32041f755214dbc6bffa90cc0225b39da2e5c2d3b"
_ADJUSTED_TOPIC = "0x1b41a20ecefc1b80a94508cfb8684a06d44a9824e07beedc40bc27b99098c91f"
_CONFIGURED_TOPIC = "0x1a51dc9ff04f3b1c738e60e19cbe3df7aca9292e0c06090c2b1e2b8cc692d7eb"
_MATCHED_TOPIC = "0xfb6dd75f69d7857dea33d65666d24a07f08141f2bc1808017d7de2c9271b0986"
_ROUTED_TOPIC = "0xedee6669eedc2ef4ecec009a059c10935bfb51e8eab251c2a585bc2121babd04"

_WORD = "[0-9a-f]{64}"
_BOOL = "0{63}[01]"
_BYTES4 = "[0-9a-f]{8}0{56}"
_BLOCK_TIME = "strptime(left(block_timestamp, 19), '%Y-%m-%d %H:%M:%S')"


def _matching_logs(topic0: str, indexed: list[str], data: str) -> str:
    """The logs whose further topics and whose data match the given patterns, repeats included."""
    return f"""(
        SELECT * REPLACE (lower(address) AS address), {_BLOCK_TIME} AS time,
               '0x' || lower(right(topics[2], 40)) AS first_party,
               '0x' || lower(right(topics[3], 40)) AS second_party
        FROM chain_logs
        WHERE len(topics) = {1 + len(indexed)}
          AND lower(array_to_string(topics, ',')) SIMILAR TO '{",0x".join([topic0, *indexed])}'
          AND lower(data) SIMILAR TO '0x{data}([0-9a-f][0-9a-f])*')"""


def _word_to_int(word: str, signed: bool = False) -> str:
    """A word as an integer of any size, built up bit by bit. A sign bit counts as minus one."""
    bit = f"IF({signed} AND place = 1, -digit::INT, digit::INT)::BIGNUM"
    bits = f"list_transform(split(unhex({word})::BIT::TEXT, ''), lambda digit, place: {bit})"
    return f"list_reduce({bits}, lambda total, digit: total + total + digit)"


def _uint_pattern(bits: int) -> str:
    return f"0{{{64 - bits // 4}}}[0-9a-f]{{{bits // 4}}}"


def _int_pattern(bits: int) -> str:
    padding = 64 - bits // 4
    return f"(0{{{padding}}}[0-7]|f{{{padding}}}[89a-f])[0-9a-f]{{{bits // 4 - 1}}}"


def _data_word(place: int) -> str:
    return f"substr(data, {3 + 64 * place}, 64)"


def _data_address(place: int) -> str:
    return f"'0x' || lower(right({_data_word(place)}, 40))"


def _is_usable_abi(text: str) -> str:
    return f"coalesce(json_array_length(try_cast({text} AS JSON)) > 0, false)"


_FIRST_WORD = _data_word(0)
_SECOND_WORD = _data_word(1)
_160_BITS = _uint_pattern(160)
_112_BITS = _uint_pattern(112)
_ALL_TRANSFERS = f"""(
    SELECT *, address AS token, first_party AS payer, second_party AS payee,
           {_word_to_int(_FIRST_WORD)} AS amount
    FROM {_matching_logs(_TRANSFER_TOPIC, [_160_BITS] * 2, _WORD)})"""
_TRANSFERS = f"(SELECT DISTINCT * FROM {_ALL_TRANSFERS})"
_TRANSFER_LEGS = f"""(
    SELECT *, payee AS account, amount AS change FROM {_TRANSFERS}
    UNION ALL
    SELECT *, payer, 0::BIGNUM - amount FROM {_TRANSFERS})"""
_SWAPS = f"""(
    SELECT DISTINCT *, {_word_to_int(_FIRST_WORD, signed=True)} AS amount0,
           {_word_to_int(_SECOND_WORD, signed=True)} AS amount1
    FROM {_matching_logs(_SWAPPED_TOPIC, [_160_BITS], _WORD * 2 + _160_BITS)})"""
_CONTRACT_INTERACTIONS = f"""(
    SELECT DISTINCT block_number, log_index, transaction_hash, from_address,
           lower(address) AS address, {_BLOCK_TIME}::DATE AS block_date
    FROM chain_logs
    LEFT JOIN (SELECT hash, from_address FROM chain_transactions) ON hash = transaction_hash)"""

EXPORTED_CONTRACT_LOGS = """
    SELECT w.contract_name, l.*, t.from_address AS msg_sender
    FROM watched_contracts w
    JOIN chain_logs l ON lower(l.address) = lower(w.address)
    JOIN chain_transactions t ON t.hash = l.transaction_hash"""

DISTINCT_LOGS = "SELECT DISTINCT * FROM chain_logs"

LOGS_WITH_SENDERS = f"""
    SELECT block_number, log_index, lower(address) AS address, transaction_hash,
           from_address AS msg_sender, {_BLOCK_TIME} AS block_timestamp
    FROM chain_logs
    JOIN (SELECT hash, from_address FROM chain_transactions) ON hash = transaction_hash"""

INCOMPLETE_BLOCKS = """
    SELECT l.block_number, count(DISTINCT log_index) AS n_logs, count(*) - n_logs AS n_repeats,
           max(log_index) + 1 - n_logs AS n_missing,
           count(DISTINCT log_index) FILTER (hash IS NULL) AS n_orphans
    FROM chain_logs l LEFT JOIN chain_transactions ON hash = transaction_hash
    GROUP BY l.block_number
    HAVING n_repeats + n_missing + n_orphans > 0"""

_CANONICAL_KEY = "IF(abi_key SIMILAR TO '0x[0-9a-fA-F]{40}', lower(abi_key), abi_key)"
EDITED_REGISTRY = f"""
    WITH candidates AS (
        (SELECT DISTINCT ON (key) {_CANONICAL_KEY} AS key, abi_json, edit_id, 1 AS precedence FROM abi_edits
         WHERE may_overwrite IS NOT FALSE ORDER BY edited_at DESC, edit_id DESC)
        UNION ALL
        (SELECT DISTINCT ON (key) {_CANONICAL_KEY} AS key, abi_json, NULL, 2 FROM abi_registry
         ORDER BY abi_key)
        UNION ALL
        (SELECT DISTINCT ON (key) {_CANONICAL_KEY} AS key, abi_json, edit_id, 3 FROM abi_edits
         ORDER BY edited_at, edit_id))
    SELECT DISTINCT ON (key) key AS abi_key, abi_json, edit_id
    FROM candidates ORDER BY precedence"""

RESOLVED_PROXIES = f"""
    WITH hits AS (
        SELECT lower(address) AS address, '0x' || lower(right(value, 40)) AS target,
               IF(lower(value) SIMILAR TO '0x{_WORD}' AND target != '{ZERO_ADDRESS}',
                  list_position({list(PROXY_SLOTS)}, slot), NULL) AS slot_rank
        FROM proxy_slots),
    best AS (SELECT DISTINCT ON (address) * FROM hits ORDER BY slot_rank NULLS LAST)
    SELECT address, slot_rank::INT AS slot_rank, IF(slot_rank = 2, target, NULL) AS beacon,
           IF(slot_rank IS NULL, address,
              coalesce(nullif(lower(b.implementation), '{ZERO_ADDRESS}'), target)) AS implementation
    FROM best LEFT JOIN proxy_beacons b ON lower(b.beacon) = IF(slot_rank = 2, target, NULL)"""

PROXY_CHAINS = f"""
    WITH RECURSIVE proxies AS (SELECT * FROM ({RESOLVED_PROXIES}) WHERE slot_rank IS NOT NULL),
    walks AS (
        SELECT address, implementation, [address] AS visited FROM proxies
        UNION ALL
        SELECT w.address, p.implementation, list_append(visited, p.address)
        FROM walks w JOIN proxies p ON p.address = w.implementation
        WHERE NOT list_contains(visited, p.address))
    SELECT address, ended.implementation AS final_implementation, len(visited)::INT AS hops,
           visited IS NULL AS cyclic
    FROM proxies LEFT JOIN (
        SELECT * FROM walks WHERE implementation NOT IN (SELECT address FROM proxies)) ended
    USING (address)"""

_REGISTRY = f"""(
    SELECT DISTINCT ON (key) {_CANONICAL_KEY} AS key, abi_json, {_is_usable_abi("abi_json")} AS usable
    FROM abi_registry ORDER BY abi_key)"""

MISSING_ABIS = f"""
    SELECT lower(address) AS address, IF(key IS NULL, 'absent', 'unusable') AS reason,
           count(*) AS n_logs, min(block_number) AS first_block, max(block_number) AS last_block
    FROM chain_logs LEFT JOIN {_REGISTRY} ON key = lower(address)
    WHERE usable IS NOT TRUE GROUP BY 1, 2"""

FILLED_REGISTRY = f"""
    WITH answers AS (
        SELECT DISTINCT ON (key) lower(address) AS key, result ->> '$' AS abi_json, response_id
        FROM (SELECT *, json_extract(try_cast(body AS JSON), 'result') AS result FROM abi_responses)
        WHERE json_type(result) = 'VARCHAR' AND {_is_usable_abi("result ->> '$'")}
          AND lower(address) NOT IN (SELECT key FROM {_REGISTRY} WHERE usable)
        ORDER BY fetched_at, response_id)
    SELECT key AS abi_key, coalesce(a.abi_json, r.abi_json) AS abi_json, response_id
    FROM {_REGISTRY} r FULL JOIN answers a USING (key)"""

INHERITED_REGISTRY = f"""
    WITH heirs AS (
        SELECT address AS key, abi_json, implementation
        FROM ({RESOLVED_PROXIES}) JOIN {_REGISTRY} r ON r.key = implementation
        WHERE slot_rank IS NOT NULL AND usable)
    SELECT key AS abi_key, coalesce(h.abi_json, r.abi_json) AS abi_json,
           implementation AS inherited_from
    FROM {_REGISTRY} r FULL JOIN heirs h USING (key)"""

UPGRADE_HISTORY = f"""
    SELECT address AS proxy, row_number() OVER in_order AS version, first_party AS implementation,
           block_number AS from_block, log_index AS from_log_index, time AS from_time,
           lead(block_number) OVER in_order AS to_block,
           lead(log_index) OVER in_order AS to_log_index
    FROM (SELECT DISTINCT * FROM {_matching_logs(_UPGRADED_TOPIC, [_160_BITS], "")})
    WINDOW in_order AS (PARTITION BY address ORDER BY block_number, log_index)"""

TOKEN_TRANSFERS = f"""
    SELECT payer, payee, amount::TEXT AS amount, 'Transfer' AS event, log_index AS logIndex,
           transaction_index AS transactionIndex, transaction_hash AS transactionHash, address,
           block_hash AS blockHash, t.block_number AS blockNumber, time AS block_timestamp,
           from_address AS msg_sender, epoch(time)::BIGINT AS block_timestamp_unix
    FROM {_ALL_TRANSFERS} t JOIN chain_transactions ON hash = transaction_hash"""

ROUTED_EVENTS = f"""
    SELECT block_number, log_index, address, lower(topics[2]) AS route,
           {_word_to_int("substr(topics[3], 3)", signed=True)}::TEXT::BIGINT AS shift,
           lower(topics[4]) AS via, {_word_to_int(_FIRST_WORD)}::TEXT::BIGINT AS hops
    FROM {_matching_logs(_ROUTED_TOPIC, [_WORD, _int_pattern(32), _WORD], _uint_pattern(16))}"""

_CONFIGURED_DATA_PATTERNS = [
    _160_BITS,
    _BOOL,
    _BYTES4,
    _uint_pattern(8),
    _int_pattern(24),
    _uint_pattern(64),
    _int_pattern(96),
]
CONFIGURED_EVENTS = f"""
    SELECT block_number, log_index, address, {_data_address(0)} AS keeper,
           right({_data_word(1)}, 1) = '1' AS active,
           '0x' || lower(left({_data_word(2)}, 8)) AS selector,
           {_word_to_int(_data_word(3))}::TEXT::BIGINT AS tier,
           {_word_to_int(_data_word(4), signed=True)}::TEXT::BIGINT AS tick,
           {_word_to_int(_data_word(5))}::TEXT::DECIMAL(38, 0) AS nonce,
           {_word_to_int(_data_word(6), signed=True)}::TEXT::DECIMAL(38, 0) AS margin
    FROM {_matching_logs(_CONFIGURED_TOPIC, [], "".join(_CONFIGURED_DATA_PATTERNS))}"""

_MATCHED_DATA_PATTERNS = [
    _160_BITS,
    _WORD,
    _160_BITS,
    _WORD,
    _uint_pattern(16),
    _160_BITS,
    _uint_pattern(32),
    _BOOL,
]
MATCHED_EVENTS = f"""
    SELECT {_data_address(0)} AS buyer, {_word_to_int(_data_word(1))}::TEXT AS args_bid_amount,
           {_data_address(2)} AS seller, {_word_to_int(_data_word(3))}::TEXT AS args_ask_amount,
           {_word_to_int(_data_word(4))}::TEXT::BIGINT AS bps, {_data_address(5)} AS payee,
           {_word_to_int(_data_word(6))}::TEXT::BIGINT AS args_blockNumber,
           right({_data_word(7)}, 1) = '1' AS arg3,
           log_index AS logIndex, address, block_number AS blockNumber
    FROM {_matching_logs(_MATCHED_TOPIC, [], "".join(_MATCHED_DATA_PATTERNS))}"""

WIDE_AMOUNTS = f"""
    SELECT block_number, log_index, address, event, amount,
           try_cast(amount AS DECIMAL(38, 0)) AS amount_decimal
    FROM (SELECT *, 'Approval' AS event, {_word_to_int(_FIRST_WORD)}::TEXT AS amount
          FROM {_matching_logs(_APPROVAL_TOPIC, [_160_BITS] * 2, _WORD)}
          UNION ALL
          SELECT *, 'Adjusted', {_word_to_int(_FIRST_WORD, signed=True)}::TEXT
          FROM {_matching_logs(_ADJUSTED_TOPIC, [_160_BITS], _WORD + _BOOL + _BYTES4)})"""

TOKEN_BALANCES = f"""
    SELECT token, account, sum(change)::TEXT AS balance,
           count(DISTINCT (block_number, log_index)) AS n_transfers, max(block_number) AS last_block
    FROM {_TRANSFER_LEGS} WHERE account != '{ZERO_ADDRESS}' GROUP BY token, account"""

BALANCE_HISTORY = f"""
    SELECT token, account, block_date, net::TEXT AS net_change,
           (sum(net) OVER (PARTITION BY token, account ORDER BY block_date))::TEXT
               AS closing_balance
    FROM (SELECT token, account, time::DATE AS block_date, sum(change) AS net
          FROM {_TRANSFER_LEGS} WHERE account != '{ZERO_ADDRESS}' GROUP BY ALL)"""

TOP_HOLDERS = f"""
    SELECT token,
           (row_number() OVER (holders ORDER BY balance::BIGNUM DESC, account))::INT AS place,
           account, balance, balance::DOUBLE / sum(balance::DOUBLE) OVER holders AS share,
           count(*) OVER holders AS n_holders
    FROM ({TOKEN_BALANCES}) WHERE balance::DOUBLE > 0
    WINDOW holders AS (PARTITION BY token) QUALIFY place <= 10"""

DAILY_FLOWS = f"""
    SELECT token, block_date, n_transfers, moved::TEXT AS volume, created::TEXT AS minted,
           destroyed::TEXT AS burned,
           (sum(created - destroyed) OVER (PARTITION BY token ORDER BY block_date))::TEXT
               AS supply_change
    FROM (SELECT token, time::DATE AS block_date, count(*) AS n_transfers, sum(amount) AS moved,
                 sum(IF(payer = '{ZERO_ADDRESS}', amount, 0::BIGNUM)) AS created,
                 sum(IF(payee = '{ZERO_ADDRESS}', amount, 0::BIGNUM)) AS destroyed
          FROM {_TRANSFERS} GROUP BY ALL)"""

BUSIEST_ACCOUNTS = f"""
    SELECT account, count(*) AS appearances FROM {_TRANSFER_LEGS} WHERE account != '{ZERO_ADDRESS}'
    GROUP BY account QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()"""

TRACED_FUNDS = f"""
    WITH RECURSIVE sources AS (SELECT lower(address) FROM watched_contracts),
    moves AS MATERIALIZED (
        SELECT token, payer, payee, block_number, log_index FROM {_TRANSFERS}
        WHERE amount::TEXT != '0' AND '{ZERO_ADDRESS}' NOT IN (payer, payee)),
    trails AS (
        SELECT * FROM moves WHERE payer IN (FROM sources)
        UNION
        SELECT m.* FROM trails t JOIN moves m ON m.token = t.token AND m.payer = t.payee
        WHERE (m.block_number, m.log_index) > (t.block_number, t.log_index))
    SELECT DISTINCT ON (token, payee) token, payee AS account, block_number, log_index
    FROM trails WHERE payee NOT IN (FROM sources) ORDER BY block_number, log_index"""

SENDER_NET_FLOWS = f"""
    SELECT transaction_hash, token, account AS msg_sender, sum(change)::TEXT AS net_amount,
           count(DISTINCT log_index) AS n_transfers
    FROM {_TRANSFER_LEGS} JOIN chain_transactions ON hash = transaction_hash AND from_address = account
    GROUP BY ALL"""

OPEN_ALLOWANCES = f"""
    SELECT address AS token, first_party AS owner, second_party AS spender,
           {_word_to_int(_FIRST_WORD)}::TEXT AS amount,
           lower({_FIRST_WORD}) = repeat('f', 64) AS unlimited,
           block_number, log_index
    FROM (SELECT DISTINCT ON (address, first_party, second_party) *
          FROM {_matching_logs(_APPROVAL_TOPIC, [_160_BITS] * 2, _WORD)}
          ORDER BY block_number DESC, log_index DESC)
    WHERE {_FIRST_WORD} != repeat('0', 64)"""

COLLECTIBLE_OWNERS = f"""
    SELECT address AS contract, {_word_to_int("substr(topics[4], 3)")}::TEXT AS token_id,
           last(second_party ORDER BY block_number, log_index) AS owner,
           max(block_number) AS since_block, count(*) AS n_transfers
    FROM (SELECT DISTINCT * FROM {_matching_logs(_TRANSFER_TOPIC, [_160_BITS, _160_BITS, _WORD], "")})
    GROUP BY 1, 2 HAVING owner != '{ZERO_ADDRESS}'"""

PRICE_CANDLES = f"""
    SELECT address AS pool, date_trunc('hour', time) AS hour_start,
           first(price ORDER BY block_number, log_index) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY block_number, log_index) AS close_price,
           sum(ltrim(amount0::TEXT, '-')::BIGNUM)::TEXT AS volume0, count(*) AS n_swaps
    FROM (SELECT *, abs(amount1::DOUBLE / amount0::DOUBLE) AS price FROM {_SWAPS})
    WHERE '0' NOT IN (amount0::TEXT, amount1::TEXT) GROUP BY 1, 2"""

SWAPS_WITH_RESERVES = f"""
    SELECT s.block_number, s.log_index, s.address AS pool, s.amount0::TEXT AS amount0,
           reserve0, reserve1, s.block_number - r.block_number AS blocks_since,
           abs(s.amount0::DOUBLE) / nullif(reserve0::DOUBLE, 0) AS pool_share
    FROM {_SWAPS} s ASOF LEFT JOIN (
        SELECT *, {_word_to_int(_FIRST_WORD)}::TEXT AS reserve0,
               {_word_to_int(_SECOND_WORD)}::TEXT AS reserve1
        FROM {_matching_logs(_RESERVES_TOPIC, [], _112_BITS * 2)}) r
    ON s.address = r.address AND (s.block_number, s.log_index) > (r.block_number, r.log_index)"""

SANDWICHES = f"""
    WITH swaps AS (
        SELECT *, sign(amount0::DOUBLE) AS side,
               row_number() OVER (PARTITION BY address, block_number ORDER BY log_index) AS turn
        FROM {_SWAPS})
    SELECT block_number, victim.log_index AS victim_index, address AS pool,
           front.first_party AS attacker, victim.first_party AS victim,
           front.log_index AS front_index, back.log_index AS back_index
    FROM swaps victim
    JOIN swaps front USING (address, block_number) JOIN swaps back USING (address, block_number)
    WHERE front.turn = victim.turn - 1 AND back.turn = victim.turn + 1
      AND front.first_party = back.first_party AND victim.first_party != front.first_party
      AND victim.side != 0 AND front.side = victim.side AND back.side = -victim.side
      AND front.transaction_hash != back.transaction_hash
      AND victim.transaction_hash NOT IN (front.transaction_hash, back.transaction_hash)"""

DAILY_ACTIVITY = f"""
    SELECT address, block_date, count(*) AS n_logs,
           count(DISTINCT transaction_hash) AS n_transactions,
           count(DISTINCT from_address) AS n_senders,
           coalesce(sum(count(*)) OVER prior_week, 0) / 7 AS prior_week_mean
    FROM {_CONTRACT_INTERACTIONS} GROUP BY address, block_date
    WINDOW prior_week AS (PARTITION BY address ORDER BY block_date
                          RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

SENDER_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT address, from_address, date_trunc('week', block_date)::DATE AS week
        FROM {_CONTRACT_INTERACTIONS} WHERE from_address IS NOT NULL),
    cohorts AS (
        SELECT address, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
               count(*) AS n_senders
        FROM (SELECT *, min(week) OVER (PARTITION BY address, from_address) AS cohort_week
              FROM active)
        GROUP BY ALL)
    SELECT later.*, later.n_senders / start.n_senders AS retention
    FROM cohorts later JOIN cohorts start USING (address, cohort_week)
    WHERE start.weeks_later = 0"""
