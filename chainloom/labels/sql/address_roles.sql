-- uses: earliest_day as first_day
-- uses: deposit_address_labels, router_labels, sandwich_bots, wash_trade_flags, lp_positions
-- uses: staker_withdrawals, contract_deployers
SELECT address, 'tagged_' || category AS role, n_votes AS n_evidence FROM entity_labels_current
UNION ALL SELECT address, 'exchange_deposit', n_sweeps FROM deposit_address_labels
UNION ALL SELECT address, 'router', n_routed FROM router_labels WHERE is_router
UNION ALL SELECT trader, 'sandwich_bot', n_sandwiches FROM sandwich_bots
UNION ALL SELECT trader, 'wash_trader', n_reversed FROM wash_trade_flags WHERE is_wash
UNION ALL SELECT address, 'staker', n_withdrawals FROM staker_withdrawals
UNION ALL SELECT creator, if(is_factory, 'factory', 'deployer'), n_contracts FROM contract_deployers
UNION ALL
SELECT provider, 'liquidity_provider', count(*) FROM lp_positions WHERE is_open GROUP BY provider
