"""Native coin analytics: fees, internal transfers, staking withdrawals and contract creation."""
