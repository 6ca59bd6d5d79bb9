"""Token holdings: transfer legs, running balances, snapshots and cohorts."""
