"""Trading performance by address: returns, risk, PnL and an index of top traders."""
