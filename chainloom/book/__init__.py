"""Perpetual-futures order book: orders, quoting patterns, margin and liquidations."""
