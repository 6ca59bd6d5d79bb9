"""Decentralised exchanges: decoded events, trades, prices, bars, pools and liquidity."""
