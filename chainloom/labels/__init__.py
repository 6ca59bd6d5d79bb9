"""Rule-based address labels: whales, smart traders, routers, sandwich bots, wash traders."""
