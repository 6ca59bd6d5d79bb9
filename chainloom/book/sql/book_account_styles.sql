-- uses: book_at_risk
SELECT address, event_date, net_usd / gross_usd AS tilt,
    equity_usd >= 100000 AND leverage <= 2 AS is_fund, abs(tilt) <= 0.2 AS is_hedged,
    tilt < -0.2 AS is_short
FROM book_at_risk
WHERE gross_usd > 0
