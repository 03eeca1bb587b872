{fx_quotes}
{fx_snapshots}
, b AS (SELECT currency, (sell - buy) / ((sell + buy) / 2) * 10000 AS bp FROM snap
        WHERE sell IS NOT NULL AND buy IS NOT NULL AND sell + buy > 0)
SELECT currency, COUNT(*) AS n_quotes, AVG(bp) AS avg_spread_bp, MIN(bp) AS min_spread_bp, MAX(bp) AS max_spread_bp
FROM b GROUP BY currency
