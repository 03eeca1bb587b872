{fx_quotes}
{fx_snapshots}
SELECT currency, observed_at, units, mid, CASE WHEN units IS NOT NULL AND units <> 0 THEN mid / CAST(units AS DOUBLE) END AS mid_per_unit
FROM snap
