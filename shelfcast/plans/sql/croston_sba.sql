-- uses: routed_forecast
SELECT part_id, demand_date, step, quantity_demand, sba_forecast AS forecast
FROM routed_forecast JOIN croston USING (part_id)
WHERE model = 'croston'
