-- uses: demand_features
SELECT * FROM demand_features
