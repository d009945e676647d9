-- uses: demand_features
SELECT * FROM demand_features WHERE COLUMNS(*) IS NOT NULL
