-- uses: split_periods
SELECT *, CASE WHEN demand_date <= (SELECT last_date FROM split_periods WHERE side = 'reference')
               THEN 'reference' ELSE 'current' END AS period
FROM demand_features
