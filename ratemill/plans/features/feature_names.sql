-- The features in model order, from 1.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS position
FROM (SELECT ['loan_amnt', 'term', 'annual_inc', 'debt_inc_ratio', 'cc_rating', 'home_mortgage',
              'home_rent', 'home_own', 'purpose_debt', 'purpose_cc', 'purpose_home',
              'purpose_purchase', 'purpose_biz', 'purpose_car', 'purpose_vacation',
              'purpose_moving'] AS names)
