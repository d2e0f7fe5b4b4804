-- uses: examples
SELECT uuid, loan_amnt, term, annual_inc, debt_inc_ratio, cc_rating,
       sum(COLUMNS('^home_'))::BIGINT,
       count(*) FILTER (contains(purpose, 'debt')) AS purpose_debt,
       count(*) FILTER (contains(purpose, 'credit')) AS purpose_cc,
       count(*) FILTER (contains(purpose, 'home')) AS purpose_home,
       count(*) FILTER (contains(purpose, 'purchase')) AS purpose_purchase,
       count(*) FILTER (contains(purpose, 'business')) AS purpose_biz,
       count(*) FILTER (contains(purpose, 'car')) AS purpose_car,
       count(*) FILTER (contains(purpose, 'vacation')) AS purpose_vacation,
       count(*) FILTER (contains(purpose, 'moving')) AS purpose_moving
FROM examples GROUP BY ALL
