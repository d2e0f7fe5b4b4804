-- uses: parsed_loans
-- The features of each row taken alone. DuckDB divides decimals as doubles, so the quotients are
-- worked out in whole billionths.
WITH quotients AS (
    SELECT *,
           nullif(sign(nanos[2]) * ((2 * abs(nanos[2]) + 12) // 24), 0) AS years,
           nullif(nanos[3] + 1000000, 0) AS income,
           sign(nanos[1]) * sign(years)
               * ((2000000000 * abs(nanos[1]) + abs(years)) // (2 * abs(years))) AS yearly,
           sign(yearly) * sign(income)
               * ((2000000000 * abs(yearly) + abs(income)) // (2 * abs(income))) AS ratio
    FROM parsed_loans
)
SELECT part, member_id AS uuid, int_rate, purpose,
       number[1] AS loan_amnt, number[2] AS term, number[3] AS annual_inc,
       (sign(ratio) * ((abs(ratio) + 5000000) // 10000000) * 0.01)::DECIMAL(38, 9)
           AS debt_inc_ratio,
       (CASE WHEN regexp_matches(sub_grade, '^[A-F]')
             THEN 800 - 100 * instr('ABCDEF', sub_grade[1])
                  + 10 * TRY_CAST(regexp_extract(sub_grade, '^.([0-9])', 1) AS INTEGER)
             ELSE 100 END)::DECIMAL(38, 9) AS cc_rating,
       (home_ownership IS NOT DISTINCT FROM 'MORTGAGE')::BIGINT AS home_mortgage,
       (home_ownership IS NOT DISTINCT FROM 'RENT')::BIGINT AS home_rent,
       (home_ownership IS NOT DISTINCT FROM 'OWN')::BIGINT AS home_own,
       (purpose IS NOT DISTINCT FROM 'debt')::BIGINT AS purpose_debt,
       (purpose IS NOT DISTINCT FROM 'credit')::BIGINT AS purpose_cc,
       (purpose IS NOT DISTINCT FROM 'home')::BIGINT AS purpose_home,
       (purpose IS NOT DISTINCT FROM 'purchase')::BIGINT AS purpose_purchase,
       (purpose IS NOT DISTINCT FROM 'business')::BIGINT AS purpose_biz,
       (purpose IS NOT DISTINCT FROM 'car')::BIGINT AS purpose_car,
       (purpose IS NOT DISTINCT FROM 'vacation')::BIGINT AS purpose_vacation,
       (purpose IS NOT DISTINCT FROM 'moving')::BIGINT AS purpose_moving
FROM quotients
