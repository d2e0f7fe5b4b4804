-- uses: rated_pairs, issue_months
WITH months AS (
    SELECT issue_month, count(*) AS pairs, avg(miss * miss) AS mse
    FROM rated_pairs LEFT JOIN issue_months USING (issue_d) GROUP BY issue_month
)
SELECT months.*, sum(recent.pairs)::BIGINT AS trailing_pairs,
       sum(recent.pairs * recent.mse) / sum(recent.pairs) AS trailing_mse
FROM months LEFT JOIN months recent
ON datediff('month', recent.issue_month, months.issue_month) BETWEEN 0 AND 11
GROUP BY ALL
