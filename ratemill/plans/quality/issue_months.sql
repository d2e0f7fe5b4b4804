-- uses: foundation_rows
-- The readable values of issue_d, with the first day of their month.
SELECT DISTINCT issue_d, try_strptime(issue_d, '%b-%Y')::DATE AS issue_month
FROM foundation_rows
WHERE strftime(issue_month, '%b-%Y') = issue_d AND year(issue_month) BETWEEN 1900 AND 2099
