-- uses: foundation_rows
WITH RECURSIVE marks AS (
    SELECT DISTINCT member_id, mark
    FROM (SELECT member_id,
                 unnest([[url],
                         [issue_d, zip_code, earliest_cr_line, installment, revol_bal]]) AS mark
          FROM foundation_rows)
    WHERE member_id IS NOT NULL AND len(list_filter(mark, lambda part: part <> '')) = len(mark)
), links AS (
    SELECT a.member_id AS one, b.member_id AS other FROM marks a JOIN marks b USING (mark)
), reached AS (
    SELECT DISTINCT member_id, member_id AS other FROM foundation_rows WHERE member_id IS NOT NULL
    UNION
    SELECT member_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT member_id, min(other) AS loan_key, count(*) AS group_size FROM reached GROUP BY member_id
