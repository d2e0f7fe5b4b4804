-- uses: csv_records
SELECT file_path, nullif(COLUMNS(* EXCLUDE (file_path)), '')
FROM (
    SELECT file_path, fields[1] AS id, fields[2] AS member_id, fields[3] AS loan_amnt,
           fields[6] AS term, fields[7] AS int_rate, fields[11] AS emp_title,
           fields[13] AS home_ownership, fields[20] AS loan_desc, fields[21] AS purpose,
           fields[139] AS debt_settlement_flag, fields[145] AS settlement_term
    FROM csv_records WHERE NOT is_header
)
