"""Column names and schemas for the loan tables, feeds and model features."""

from pyspark.sql.types import DecimalType, StringType, StructField, StructType

NUMERIC = DecimalType(38, 9)

# The 144 loan columns, in table order. Loads and unions resolve columns by position.
LOAN_COLUMNS = tuple("""
    member_id loan_amnt funded_amnt funded_amnt_inv term int_rate installment grade sub_grade
    emp_title emp_length home_ownership annual_inc verification_status issue_d loan_status
    pymnt_plan url loan_desc purpose title zip_code addr_state dti delinq_2yrs earliest_cr_line
    inq_last_6mths mths_since_last_delinq mths_since_last_record open_acc pub_rec revol_bal
    revol_util total_acc initial_list_status out_prncp out_prncp_inv total_pymnt total_pymnt_inv
    total_rec_prncp total_rec_int total_rec_late_fee recoveries collection_recovery_fee
    last_pymnt_d last_pymnt_amnt next_pymnt_d last_credit_pull_d collections_12_mths_ex_med
    mths_since_last_major_derog policy_code application_type annual_inc_joint dti_joint
    verification_status_joint acc_now_delinq tot_coll_amt tot_cur_bal open_acc_6m open_act_il
    open_il_12m open_il_24m mths_since_rcnt_il total_bal_il il_util open_rv_12m open_rv_24m
    max_bal_bc all_util total_rev_hi_lim inq_fi total_cu_tl inq_last_12m acc_open_past_24mths
    avg_cur_bal bc_open_to_buy bc_util chargeoff_within_12_mths delinq_amnt mo_sin_old_il_acct
    mo_sin_old_rev_tl_op mo_sin_rcnt_rev_tl_op mo_sin_rcnt_tl mort_acc mths_since_recent_bc
    mths_since_recent_bc_dlq mths_since_recent_inq mths_since_recent_revol_delinq
    num_accts_ever_120_pd num_actv_bc_tl num_actv_rev_tl num_bc_sats num_bc_tl num_il_tl
    num_op_rev_tl num_rev_accts num_rev_tl_bal_gt_0 num_sats num_tl_120dpd_2m num_tl_30dpd
    num_tl_90g_dpd_24m num_tl_op_past_12m pct_tl_nvr_dlq percent_bc_gt_75 pub_rec_bankruptcies
    tax_liens tot_hi_cred_lim total_bal_ex_mort total_bc_limit total_il_high_credit_limit
    revol_bal_joint sec_app_earliest_cr_line sec_app_inq_last_6mths sec_app_mort_acc
    sec_app_open_acc sec_app_revol_util sec_app_open_act_il sec_app_num_rev_accts
    sec_app_chargeoff_within_12_mths sec_app_collections_12_mths_ex_med
    sec_app_mths_since_last_major_derog hardship_flag hardship_type hardship_reason
    hardship_status deferral_term hardship_amount hardship_start_date hardship_end_date
    payment_plan_start_date hardship_length hardship_dpd hardship_loan_status
    orig_projected_additional_accrued_interest hardship_payoff_balance_amount
    hardship_last_payment_amount disbursement_method debt_settlement_flag
    debt_settlement_flag_date settlement_status settlement_date settlement_amount
    settlement_percentage settlement_term
    """.split())

# Loan columns are stored as strings and parsed on read; only the label is typed.
LOAN_SCHEMA = StructType(
    [
        StructField(name, NUMERIC if name == "int_rate" else StringType())
        for name in LOAN_COLUMNS
    ]
)

# Raw files have the source's own loan ID as the first column and name `loan_desc` as `desc`.
RAW_COLUMNS = ("id", *LOAN_COLUMNS)
RAW_HEADER = tuple("desc" if name == "loan_desc" else name for name in RAW_COLUMNS)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

# The string columns that features are derived from, and the value columns of the change feed.
MODEL_INPUTS = (
    "term",
    "annual_inc",
    "loan_amnt",
    "sub_grade",
    "home_ownership",
    "purpose",
)
LOAN_VALUES = (*MODEL_INPUTS, "int_rate")

# Map each count feature to the LIKE pattern of the values it counts.
HOME_PATTERNS = {"home_mortgage": "MORTGAGE", "home_rent": "RENT", "home_own": "OWN"}
PURPOSE_PATTERNS = {
    "purpose_debt": "debt",
    "purpose_cc": "credit",
    "purpose_home": "home",
    "purpose_purchase": "purchase",
    "purpose_biz": "business",
    "purpose_car": "car",
    "purpose_vacation": "vacation",
    "purpose_moving": "moving",
}

NUMERIC_FEATURES = ("loan_amnt", "term", "annual_inc", "debt_inc_ratio", "cc_rating")
COUNT_FEATURES = (*HOME_PATTERNS, *PURPOSE_PATTERNS)
FEATURES = (*NUMERIC_FEATURES, *COUNT_FEATURES)
FEATURE_KEY = ("uuid", *NUMERIC_FEATURES)

RECORD_SCHEMA = (
    "file_path string, record_no bigint, record_text string, landed_at timestamp"
)
CHANGE_SCHEMA = """
    change_id bigint, member_id string, is_deleted boolean, term string, annual_inc string,
    loan_amnt string, sub_grade string, home_ownership string, purpose string,
    int_rate decimal(38,9), changed_at timestamp, logged_at timestamp
"""
REQUEST_SCHEMA = """
    request_id bigint, caller_id bigint, body string, received_at timestamp, logged_at timestamp
"""
BOOKING_SCHEMA = """
    booking_id bigint, request_id bigint, int_rate decimal(38,9), booked_at timestamp,
    logged_at timestamp
"""
MODEL_SCHEMA = "model_name string, model_json string, serving_from timestamp"
