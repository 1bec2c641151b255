{fact_table}
SELECT account_id, gender, age, study_year, student_type FROM account_dim
