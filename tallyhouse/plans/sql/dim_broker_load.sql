SELECT employee_id AS broker_id, manager_id, first_name, last_name, middle_initial, branch, office, phone,
       true AS is_current, 1 AS batch_no, (SELECT min(date_value) FROM dim_date_load) AS effective_date,
       DATE '9999-12-31' AS end_date
FROM hr_employees WHERE job_code = 314
