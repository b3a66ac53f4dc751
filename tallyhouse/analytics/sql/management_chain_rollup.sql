WITH RECURSIVE chains(employee_id, job_code, above) AS (
    SELECT employee_id, job_code, []::BIGINT[] FROM hr_employees
    WHERE manager_id IS NULL OR manager_id = employee_id OR manager_id NOT IN (SELECT employee_id FROM hr_employees)
    UNION ALL
    SELECT e.employee_id, e.job_code, list_append(above, c.employee_id)
    FROM chains c JOIN hr_employees e ON e.manager_id = c.employee_id AND e.employee_id <> c.employee_id
), below AS (
    SELECT employee_id, count(*) AS staff, count(*) FILTER (job_code = 314) AS brokers
    FROM (SELECT unnest(above) AS employee_id, job_code FROM chains) GROUP BY employee_id
)
SELECT employee_id, above IS NOT NULL AS reaches_top, if(reaches_top, coalesce(above[1], employee_id), NULL) AS top_id,
       len(above)::INTEGER AS depth, if(reaches_top, coalesce(staff, 0), NULL) AS staff_below,
       if(reaches_top, coalesce(brokers, 0), NULL) AS brokers_below
FROM hr_employees LEFT JOIN chains USING (employee_id) LEFT JOIN below USING (employee_id)
