SELECT *, rank() OVER (PARTITION BY quarter_id ORDER BY commission DESC) AS firm_rank,
       rank() OVER (PARTITION BY quarter_id, branch ORDER BY commission DESC) AS branch_rank
FROM (
    SELECT calendar_qtr_id AS quarter_id, broker_id, branch, count(*) AS trade_count,
           count(DISTINCT customer_id) AS customer_count, sum(coalesce(commission, 0))::DECIMAL(20, 2) AS commission
    FROM completed_trades JOIN dim_broker_load USING (broker_id) GROUP BY ALL
)
