-- uses: judged_lots
WITH weeks AS (
    SELECT supl_id, date_trunc('week', received_date)::DATE AS week_start, count(*) AS lots,
           count(*) FILTER (faulty) AS faulty_lots
    FROM judged_lots GROUP BY ALL
), baselines AS (
    SELECT *, coalesce(sum(lots) OVER earlier, 0)::BIGINT AS baseline_lots,
           CASE WHEN baseline_lots >= 20 THEN sum(faulty_lots) OVER earlier / baseline_lots END AS baseline_rate
    FROM weeks
    WINDOW earlier AS (PARTITION BY supl_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN baseline_lots >= 20
            THEN least(1, baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / lots)) END AS upper_limit,
       coalesce(faulty_lots / lots > upper_limit + 1e-9, false) AS out_of_control
FROM baselines
