-- uses: scorecard_all_families
SELECT *, least(greatest(price_score, 0), 10)::DOUBLE AS price, least(greatest(lead_time_score, 0), 10)::DOUBLE AS lead,
       least(greatest(pass_rate_score, 0), 10)::DOUBLE AS quality
FROM scorecard_all_families
WHERE total_score IS NOT NULL
