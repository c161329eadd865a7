SELECT 'live' AS run, DATE '2024-01-02' AS first_day, DATE 'infinity' AS ordered_before,
       DATE 'infinity' AS dated_before, DATE 'infinity' AS posted_before
