SELECT as_of || ' ' || edition AS run, as_of, edition, as_of - 90 AS first_day, as_of AS ordered_before,
       as_of AS dated_before, CASE edition WHEN 'published' THEN as_of ELSE DATE 'infinity' END AS posted_before
FROM (SELECT (DATE '2023-07-01' + to_months(step::INT))::DATE AS as_of, unnest(['published', 'restated']) AS edition
      FROM range(10) steps(step))
