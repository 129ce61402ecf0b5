WITH days AS (
    SELECT dataset, ds, count(*) AS n, count(value) AS with_value, sum(value) AS total
    FROM dated_measurements GROUP BY ALL
), judged AS (
    SELECT d.*, CASE
        WHEN d.ds IS NULL THEN 'bad_day'
        WHEN d.with_value < d.n THEN 'null_value'
        WHEN d.total = 0 THEN 'zero_total'
        WHEN 2 * d.n >= 3 * b.n OR 2 * b.n >= 3 * d.n THEN 'volume'
    END AS reason
    FROM days d LEFT JOIN days b ON b.dataset = d.dataset AND b.ds = d.ds - 7
)
SELECT dataset, ds, n AS row_count, if(reason IS NULL, 'success', 'error') AS status, reason,
    if(reason IS NULL, n, 0) AS published_rows
FROM judged
