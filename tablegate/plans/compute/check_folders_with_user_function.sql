SELECT bucket, folder, count(*) AS file_count, count(DISTINCT number) AS number_count,
    coalesce(max(number) + 1 - number_count, 0) AS missing_count,
    if(number_count > 0 AND missing_count = 0, 'success', 'pending') AS status
FROM (SELECT *, try_cast(regexp_extract(name, '^part-(\d{5})\.', 1) AS INT) AS number FROM current_files)
GROUP BY bucket, folder
