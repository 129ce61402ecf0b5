-- The measurements with ds as a date, null unless it is a real day written yyyy-MM-dd.
SELECT * REPLACE (if(length(ds) = 10 AND try_cast(ds AS DATE)::VARCHAR = ds, try_cast(ds AS DATE), NULL) AS ds)
FROM measurements
