-- Every dataset on every valid day of any dataset.
SELECT * FROM (SELECT DISTINCT dataset FROM measurements),
    (SELECT DISTINCT ds FROM dated_measurements WHERE ds IS NOT NULL)
