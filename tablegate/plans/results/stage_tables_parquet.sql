SELECT 'intake/extract/' || make_timestamp(epoch_us(loaded_at))::DATE || '/rows.parquet' AS address, *
FROM measurements
