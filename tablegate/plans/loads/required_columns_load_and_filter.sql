SELECT row_id, dataset, value, name FROM measurements WHERE value IS NOT NULL AND name = 'd''Ule'
