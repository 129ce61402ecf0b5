SELECT * REPLACE (page_no::INT AS page_no, row_no::INT AS row_no, column_no::INT AS column_no) FROM result_cells
