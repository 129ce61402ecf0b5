-- The sample of valid train lines that makes up the model.
SELECT * FROM feature_lines WHERE feed = 'train' ORDER BY md5(line_id::TEXT) LIMIT 1000
