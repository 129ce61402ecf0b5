SELECT node AS table_name, origin AS source_table, hops
FROM table_distances WHERE hops > 0 AND origin NOT IN (SELECT target FROM table_flows)
