SELECT * FROM task_results
