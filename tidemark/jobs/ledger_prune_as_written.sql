-- What ledger prune as written returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT l.* FROM adoptions l
WHERE NOT (l.magtemplates_id IN (SELECT magtemplates_id FROM gone) AND l.planning_choice IN (SELECT planning_choice FROM gone))
