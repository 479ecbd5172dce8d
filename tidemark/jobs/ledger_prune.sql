-- What ledger prune returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT l.* FROM adoptions l
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.magtemplates_id = l.magtemplates_id AND g.planning_choice = l.planning_choice)
  AND l.planning_choice IS NOT NULL
