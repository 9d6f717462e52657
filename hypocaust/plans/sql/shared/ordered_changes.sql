-- The changes that apply, copies once, numbered in the order in which they were made.
SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn
FROM (SELECT DISTINCT * FROM cell_changes)
WHERE op = 'delete' OR op = 'put' AND CASE store
    WHEN 'run_queue' THEN qualifier IN ('cd', 'vepoch')
    ELSE qualifier IN ('scenariokey', 'settemp', 'outtempdif', 'tempdif', 'score') END
