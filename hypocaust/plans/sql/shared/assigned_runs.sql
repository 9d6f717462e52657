-- Scored runs with their nearest preset centre.
SELECT r.*, a.cluster_id FROM {{scored_runs}} r JOIN {{cluster_assign}} a USING (rowkey)
