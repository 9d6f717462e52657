SELECT *, settemp::BIGINT * 10 AS target FROM {{valid_runs}} WHERE score IS NULL
