WITH incidents AS ($incident_lifecycle),
instants AS (SELECT opened_at AS changed_at FROM incidents UNION SELECT resolved_at FROM incidents)
SELECT
    changed_at,
    count(*) FILTER (opened_at = changed_at) AS n_opened,
    count(*) FILTER (resolved_at = changed_at) AS n_closed,
    count(*) FILTER (resolved_at IS NULL OR resolved_at > changed_at) AS n_open
FROM instants
JOIN incidents ON opened_at <= changed_at
GROUP BY changed_at
