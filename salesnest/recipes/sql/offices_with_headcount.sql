WITH lists AS (
    SELECT office_code, list(struct_pack(job_title, staff) ORDER BY job_title NULLS FIRST) AS found
    FROM (SELECT office_code, job_title, count(*) AS staff FROM employees GROUP BY ALL)
    GROUP BY office_code
)
SELECT offices.*, coalesce(found, []) AS headcount FROM offices LEFT JOIN lists USING (office_code)
