-- uses: group_members
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY course, group_name) AS size FROM group_members)
SELECT course, a.group_name AS group_a, b.group_name AS group_b, count(*) AS shared, a.size AS size_a, b.size AS size_b,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (course, email)
WHERE a.group_name < b.group_name
GROUP BY course, a.group_name, b.group_name, a.size, b.size
