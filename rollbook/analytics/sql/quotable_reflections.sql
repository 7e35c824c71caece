-- uses: group_members, module_submissions
SELECT course, group_name,
       (row_number() OVER (
           PARTITION BY course, group_name ORDER BY length(trim(concat_answers, ' ')) DESC, row_id
       ))::INTEGER AS place,
       email, module_name, row_id, trim(concat_answers, ' ') AS reflection
FROM module_submissions JOIN group_members USING (course, email)
WHERE is_current AND lower(trim(consent, ' ')) = 'yes' AND trim(concat_answers, ' ') <> ''
QUALIFY place <= 3
