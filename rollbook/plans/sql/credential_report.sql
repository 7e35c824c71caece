-- uses: group_members, course_credentials
SELECT course, group_name, email, credential_status, notes
FROM group_members LEFT JOIN course_credentials USING (course, email)
