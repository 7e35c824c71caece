-- uses: course_settings
SELECT course, email, credential_status, notes, lower(trim(credential_status, ' ')) AS status
FROM credential_rows JOIN course_settings ON credential_url = sheet_url
