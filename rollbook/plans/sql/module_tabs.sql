-- uses: course_settings
SELECT course, tab_id, tab_no, title[strpos(title, ' - ') + 3:] AS module_name, headings,
       headings[:list_position(headings, 'email') - 1] AS questions,
       CASE WHEN contains(lower(module_name), 'share a story')
            THEN 'what kind of story do you want to share this week\?|'
                 || 'describe the situation|how does|what opportunities'
            WHEN regexp_matches(lower(module_name), 'advance understanding|deliberate values')
            THEN 'what questions are you currently|what stood|how was'
            WHEN contains(lower(module_name), 'career management')
            THEN 'situation|new opportunity|small action' END AS reflective
FROM workbook_tabs JOIN course_settings ON answers_url = workbook_url
WHERE contains(title, ' - ') AND list_contains(headings, 'email')
