-- uses: group_members, module_submissions
WITH rated AS (
    SELECT course, email, try_cast(rating AS INTEGER) AS stars
    FROM module_submissions SEMI JOIN group_members USING (course, email)
    WHERE is_current AND module_name = 'Feedback' AND rating IN ('1', '2', '3', '4', '5')
)
SELECT course, group_name, count(*) AS learners, count(stars) AS ratings, count(*) FILTER (stars >= 4) AS high_ratings,
       avg(stars) AS mean_rating, (SELECT avg(stars) FROM rated r WHERE r.course = m.course) AS course_mean
FROM group_members m LEFT JOIN rated USING (course, email)
GROUP BY course, group_name
