-- uses: group_rosters
WITH RECURSIVE listed AS (
    SELECT DISTINCT group_name, email FROM group_rosters WHERE contains(email, '@')
), links AS (
    SELECT DISTINCT a.group_name AS relative, b.group_name AS neighbour FROM listed a JOIN listed b USING (email)
), related AS (
    SELECT group_name, group_name AS relative FROM group_rosters
    UNION
    SELECT group_name, neighbour FROM related JOIN links USING (relative)
), families AS (
    SELECT group_name, min(relative) AS family, count(*) AS family_groups FROM related GROUP BY group_name
)
SELECT *, (SELECT count(DISTINCT email) FROM listed JOIN families member USING (group_name)
           WHERE member.family = families.family) AS family_learners
FROM families
