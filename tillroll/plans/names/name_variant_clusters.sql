-- uses: spellings, spelling_links
WITH RECURSIVE reached(name, member) AS (
    SELECT name, name FROM spellings
    UNION SELECT reached.name, other FROM reached JOIN spelling_links ON spelling_links.name = member
)
SELECT own.name, own.lines, first(member ORDER BY members.lines DESC, member) AS standard_name, count(*) AS group_size
FROM spellings own
JOIN reached USING (name)
JOIN spellings members ON members.name = member
GROUP BY ALL
